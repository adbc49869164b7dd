"""Scalar helpers shared by every feature: rounding, safe division, dates.

Rounding of sums and means goes through a decimal with six places before the final half-up
rounding.  Sums of doubles carry noise in the last bits (and their order of
summation differs between plans), so a value meant to be exactly x.xx5 may
arrive as x.xx4999999999; the six-place step absorbs that noise and the
result no longer depends on how Spark partitioned the sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smoothing added to every row of a divisor, so that a ratio of sums stays
# defined for a company with no revenue.  It is added per row, not once.
EPS = 0.1


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, returning a double.

    A value no decimal can hold (NaN, infinity, beyond 10^32) gives NULL.
    """
    return F.round(col.try_cast("decimal(38,6)"), places).cast("double")


def round_ratio(col: Column, places: int) -> Column:
    """Round a quotient half away from zero, without rounding it to six places first.

    A quotient just below a half, such as 0.2349996, must stay below it.
    Nine places still absorb the noise of the sums it was made from.
    """
    return F.round(col.try_cast("decimal(38,9)"), places).cast("double")


def comparable(col: Column) -> Column:
    """``col`` at six decimal places, for comparing sums with thresholds.

    A sum of doubles that is mathematically 0 (or exactly a threshold) can
    come out a few units in the last place either side, depending on the
    order Spark happened to add the rows in; at six places that noise is
    gone, so a comparison gives the same answer on every plan.
    """
    return col.try_cast("decimal(38,6)")


def maybe_round(col: Column, places: int | None) -> Column:
    """``round_ratio`` when ``places`` is given, otherwise ``col`` unchanged."""
    return col if places is None else round_ratio(col, places)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division that gives NULL, not an error or infinity, on a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def parse_ymd(text: Column) -> Column:
    """Read the first ten characters of ``text`` as a ``yyyy-MM-dd`` date.

    A trailing time is ignored.  Other layouts (``dd.MM.yyyy``), impossible
    dates such as 2016-02-30, empty text and NULL give NULL.
    """
    return F.to_date(F.try_to_timestamp(F.substring(text, 1, 10), F.lit("yyyy-MM-dd")))


def month_index(day: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly one."""
    return F.year(day) * 12 + F.month(day)
