"""Daily cash-flow rows: date parsing, quarantine and within-month signals.

The raw daily table stores its two dates as text.  ``normalise_daily`` parses
them and splits the table into usable rows and a quarantine of rows whose
dates cannot be read, unchanged, so nothing is silently lost.

``daily_signals`` adds, per daily row, the revenue distribution within the
company-month and the number of days since the company's previous revenue
day.  Exact copies of a row are first collapsed into one row with a copy
count (``COPIES``), combined map-side before any shuffle, so a delivery in
which one row is repeated millions of times cannot pile up in one task; the
distributions and every later sum weight each row by its copies, which
gives exactly the result of counting every copy.  The gap window is
partitioned by company alone and is computed first; the within-month
windows partition by company and month, which the company partitioning
already satisfies, so the monthly stage needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import parse_ymd, round_ratio
from ..sources.tables import DAILY_MEASURES

# Revenue kinds that get a day gap and a gap distribution.
GAP_MEASURES = ("sal", "sal_nonc", "sal_rec")
# Column holding how many identical copies a collapsed daily row stands for.
COPIES = "_copies"


def parse_daily_dates(raw: DataFrame) -> DataFrame:
    """Add the parsed ``DT`` and ``cutoff`` dates to the raw daily rows.

    Column names resolve case-insensitively, so ``pre_dt`` finds ``pre_DT``.
    """
    return raw.withColumns({
        "DT": parse_ymd(F.col("pre_DT")),
        "cutoff": parse_ymd(F.col("pre_cutoff")),
    })


def normalise_daily(raw: DataFrame, measures: tuple[str, ...] = DAILY_MEASURES
                    ) -> tuple[DataFrame, DataFrame]:
    """Split raw daily rows into (usable rows, quarantined rows).

    Usable rows keep ``inn``, ``DT``, ``cutoff`` and the measures unchanged,
    NULLs, spaces and repeats included.  Quarantined rows are the raw rows,
    unchanged, whose ``pre_DT`` or ``pre_cutoff`` is not a valid date.
    """
    parsed = parse_daily_dates(raw)
    valid = F.col("DT").isNotNull() & F.col("cutoff").isNotNull()
    good = parsed.where(valid).select("inn", "DT", "cutoff", *measures)
    bad = parsed.where(~valid).select(*raw.columns)
    return good, bad


def known_daily(daily: DataFrame) -> DataFrame:
    """Usable daily rows that name a company; the input of every ranking."""
    return daily.where(F.col("inn").isNotNull() & F.col("DT").isNotNull()
                       & F.col("cutoff").isNotNull())


def collapse_copies(daily: DataFrame) -> DataFrame:
    """One row per distinct daily row, with the number of its copies in ``COPIES``."""
    return daily.groupBy(*daily.columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(rows: DataFrame) -> DataFrame:
    """Undo :func:`collapse_copies`: every copy becomes a row again."""
    return (rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(COPIES))))
            .drop("_copy", COPIES))


def by_company(rows: DataFrame) -> DataFrame:
    """Cluster rows by company, in as many partitions as the session is configured for.

    Every window and the monthly roll-up that follow need exactly this
    clustering, so they reuse it without another shuffle.
    """
    return rows.repartition("inn")


def distribution(x: str, keys: tuple[str, ...] = ("inn", "cutoff"),
                 weight: str | None = None) -> Column:
    """Share of the group's rows whose ``x`` is at most this row's, to 2 places.

    NULLs sort first and count as rows; ties share the higher value.  With
    ``weight`` each row counts as that many rows.
    """
    ordered = Window.partitionBy(*keys).orderBy(F.col(x).asc_nulls_first())
    if weight is None:
        return round_ratio(F.cume_dist().over(ordered), 2)
    upto = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum(weight).over(upto) / F.sum(weight).over(Window.partitionBy(*keys))
    return round_ratio(share, 2)


def gap_since(x: str, skip_nulls: bool = True, entity: str = "inn") -> Column:
    """Days since the entity's latest earlier day with ``x > 0``, across months.

    Rows on the same day are not earlier.  With ``skip_nulls=False`` only the
    immediately preceding day is looked at, so the gap is NULL unless a row of
    that day had ``x > 0`` (the behaviour of an unguarded ``last``).
    """
    w = (Window.partitionBy(entity).orderBy("_day")
         .rangeBetween(Window.unboundedPreceding, -1))
    positive_day = F.max(F.when(F.col(x) > 0, F.col("DT"))).over(w)
    previous_day = F.max("DT").over(w)
    prev = positive_day if skip_nulls else F.when(positive_day == previous_day, previous_day)
    return F.datediff(F.col("DT"), prev)


def daily_signals(daily: DataFrame, profile: str = "corrected",
                  keep: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``*_dist`` distributions, day gaps and gap distributions to daily rows.

    ``daily`` holds usable rows (``inn``, ``DT``, ``cutoff`` and measures).
    Rows without a company are dropped first.  ``keep`` limits the carried
    measure columns (all by default); revenue kinds that are not carried get no
    signals.  The result holds one row per distinct
    daily row with its number of copies in ``COPIES`` (see
    :func:`expand_copies`).
    """
    rows = known_daily(daily)
    if keep is not None:
        rows = rows.select("inn", "DT", "cutoff", *keep)
    rows = by_company(collapse_copies(rows))
    skip = profile != "literal"
    rows = rows.withColumn("_day", F.unix_date("DT"))
    kinds = [m for m in GAP_MEASURES if m in rows.columns]
    rows = rows.withColumns({f"gap_{m}": gap_since(m, skip) for m in kinds})
    rows = rows.withColumns({
        **{f"{m}_dist": distribution(m, weight=COPIES) for m in kinds if m != "sal_rec"},
        **{f"gap_{m}_dist": distribution(f"gap_{m}", weight=COPIES) for m in kinds},
    })
    return rows.drop("_day")
