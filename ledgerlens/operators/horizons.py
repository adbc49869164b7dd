"""Calendar-month look-back horizons.

Horizon ``a_b`` covers the months ``a`` to ``b`` counting backwards, where
month 1 is the row's own month.  It is a RANGE frame over the month index, so
a month with no activity is simply absent: a six-month horizon never reaches
further back than six calendar months, however sparse the history is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class Horizon:
    """Months ``first`` to ``last`` back from the current one (1 = current month)."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if not 1 <= self.first <= self.last:
            raise ValueError(f"bad horizon {self.first}_{self.last}")

    @property
    def name(self) -> str:
        """Suffix used in column names, e.g. ``1_6``."""
        return f"{self.first}_{self.last}"

    @property
    def short(self) -> str:
        """Compact form used in trend names, e.g. ``16`` or ``1324``."""
        return f"{self.first}{self.last}"

    def frame(self, entity: str = "inn", index: str = "idx") -> WindowSpec:
        """RANGE frame over ``index`` inside each ``entity``."""
        return _frame(self.first, self.last, entity, index)


@lru_cache(maxsize=None)
def _frame(first: int, last: int, entity: str, index: str) -> WindowSpec:
    # Window specs are immutable, so one per frame is shared by every feature.
    return Window.partitionBy(entity).orderBy(index).rangeBetween(1 - last, 1 - first)


def horizon(name: str) -> Horizon:
    """Parse ``"a_b"`` into a :class:`Horizon`."""
    a, b = name.split("_")
    return Horizon(int(a), int(b))


H1_3 = Horizon(1, 3)
H4_6 = Horizon(4, 6)
H1_6 = Horizon(1, 6)
H7_12 = Horizon(7, 12)
H1_12 = Horizon(1, 12)
H13_24 = Horizon(13, 24)

# The four horizons of most count, sum and mean features, and the two short ones.
FOUR = (H1_6, H7_12, H1_12, H13_24)
TWO = (H1_6, H1_12)

# Recent-over-older pairs of the trend features, in report order.
TREND_PAIRS = (
    (H1_3, H4_6),
    (H1_3, H7_12),
    (H1_6, H7_12),
    (H1_6, H13_24),
    (H1_12, H13_24),
)


def trend_name(recent: Horizon, older: Horizon) -> str:
    """Suffix of a trend column, e.g. ``13_46`` for 1_3 over 4_6."""
    return f"{recent.short}_{older.short}"
