"""Interval checks, change measures and the trend label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Changes up to this size (in absolute value) count as flat.
TREND_EPSILON = 1e-3



def interval_valid(start: str = "time_from_ts", end: str = "time_to_ts", inclusive: bool = False) -> Column:
    """Both ends present and the duration under (or, if inclusive, at most) one hour.

    Zero and negative durations pass; a NULL end gives false, not NULL.
    """
    duration = F.col(end) - F.col(start)
    one_hour = F.expr("INTERVAL 1 HOUR")
    short = duration <= one_hour if inclusive else duration < one_hour
    return F.col(start).isNotNull() & F.col(end).isNotNull() & F.coalesce(short, F.lit(False))


def coordinates_valid(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Both coordinates present; there is no range check."""
    return F.col(lat).isNotNull() & F.col(lon).isNotNull()


def pct_change(delta: Column, previous: Column) -> Column:
    """``delta / previous`` as a ratio; NULL when previous is NULL or zero."""
    return F.when(previous != 0, delta / previous)


def abs_pct_change(delta: Column, previous: Column) -> Column:
    return F.abs(pct_change(delta, previous))


def trend_label(previous: Column, delta: Column, epsilon: float = TREND_EPSILON) -> Column:
    """First match wins: no previous value, flat within epsilon, rising, else falling.

    A NULL current value after a number therefore reads as ``Decreasing``.
    """
    return (
        F.when(previous.isNull(), F.lit("No trend"))
        .when(F.abs(delta) <= F.lit(epsilon), F.lit("Flat"))
        .when(delta > 0, F.lit("Increasing"))
        .otherwise(F.lit("Decreasing"))
    )
