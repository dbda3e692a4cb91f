"""Join helpers with an explicit size check before any broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Conf key and default for the largest row count a side may have to be broadcast.
BROADCAST_ROWS_CONF = "isobar.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_limit(df: DataFrame) -> int:
    """Row bound below which a join side is broadcast (session conf, else the default)."""
    value = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS))
    return int(value)


def fits_broadcast(small: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``small`` has at most ``max_rows`` rows (one count job, stopped early)."""
    limit = broadcast_limit(small) if max_rows is None else max_rows
    return small.limit(limit + 1).count() <= limit


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its size is proven small.

    The check counts at most ``max_rows + 1`` rows of ``small``.  Within the bound
    the join is map-side and ``big`` is never shuffled; beyond it the join falls
    back to the planner's shuffle join, where adaptive execution can still split
    skewed partitions.
    """
    if fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)
