"""Join helpers with an explicit size check before broadcasting.

A side is broadcast only after counting it: below the limit every executor
receives a copy and the large side is joined in place without a shuffle (and
without exposure to key skew); above it the join falls back to a shuffled
sort-merge join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension-like side may have to be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast when its counted size is within ``max_rows``.

    The side is persisted before counting so that the count and the join read
    it once.
    """
    small = small.persist()
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def broadcast_within(small: DataFrame, bound: DataFrame,
                     max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``small`` when ``bound``, a table it is derived from row for row or
    by filtering and grouping, has at most ``max_rows`` rows.

    Counting a stored table reads only file footers, so the check costs no
    shuffle and ``small`` is computed once, inside the join.
    """
    if bound.count() <= max_rows:
        return F.broadcast(small)
    return small
