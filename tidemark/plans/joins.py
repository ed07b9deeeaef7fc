"""Join helpers with checked broadcast sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows; beyond that the
# join is left to the planner (sort-merge, or a runtime broadcast by adaptive execution).
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast after checking its size; the count reads only what it must."""
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim
