"""Join helpers: broadcast a side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes broadcast without question: far above any stop-word list or query-term
# table, far below what strains an executor's memory.
BROADCAST_BYTES = 64 << 20


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if its values take at most ``max_bytes``.

    The tasks that hold the rows sum their bytes, so no rows move for the
    check.  Beyond the bound the frame is returned as is and the planner picks
    a shuffle join.  ``df`` is computed twice; save it first if that is costly.
    """
    size = F.lit(0)
    for c in df.columns:
        size = size + F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= max_bytes else df
