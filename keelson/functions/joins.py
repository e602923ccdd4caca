"""Join helpers: broadcasting only sides whose size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that is broadcast to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (file sizes for scans)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_bounded(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its estimated size is within ``limit``;
    otherwise unchanged, so the join falls back to a shuffle join (and AQE
    may still switch to broadcast once real sizes are known)."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df
