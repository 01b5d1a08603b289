"""Exact row positions within a group, without sending a group to one task.

A window ``row_number()`` over a whole group puts the group in a single task;
a matrix or file holding a third of all lines would then be numbered by one
core.  Here rows are first cut into ordered buckets (a block of line numbers,
or one file split): each bucket is numbered by a small window, bucket sizes are
counted, and a running total over the (small) bucket-count table gives each
bucket its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.joins import bounded_broadcast


def number_rows(
    df: DataFrame,
    groups: Sequence[str],
    buckets: Sequence[Column],
    order: Sequence[Column],
    out: str = "pos",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within ``groups``.

    Rows are ordered by ``buckets`` then ``order``; ``buckets`` must be
    monotone in that order (every row of an earlier bucket comes first), and
    ``order`` must be unique within a bucket.  ``counts`` are the rows ``_n`` per
    group and bucket (``_b0``, ``_b1``, ...), if the caller has them already.
    """
    bcols = [f"_b{n}" for n in range(len(buckets))]
    keyed = df.select("*", *[b.alias(n) for n, b in zip(bcols, buckets)])
    if counts is None:
        counts = keyed.groupBy(*groups, *bcols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *groups, *bcols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    local = Window.partitionBy(*groups, *bcols).orderBy(*order)
    numbered = keyed.withColumn("_local", F.row_number().over(local))
    return (
        numbered.join(bounded_broadcast(offsets), [*groups, *bcols])
        .withColumn(out, (F.col("_offset") + F.col("_local") - 1).cast("bigint"))
        .drop(*bcols, "_offset", "_local")
    )
