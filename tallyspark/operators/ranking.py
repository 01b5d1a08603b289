"""Top-k operators: global, per group, and arg-max per measure.

Global top-k is ``orderBy().limit()`` (planned as TakeOrderedAndProject: each
task keeps its k best rows, and only those are merged).  Per-group top-k uses
``row_number() <= k``, which Spark plans with a partial WindowGroupLimit before
the shuffle, so even a group holding a third of all rows moves at most k rows
per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column.

    ``order`` must be a total order for the ranks to be deterministic.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k within it."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w).cast("int"))
        .filter(F.col(rank_col) <= k)
    )


def best_by_measures(
    df: DataFrame,
    key: str,
    measures: dict[str, str],
    groups: Sequence[str] = (),
    total_type: str = "decimal(38,7)",
) -> DataFrame:
    """For each named measure, the ``key`` with the greatest measure value.

    Ties go to the smallest key.  Both measures are found in one aggregation
    (partial aggregates per task, then one small merge) and returned as one row
    per (groups, metric): ``*groups, metric, key, total``.  Groups with no rows
    give no rows.
    """
    aggs = []
    for name, col in measures.items():
        aggs.append(
            F.min_by(F.col(key), F.struct((-F.col(col)).alias("v"), F.col(key).alias("k"))).alias(f"_{name}_key")
        )
        aggs.append(F.max(F.col(col)).cast(total_type).alias(f"_{name}_total"))
    wide = df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("metric"),
                    F.col(f"_{name}_key").alias(key),
                    F.col(f"_{name}_total").alias("total"),
                )
                for name in measures
            ]
        )
    )
    out = wide.select(*groups, rows.alias("_r")).select(*groups, "_r.*")
    return out.filter(F.col(key).isNotNull() | F.col("total").isNotNull())
