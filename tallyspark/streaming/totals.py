"""Running totals of a stream: each batch adds the keys that it changed, readers take the latest of each."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_changes(path: str) -> Callable[[DataFrame, int], None]:
    """Writes each batch of changed totals to a folder of its own, named by the batch number.

    A batch that is repeated after a failure replaces its folder.
    """

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={number}")

    return write


def read_totals(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The latest total of every key, from batches that were written to their end."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    done = [str(x.getPath().getParent()) for x in fs.globStatus(hadoop_path(f"{path}/batch=*/_SUCCESS")) or []]
    if not done:
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(f"{schema}, batch bigint").option("basePath", path).parquet(*done)
    values = [c for c in changes.columns if c not in (*keys, "batch")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_latest"))
    return latest.select(*keys, "_latest.*")
