"""Running title keyword counts over titles arriving as files.

The stream reads new title files with the explicit schema, counts non-stop
words in Spark's checkpointed state store, and after every micro-batch adds
the counts that changed to a counts table.  A retried batch replaces its own
part, and a restart resumes from the checkpoint, so no file is counted twice.
The top k is read from the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.operators import keywords as kw
from tallyspark.sources.tables import TITLES_SCHEMA
from tallyspark.streaming.totals import read_totals, write_changes


def start_title_keyword_counts(
    spark: SparkSession,
    source: str,
    stop_words: DataFrame,
    counts_path: str,
    checkpoint: str,
    types: Sequence[str] = ("movie", "short"),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from parquet title files under ``source``.

    ``stop_words`` is a one-column ``word`` table joined as a static side.
    With ``available_now`` the query processes what is there and stops.
    """
    reader = spark.readStream.schema(TITLES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    titles = reader.parquet(source)
    counts = kw.title_keyword_counts(titles, stop_words, types)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_changes(counts_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def top_keywords_from_counts(spark: SparkSession, counts_path: str, k: int = 50) -> DataFrame:
    """``rank, word, n`` from the counts table the stream maintains."""
    counts = read_totals(spark, counts_path, "word string, n bigint", ["word"])
    return kw.top_keywords(counts, k)
