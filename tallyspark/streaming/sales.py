"""Sales lines arriving as JSON Lines files: checked ingestion and running top buyers.

Ingestion appends checked, typed lines to a period-partitioned parquet table
through Spark's file sink, whose commit log makes every micro-batch land
exactly once across failures and restarts.  A late line stays under the
period it arrived in.

Running totals keep revenue per (period, customer) in the checkpointed state
store and add the totals that each batch changed to a totals table; the top k
per period is ranked from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.operators import sales
from tallyspark.operators.ranking import top_k_per_group
from tallyspark.sources.sales_files import (
    SALES_CSV_SCHEMA,
    TIMESTAMP_FORMAT,
    period_rows,
    read_period_table,
)
from tallyspark.streaming.totals import read_totals, write_changes

TOTALS_SCHEMA = "period string, customer_id bigint, revenue decimal(38,7), lines bigint"


def read_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New sales JSON Lines files under ``source`` as a stream of text fields.

    JSON keeps a null field apart from an empty one, so every delivered line
    is reproduced exactly.
    """
    reader = spark.readStream.schema(SALES_CSV_SCHEMA).options(timestampNTZFormat=TIMESTAMP_FORMAT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(source)


def start_ingest(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append checked lines to ``table_path``, partitioned by period."""
    typed = sales.typed_lines(sales.check_lines(read_sales_stream(spark, source, max_files_per_trigger)))
    writer = (
        period_rows(typed).writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("period")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table: only files committed by the stream are read."""
    return read_period_table(spark, table_path)


def start_customer_totals(
    spark: SparkSession, source: str, totals_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep revenue and line count per (period, customer) up to date."""
    lines = sales.customer_lines(sales.check_lines(read_sales_stream(spark, source, max_files_per_trigger)))
    totals = sales.customer_revenue(lines, ["period"])
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_changes(totals_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def top_buyers_from_totals(spark: SparkSession, totals_path: str, k: int = 10) -> DataFrame:
    """``period, rank, customer_id, revenue`` from the running totals table."""
    totals = read_totals(spark, totals_path, TOTALS_SCHEMA, ["period", "customer_id"])
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    return top_k_per_group(totals, ["period"], order, k).select("period", "rank", "customer_id", "revenue")
