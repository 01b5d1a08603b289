"""Sales line files: quoted CSV per retail period, a split-on-every-comma reader,
and the period-partitioned table of checked lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.sales import RAW_COLUMNS
from tallyspark.session import open_folders
from tallyspark.sources.paths import folder_name
from tallyspark.sources.records import read_records

# Text schema of a sales CSV file; timestamps are ISO text to the microsecond.
SALES_CSV_SCHEMA = (
    "invoice string, stock_code string, description string, quantity string, "
    "invoice_date timestamp_ntz, price string, customer_id string, country string, "
    "period string, loaded_at timestamp_ntz"
)
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
PERIOD_FOLDER_COLUMN = "file_period"

PERIOD_TEXT_COLUMN = "period_text"
PERIOD_TABLE_SCHEMA = (
    "invoice string, stock_code string, customer_id bigint, quantity decimal(14,3), "
    "price decimal(18,4), revenue decimal(33,7), valid_customer boolean, "
    "valid_product boolean, period string"
)
PERIOD_TABLE_COLUMNS = [
    "invoice", "stock_code", "customer_id", "quantity", "price", "revenue", "period",
    "valid_customer", "valid_product",
]

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_sales_csv(lines: DataFrame, root: str, by_period: bool = True, mode: str = "overwrite") -> None:
    """Write sales lines as comma-separated files with a header.

    With ``by_period`` there is one folder per period.  Fields holding a
    comma, quote or line break are quoted with inner quotes doubled; nulls are
    empty fields.  Each file keeps all ten columns.
    """
    out = lines.select(*RAW_COLUMNS)
    if by_period:
        out = out.withColumn(PERIOD_FOLDER_COLUMN, F.col("period"))
    writer = (
        out.write.mode(mode)
        .partitionBy(*([PERIOD_FOLDER_COLUMN] if by_period else []))
        .options(**_CSV_OPTIONS, emptyValue="", nullValue="")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    with open_folders(lines.sparkSession):
        writer.csv(root)


def _parsed_once(parsed: Column) -> Column:
    """``parsed``, for a select: filters on its fields then use what was parsed.

    They would otherwise be moved before the select, and parse each line again
    for every mention of a field.
    """
    return F.explode_outer(F.array(parsed))


def read_sales_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read sales CSV files with real quote handling.

    Every field is read as text; the two times are converted after, and a
    malformed one stops the job instead of becoming null.

    Quoted fields may span lines; large files are read by many tasks all the
    same.  Empty fields read as null.
    """
    text = SALES_CSV_SCHEMA.replace("timestamp_ntz", "string")
    records = read_records(spark, root, header=True)
    record = F.rtrim("record", F.lit("\r\n"))
    options = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}
    lines = records.where(record != "").select(_parsed_once(F.from_csv(record, text, options)).alias("line")).select("line.*")
    return lines.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("invoice_date", "loaded_at")})


def read_sales_split(spark: SparkSession, root: str) -> DataFrame:
    """Read sales files the legacy way: every line split on every comma.

    No quote handling: a quoted comma shifts later fields.  Returns
    ``fields array<string>`` and ``period`` taken from the folder name.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(root)
        .select(_parsed_once(F.split("value", ",")).alias("fields"), folder_name().alias("period"))
    )


def split_fields_as_lines(split: DataFrame, need: int) -> DataFrame:
    """Positional fields of split lines as sales-line columns.

    Position 1 is the stock code, 3 the quantity, 5 the price, 6 the customer
    id.  Lines with fewer than ``need`` fields are dropped.
    """
    f = F.col("fields")
    return split.filter(F.size(f) >= need).select(
        F.lit(None).cast("string").alias("invoice"),
        F.get(f, 1).alias("stock_code"),
        F.lit(None).cast("string").alias("description"),
        F.get(f, 3).alias("quantity"),
        F.lit(None).cast("timestamp_ntz").alias("invoice_date"),
        F.get(f, 5).alias("price"),
        F.get(f, 6).alias("customer_id"),
        F.lit(None).cast("string").alias("country"),
        "period",
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
    )


def write_sales_jsonl(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write sales lines as compressed JSON Lines: text fields, null and empty kept apart."""
    (
        lines.select(*RAW_COLUMNS).write.mode(mode)
        .options(ignoreNullFields="false", timestampNTZFormat=TIMESTAMP_FORMAT, compression="gzip")
        .json(path)
    )


def period_rows(typed: DataFrame) -> DataFrame:
    """Checked lines as the period table stores them: the period is a column of
    its own too, because a folder name cannot tell an empty one from null."""
    return typed.select(*PERIOD_TABLE_COLUMNS, F.col("period").alias(PERIOD_TEXT_COLUMN))


def write_period_table(typed: DataFrame, path: str) -> None:
    """Write checked lines partitioned by period, replacing only the periods present.

    Rerunning with the same input leaves the same table.
    """
    (
        period_rows(typed)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(path)
    )


def read_period_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the period table back in its column order."""
    table = spark.read.schema(f"{PERIOD_TABLE_SCHEMA}, {PERIOD_TEXT_COLUMN} string").parquet(path)
    return table.withColumn("period", F.col(PERIOD_TEXT_COLUMN)).select(*PERIOD_TABLE_COLUMNS)
