"""Paper records as JSON: whole-file arrays, JSON Lines, and a quarantine for
malformed lines.

Timestamps are ISO-8601 text to the microsecond; null fields are written as
``null`` rather than left out, so every record has every field.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.records import read_records
from tallyspark.sources.tables import PAPERS_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_OPTIONS = {"timestampNTZFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "false"}
CORRUPT_COLUMN = "_corrupt_record"


def read_json_arrays(spark: SparkSession, path: str, schema: str = PAPERS_SCHEMA) -> DataFrame:
    """Records of files that each hold one JSON array of objects.

    Large files are read by many tasks, whether they have line breaks or not.
    A malformed record stops the job.
    """
    record = F.ltrim("record", F.lit(" \t\r\n,[\ufeff"))
    options = {"mode": "FAILFAST", "timestampNTZFormat": TIMESTAMP_FORMAT}
    return read_records(spark, path, objects=True).select(F.from_json(record, schema, options).alias("r")).select("r.*")


def write_json_lines(records: DataFrame, path: str) -> None:
    """One JSON object per line, null fields kept."""
    records.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def json_to_jsonl(spark: SparkSession, src: str, dst: str, schema: str = PAPERS_SCHEMA) -> DataFrame:
    """Convert JSON-array files to JSON Lines and return the lines read back."""
    write_json_lines(read_json_arrays(spark, src, schema), dst)
    return read_json_lines(spark, dst, schema).records


class JsonLinesScan(NamedTuple):
    records: DataFrame
    malformed: DataFrame


def read_json_lines(spark: SparkSession, path: str, schema: str = PAPERS_SCHEMA) -> JsonLinesScan:
    """Records of JSON Lines files with an explicit schema.

    Lines that are not valid JSON objects are not returned as records; they
    come back as text in ``malformed`` (one row per line).  Blank lines are
    skipped; a field missing from a valid object is null.
    """
    lines = spark.read.text(path).filter(F.trim("value") != "")
    parsed = lines.select(
        "value",
        F.from_json(
            "value",
            f"{schema}, {CORRUPT_COLUMN} string",
            {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN,
             "timestampNTZFormat": TIMESTAMP_FORMAT},
        ).alias("_r"),
    )
    bad = F.col("_r").isNull() | F.col(f"_r.{CORRUPT_COLUMN}").isNotNull()
    records = parsed.filter(~bad).select("_r.*").drop(CORRUPT_COLUMN)
    return JsonLinesScan(records, parsed.filter(bad).select(F.col("value").alias("line")))


def write_malformed(scan: JsonLinesScan, path: str) -> None:
    """Write the malformed lines of a scan as text."""
    scan.malformed.write.mode("overwrite").text(path)
