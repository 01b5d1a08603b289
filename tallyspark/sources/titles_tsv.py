"""Titles as tab-separated text: a header, no quoting, backslash-N for null.

A quote character is ordinary text, so a title opening with ``"`` keeps it and
does not swallow later fields.  Fields cannot hold tabs or line breaks; rows
with such text are not writable in this format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.sources.tables import TITLES_SCHEMA

NULL_TEXT = "\\N"
_TSV = {"sep": "\t", "header": "true", "nullValue": NULL_TEXT, "escape": "\u0000"}


def representable(titles: DataFrame) -> DataFrame:
    """Rows whose text fields hold no tab, carriage return or line feed."""
    text_cols = [f.name for f in titles.schema.fields if f.dataType.simpleString() == "string"]
    ok = F.lit(True)
    for c in text_cols:
        ok = ok & ~F.coalesce(F.col(c).rlike("[\t\r\n]"), F.lit(False))
    return titles.filter(ok)


def write_titles_tsv(titles: DataFrame, path: str) -> None:
    """Write titles as tab-separated files with a header line."""
    (
        titles.write.mode("overwrite")
        .options(**_TSV, quote="\u0000", quoteAll="false", escapeQuotes="false", emptyValue="")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_titles_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated titles with the explicit title schema.

    Lines are split on tabs only, a field that is backslash-N is null, and a
    line with too few fields or a malformed number stops the job.  Every file
    has a header: lines that hold the column names are left out.
    """
    schema = StructType.fromDDL(TITLES_SCHEMA)
    lines = spark.read.text(path).where(~F.col("value").isin("", "\t".join(schema.names)))
    fields = F.split("value", "\t")
    columns = []
    for i, column in enumerate(schema):
        field = F.element_at(fields, i + 1)
        columns.append(F.when(field != NULL_TEXT, field).cast(column.dataType).alias(column.name))
    return lines.select(*columns)
