"""Matrix text files: coordinate lines, tagged coordinate lines, dense rows and
saved product cells.

Folder names carry matrix or pair names.  Writers partition by a name column
(``<column>=<name>`` folders); readers take the name from the folder holding
each file, with or without a ``<column>=`` prefix, and never infer partition
types from paths.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import WHITESPACE_CLASS
from tallyspark.operators.matrix import value_text
from tallyspark.operators.numbering import number_rows
from tallyspark.sources.reports import product_cell_line
from tallyspark.sources.paths import drop_folder_prefix, folder_name

TUPLES_SUFFIX = "_tuples"
_WS = WHITESPACE_CLASS


def _read_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").text(root)


def _fields(line: str = "value") -> F.Column:
    stripped = F.regexp_replace(F.col(line), rf"^[{_WS}]+|[{_WS}]+$", "")
    return F.split(stripped, rf"[{_WS}]+")


def write_coo_text(cells: DataFrame, root: str) -> None:
    """One folder per matrix named ``<matrix>_tuples``; lines ``i j value``."""
    line = F.concat_ws(" ", F.col("i").cast("string"), F.col("j").cast("string"), value_text(F.col("value")))
    (
        cells.select(F.concat(F.col("matrix"), F.lit(TUPLES_SUFFIX)).alias("file"), line.alias("line"))
        .write.mode("overwrite").partitionBy("file").text(root)
    )
    drop_folder_prefix(cells.sparkSession, root, "file")


def read_coo_text(spark: SparkSession, root: str) -> DataFrame:
    """``matrix, i, j, value`` from ``<matrix>_tuples`` folders of ``i j value`` lines."""
    raw = _read_lines(spark, root).filter(~F.col("value").rlike(rf"^[{_WS}]*$"))
    f = _fields()
    name = F.regexp_replace(folder_name(), f"{TUPLES_SUFFIX}$", "")
    return raw.select(
        name.alias("matrix"),
        F.get(f, 0).cast("bigint").alias("i"),
        F.get(f, 1).cast("bigint").alias("j"),
        F.get(f, 2).cast("double").alias("value"),
    )


def write_tagged_coo_text(cells: DataFrame, path: str) -> None:
    """Lines ``name i j value`` in one folder."""
    line = F.concat_ws(
        " ", "matrix", F.col("i").cast("string"), F.col("j").cast("string"), value_text(F.col("value"))
    )
    cells.select(line.alias("line")).write.mode("overwrite").text(path)


def read_tagged_coo_text(spark: SparkSession, path: str) -> DataFrame:
    """``matrix, i, j, value`` from lines ``name i j value`` split on white space."""
    raw = _read_lines(spark, path).filter(~F.col("value").rlike(rf"^[{_WS}]*$"))
    f = _fields()
    return raw.select(
        F.get(f, 0).alias("matrix"),
        F.get(f, 1).cast("bigint").alias("i"),
        F.get(f, 2).cast("bigint").alias("j"),
        F.get(f, 3).cast("double").alias("value"),
    )


def write_dense_text(dense: DataFrame, root: str, files: int | None = None) -> None:
    """One folder per matrix, one space-separated line per row, in row order.

    Rows are range-partitioned and sorted by (matrix, i), so part files in
    name order hold the lines in row order.  ``files`` fixes the number of
    range partitions (otherwise adaptive execution sizes them).
    """
    line = F.array_join(F.transform("values", value_text), " ")
    ordered = (
        dense.repartitionByRange(files, "matrix", "i").sortWithinPartitions("matrix", "i")
        if files else dense.orderBy("matrix", "i")
    )
    (
        ordered
        .select("matrix", line.alias("line"))
        .write.mode("overwrite").partitionBy("matrix").text(root)
    )


def read_dense_text(spark: SparkSession, root: str) -> DataFrame:
    """``matrix, i, j, value`` from folders of dense rows.

    The matrix name comes from the folder; the row index is the line's
    position across the folder's files in name order (numbered per file split,
    then offset by the lines of earlier splits); the column index is the
    position within the line.
    """
    raw = _read_lines(spark, root).select(
        "value",
        folder_name().alias("matrix"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    data = raw.filter(~F.col("value").rlike(rf"^[{_WS}]*$") & ~F.col("value").rlike(rf"^[{_WS}]*#"))
    numbered = number_rows(data, ["matrix"], [F.col("_file"), F.col("_block")], [F.col("_seq")], "i")
    return numbered.select("matrix", "i", F.posexplode(_fields()).alias("j", "v")).select(
        "matrix", "i", F.col("j").cast("bigint").alias("j"), F.col("v").cast("double").alias("value")
    )


def write_product_text(product: DataFrame, root: str) -> None:
    """One folder per pair; lines ``[i, k]<TAB>value``."""
    line = product_cell_line(F.col("i"), F.col("j"), F.col("value"))
    product.select("pair", line.alias("line")).write.mode("overwrite").partitionBy("pair").text(root)


def write_bad_lines(scan: ProductScan, path: str) -> None:
    """Write the lines that could not be read, one folder per pair."""
    scan.bad_lines.write.mode("overwrite").partitionBy("pair").text(path)


class ProductScan(NamedTuple):
    cells: DataFrame
    bad_lines: DataFrame


_KEY = r"^\[[ ]*(-?[0-9]+)[ ]*,[ ]*(-?[0-9]+)[ ]*\]$"


def read_product_text(spark: SparkSession, root: str) -> ProductScan:
    """``pair, i, j, value`` from product lines; malformed lines set aside.

    A line needs a tab, a key of exactly two 64-bit integers and a number.
    """
    raw = _read_lines(spark, root).select(F.col("value").alias("line"), folder_name().alias("pair"))
    has_tab = F.col("line").contains("\t")
    key = F.substring_index("line", "\t", 1)
    val = F.expr("substr(line, instr(line, '\t') + 1)")
    parsed = raw.select(
        "pair", "line",
        F.when(has_tab & key.rlike(_KEY), F.regexp_extract(key, _KEY, 1).try_cast("bigint")).alias("i"),
        F.when(has_tab & key.rlike(_KEY), F.regexp_extract(key, _KEY, 2).try_cast("bigint")).alias("j"),
        F.when(has_tab, val.try_cast("double")).alias("value"),
    )
    ok = F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("value").isNotNull()
    return ProductScan(
        parsed.filter(ok).select("pair", "i", "j", "value"),
        parsed.filter(~ok).select("pair", "line"),
    )
