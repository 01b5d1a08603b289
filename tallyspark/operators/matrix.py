"""Matrices stored as coordinate cells ``(matrix, i, j, value)``: products,
zero-filled shapes, reconciliation and dense-row conversion.

Cells are matched by index value, never by position, so sparse and
rectangular operands work.  Cells delivered twice are the same cell.

Product plan: the operand that is small enough (its bytes are checked) is
broadcast, and the other one is hash-partitioned by output row or column; every
product term of an output cell is then made and summed inside one task, and
the aggregation needs no further shuffle.  Two large operands are multiplied as
packed blocks (``matrix_blocks``).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import WHITESPACE_CLASS
from tallyspark.operators.joins import BROADCAST_BYTES, bounded_broadcast
from tallyspark.operators.matrix_blocks import dealt, every, multiply_blocks
from tallyspark.operators.numbering import number_rows
from tallyspark.session import materialize

# Default absolute tolerance of product checks.
DEFAULT_TOLERANCE = 1e-10
# Cells in a block of rows or columns, and in one bucket of it, when neither operand can be broadcast.
BLOCK_CELLS = 16_000_000
BUCKET_CELLS = 1_000_000
# Rows, and columns, in a block of dense ones.
BLOCK_ROWS = 1000
# Row or column numbers made at once.
NUMBERS_PER_BLOCK = 1 << 16
# Line numbers per numbering bucket when converting dense text.
LINES_PER_BUCKET = 1 << 16


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per (matrix, i, j); repeated deliveries of a cell count once."""
    return cells.dropDuplicates(["matrix", "i", "j"])


def named_operands(cells: DataFrame, prefix: str) -> DataFrame:
    """Cells of matrices named ``<prefix><s>`` as ``pair = s, i, j, value``."""
    pattern = f"^{prefix}(.+)$"
    return cells.filter(F.col("matrix").rlike(pattern)).select(
        F.regexp_extract("matrix", pattern, 1).alias("pair"), "i", "j", "value"
    )


def operand_pairs(cells: DataFrame, left: str = "a_", right: str = "b_") -> tuple[DataFrame, DataFrame]:
    """Left and right operands of every pair.

    Repeated deliveries of a cell are kept here; each consumer removes them
    with a map-side partial aggregate before its own shuffle.
    """
    return named_operands(cells, left), named_operands(cells, right)


def _distinct_operand(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["pair", "i", "j"])


def multiply(
    a: DataFrame, b: DataFrame, broadcast_bytes: int = BROADCAST_BYTES, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """``pair, i, j, value``: C[i, k] = Σ_j A[i, j] · B[j, k] per pair.

    Only (i, k) with at least one stored pair of terms appear; a stored zero
    counts as stored.
    """
    # Copies are removed first (map-side, so a cell delivered many times never
    # lands in one task).
    left = _distinct_operand(a).select("pair", "i", F.col("j").alias("_inner"), F.col("value").alias("_a"))
    right = _distinct_operand(b).select(
        "pair", F.col("i").alias("_inner"), F.col("j").alias("_k"), F.col("value").alias("_b")
    )
    inner = ["pair", "_inner"]
    if (small := bounded_broadcast(right, broadcast_bytes)) is not right:
        terms = left.repartition("pair", "i").join(small, inner)
    elif (small := bounded_broadcast(left, broadcast_bytes)) is not left:
        terms = right.repartition("pair", "_k").join(small, inner)
    else:
        rows, cols = (max(-(-x.count() // block_cells), 1) for x in (a, b))
        return multiply_blocks(a, b, rows, cols, -(-block_cells // BUCKET_CELLS))
    return terms.groupBy("pair", "i", F.col("_k").alias("j")).agg(
        F.sum(F.col("_a") * F.col("_b")).alias("value")
    )


def product_shape(a: DataFrame, b: DataFrame) -> DataFrame:
    """``pair, n_rows, n_cols``: rows up to A's largest i, columns up to B's largest j."""
    rows = a.groupBy("pair").agg((F.max("i") + 1).alias("n_rows"))
    cols = b.groupBy("pair").agg((F.max("j") + 1).alias("n_cols"))
    return rows.join(cols, "pair")


def each_below(df: DataFrame, count: str, out: str) -> DataFrame:
    """Each row once for every number ``out`` below its ``count``.

    Numbers are made in blocks, so that no array or task holds all of them.
    """
    zero, size = F.lit(0).cast("bigint"), F.lit(NUMBERS_PER_BLOCK).cast("bigint")
    last = F.floor((F.col(count) - 1) / size)
    blocks = df.select("*", F.explode(F.sequence(zero, last)).alias("_block")).repartition(*df.columns, "_block")
    start = F.col("_block") * size
    numbers = F.sequence(start, F.least(start + size, F.col(count)) - 1)
    return blocks.select(*df.columns, F.explode(numbers).alias(out))


def full_grid(shape: DataFrame) -> DataFrame:
    """Every ``(pair, i, j)`` of each shape."""
    return each_below(each_below(shape, "n_rows", "i"), "n_cols", "j").select("pair", "i", "j")


def multiply_filled(a: DataFrame, b: DataFrame) -> DataFrame:
    """The product over its full shape, 0 where no pair of terms contributes."""
    product = multiply(a, b)
    return (
        full_grid(product_shape(a, b))
        .join(product, ["pair", "i", "j"], "left")
        .select("pair", "i", "j", F.coalesce("value", F.lit(0.0)).alias("value"))
    )


def transpose(cells: DataFrame) -> DataFrame:
    return cells.select(*[c for c in cells.columns if c not in ("i", "j")],
                        F.col("j").alias("i"), F.col("i").alias("j"))


def _compare(expected: DataFrame, actual: DataFrame, key: str, tol: float) -> DataFrame:
    x = expected.select(key, "i", "j", F.col("value").alias("expected"), F.lit(True).alias("_x"))
    y = actual.select(key, "i", "j", F.col("value").alias("actual"), F.lit(True).alias("_y"))
    both = x.join(y, [key, "i", "j"], "full")
    in_x, in_y = F.col("_x").isNotNull(), F.col("_y").isNotNull()
    ex, ac = F.col("expected"), F.col("actual")
    has_nan = F.isnan(ex) | F.isnan(ac)
    # Equal infinities do not differ, though their difference is not a number.
    apart = F.when(ex == ac, F.lit(0.0)).otherwise(F.abs(ex - ac))
    kind = (
        F.when(in_x & ~in_y, F.lit("missing"))
        .when(~in_x & in_y, F.lit("extra"))
        .when(has_nan | (apart > tol), F.lit("mismatch"))
    )
    diff = F.when(in_x & in_y & ~has_nan, apart)
    return both.select(key, "i", "j", "expected", "actual", kind.alias("kind"), diff.alias("diff"))


def reconcile(expected: DataFrame, actual: DataFrame, tol: float = DEFAULT_TOLERANCE,
              key: str = "pair") -> DataFrame:
    """``pair, cells, mismatched, missing, extra, max_abs_diff, ok`` per pair.

    No zero filling: an absent cell is missing or extra.  NaN never matches.
    """
    cmp = _compare(expected, actual, key, tol)
    k = F.col("kind")
    out = cmp.groupBy(key).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(k == "mismatch").alias("mismatched"),
        F.count_if(k == "missing").alias("missing"),
        F.count_if(k == "extra").alias("extra"),
        F.max("diff").alias("max_abs_diff"),
    )
    return out.withColumn(
        "ok", (F.col("mismatched") == 0) & (F.col("missing") == 0) & (F.col("extra") == 0)
    )


def reconcile_cells(expected: DataFrame, actual: DataFrame, tol: float = DEFAULT_TOLERANCE,
                    key: str = "pair") -> DataFrame:
    """``pair, i, j, kind, expected, actual`` for every cell out of tolerance."""
    cmp = _compare(expected, actual, key, tol)
    return cmp.filter(F.col("kind").isNotNull()).select(key, "i", "j", "kind", "expected", "actual")


def expected_actual(cells: DataFrame, expected: str = "x_", actual: str = "y_") -> tuple[DataFrame, DataFrame]:
    """Expected and actual copies of every group, duplicates removed."""
    x, y = operand_pairs(cells, expected, actual)
    return _distinct_operand(x), _distinct_operand(y)


def dense_rows(cells: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """``matrix, i, values``: every row 0..max i of each matrix, zero-filled.

    Row width is 1 + the largest stored j, or the ``widths`` table's
    ``n_cols``.  Rows are assembled by sorting stored cells with zero cells for
    the absent columns (no per-element lookups), so a row costs O(m log m).
    """
    c = distinct_cells(cells)
    shape = c.groupBy("matrix").agg(
        (F.max("i") + 1).alias("n_rows"), (F.max("j") + 1).alias("n_cols")
    )
    if widths is not None:
        shape = shape.drop("n_cols").join(widths, "matrix")
    stored = c.groupBy("matrix", "i").agg(
        F.collect_list(F.struct(F.col("j"), F.col("value"))).alias("_cells")
    )
    grid = each_below(shape, "n_rows", "i")
    row = F.coalesce(F.col("_cells"), F.array().cast("array<struct<j:bigint,value:double>>"))
    absent = F.array_except(
        F.sequence(F.lit(0).cast("bigint"), F.col("n_cols") - 1), F.transform(row, lambda s: s["j"])
    )
    zeros = F.transform(absent, lambda j: F.struct(j.alias("j"), F.lit(0.0).alias("value")))
    values = F.transform(F.sort_array(F.concat(row, zeros)), lambda s: s["value"])
    return grid.join(stored, ["matrix", "i"], "left").select("matrix", "i", values.alias("values"))


def dense_cells(dense: DataFrame) -> DataFrame:
    """``matrix, i, j, value`` for every element of dense rows, zeros included."""
    return dense.select("matrix", "i", F.posexplode("values").alias("j", "value")).select(
        "matrix", "i", F.col("j").cast("bigint").alias("j"), "value"
    )


def multiply_dense(
    a: DataFrame, b: DataFrame, broadcast_bytes: int = BROADCAST_BYTES, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The product over its full shape, recomputed from dense rows and columns.

    Every zero-filled row of A is multiplied with every zero-filled column of B
    as arrays, without the join on the inner index that ``multiply`` uses.  If
    the columns are too large to broadcast, blocks of ``block_rows`` rows meet
    blocks of as many columns.
    """
    inner = (
        a.groupBy("pair").agg((F.max("j") + 1).alias("_wa"))
        .join(b.groupBy("pair").agg((F.max("i") + 1).alias("_wb")), "pair")
        .select(F.col("pair").alias("matrix"), F.greatest("_wa", "_wb").alias("n_cols"))
    )
    rows = dense_rows(a.withColumnRenamed("pair", "matrix"), inner)
    cols = dense_rows(transpose(b).withColumnRenamed("pair", "matrix"), inner)
    cols = cols.select("matrix", F.col("i").alias("j"), F.col("values").alias("_col"))
    products = F.zip_with("values", "_col", lambda x, y: x * y)
    if (small := bounded_broadcast(cols, broadcast_bytes)) is not cols:
        met = rows.repartition("matrix", "i").join(small, "matrix")
    else:
        n, m = (max(-(-x.count() // block_rows), 1) for x in (rows, cols))
        rows = rows.select("*", dealt("i", n).alias("_rows"), every(m).alias("_cols"))
        cols = cols.select("*", dealt("j", m).alias("_cols"), every(n).alias("_rows"))
        met = rows.join(cols, ["matrix", "_rows", "_cols"])
    return met.select(
        F.col("matrix").alias("pair"), "i", "j",
        F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias("value"),
    )


class DenseCells(NamedTuple):
    cells: DataFrame
    ragged: DataFrame


def dense_lines_to_cells(lines: DataFrame) -> DenseCells:
    """Dense text lines ``(matrix, line_no, line)`` to coordinate cells.

    Data lines are those neither blank nor starting with ``#`` (after white
    space); the row index is the 0-based position among data lines by
    ``line_no``, the column index the position within the line.  Matrices
    whose data lines differ in length are left out and listed in ``ragged``.
    """
    ws = WHITESPACE_CLASS
    data = lines.filter(
        ~F.col("line").rlike(rf"^[{ws}]*$") & ~F.col("line").rlike(rf"^[{ws}]*#")
    )
    stripped = F.regexp_replace("line", rf"^[{ws}]+|[{ws}]+$", "")
    parsed = data.select("matrix", "line_no", F.split(stripped, rf"[{ws}]+").alias("values"))
    # Line counts and widths per block of lines serve the numbering and the width check.
    bucket = F.floor(F.col("line_no") / LINES_PER_BUCKET)
    blocks = materialize(
        parsed.groupBy("matrix", bucket.alias("_b0")).agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(F.size("values")).alias("min_width"),
            F.max(F.size("values")).alias("max_width"),
        )
    )
    numbered = number_rows(parsed, ["matrix"], [bucket], [F.col("line_no")], "i", counts=blocks)
    widths = blocks.groupBy("matrix").agg(
        F.min("min_width").alias("min_width"), F.max("max_width").alias("max_width")
    )
    ragged = widths.filter(F.col("min_width") != F.col("max_width"))
    good = numbered.join(bounded_broadcast(ragged.select("matrix")), "matrix", "left_anti")
    cells = good.select("matrix", "i", F.posexplode("values").alias("j", "v")).select(
        "matrix", "i", F.col("j").cast("bigint").alias("j"), F.col("v").cast("double").alias("value")
    )
    return DenseCells(cells, ragged)


def value_text(value: Column) -> Column:
    """A double as text that parses back to the same value; NaN as ``nan``."""
    return F.when(F.isnan(value), F.lit("nan")).otherwise(value.cast("string"))
