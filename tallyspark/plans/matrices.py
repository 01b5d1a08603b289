"""Matrix jobs over ``matrix_cells`` and ``dense_rows``.

Operand pairs are ``a_<s>`` times ``b_<s>``; reconciliation compares the
expected copy ``x_<g>`` with the computed copy ``y_<g>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import matrix as mx
from tallyspark.session import materialize, work_folder
from tallyspark.sources import matrix_text
from tallyspark.sources.tables import read_table


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_cells")


def matrix_multiply(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Product of each stored operand pair; also written as ``[i, k]<TAB>value`` lines."""
    a, b = mx.operand_pairs(_cells(spark, data_dir))
    product = mx.multiply(a, b).transform(materialize)
    matrix_text.write_product_text(product, output or work_folder(spark, "matrix_multiply"))
    return product


def matrix_multiply_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product of each operand pair over its full shape, zeros where nothing contributes."""
    a, b = mx.operand_pairs(_cells(spark, data_dir))
    return mx.multiply_filled(a, b)


def matrix_multiply_and_check(spark: SparkSession, data_dir: str, tol: float = mx.DEFAULT_TOLERANCE) -> DataFrame:
    """Each filled product checked against a dense recomputation of the same product."""
    a, b = mx.operand_pairs(_cells(spark, data_dir))
    check = mx.reconcile(mx.multiply_dense(a, b), mx.multiply_filled(a, b), tol)
    return check.select("pair", "cells", "mismatched", "max_abs_diff", (check.mismatched == 0).alias("ok"))


def matrix_reconcile(spark: SparkSession, data_dir: str, tol: float = mx.DEFAULT_TOLERANCE) -> DataFrame:
    """Each computed copy checked against its expected matrix within ``tol``."""
    x, y = mx.expected_actual(_cells(spark, data_dir))
    return mx.reconcile(x, y, tol)


def matrix_reconcile_cells(spark: SparkSession, data_dir: str, tol: float = mx.DEFAULT_TOLERANCE) -> DataFrame:
    """The cells where a computed copy differs from its expected matrix."""
    x, y = mx.expected_actual(_cells(spark, data_dir))
    return mx.reconcile_cells(x, y, tol)


def dense_to_coo(spark: SparkSession, data_dir: str, ragged_output: str | None = None) -> DataFrame:
    """Dense matrix lines as one coordinate row per value; ragged matrices are
    written to a side output and left out."""
    result = mx.dense_lines_to_cells(read_table(spark, data_dir, "dense_rows"))
    result.ragged.write.mode("overwrite").parquet(ragged_output or work_folder(spark, "dense_to_coo_ragged"))
    return result.cells


def dense_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every coordinate matrix as zero-filled dense rows; also written as text,
    one folder per matrix, one line per row in row order."""
    dense = mx.dense_rows(_cells(spark, data_dir)).transform(materialize)
    matrix_text.write_dense_text(dense, output or work_folder(spark, "dense_export"))
    return dense


# Expected-result SQL (DuckDB dialect) stating what the matrix jobs return, over
# tables registered under their own names.  Used to test the jobs.

MATRIX_MULTIPLY_SQL = r"""
WITH c AS (SELECT DISTINCT matrix, i, j, value FROM matrix_cells),
a AS (SELECT regexp_extract(matrix, '^a_(.+)$', 1) AS pair, i, j, value FROM c
      WHERE regexp_matches(matrix, '^a_.+$')),
b AS (SELECT regexp_extract(matrix, '^b_(.+)$', 1) AS pair, i, j, value FROM c
      WHERE regexp_matches(matrix, '^b_.+$'))
SELECT a.pair, a.i, b.j, sum(a.value * b.value) AS value
FROM a JOIN b ON a.pair = b.pair AND a.j = b.i
GROUP BY a.pair, a.i, b.j
"""

MATRIX_RECONCILE_SQL = r"""
WITH c AS (SELECT DISTINCT matrix, i, j, value FROM matrix_cells),
x AS (SELECT regexp_extract(matrix, '^x_(.+)$', 1) AS pair, i, j, value FROM c
      WHERE regexp_matches(matrix, '^x_.+$')),
y AS (SELECT regexp_extract(matrix, '^y_(.+)$', 1) AS pair, i, j, value FROM c
      WHERE regexp_matches(matrix, '^y_.+$')),
cmp AS (
    SELECT coalesce(x.pair, y.pair) AS pair,
        CASE WHEN y.pair IS NULL THEN 'missing'
             WHEN x.pair IS NULL THEN 'extra'
             WHEN isnan(x.value) OR isnan(y.value) OR (x.value <> y.value AND abs(x.value - y.value) > 1e-10) THEN 'mismatch'
        END AS kind,
        CASE WHEN x.pair IS NOT NULL AND y.pair IS NOT NULL
              AND NOT isnan(x.value) AND NOT isnan(y.value)
             THEN CASE WHEN x.value = y.value THEN 0 ELSE abs(x.value - y.value) END END AS diff
    FROM x FULL OUTER JOIN y ON x.pair = y.pair AND x.i = y.i AND x.j = y.j
)
SELECT pair, count(*)::BIGINT AS cells,
       count_if(kind = 'mismatch')::BIGINT AS mismatched,
       count_if(kind = 'missing')::BIGINT AS missing,
       count_if(kind = 'extra')::BIGINT AS extra,
       max(diff) AS max_abs_diff,
       count_if(kind IS NOT NULL) = 0 AS ok
FROM cmp GROUP BY pair
"""

MATRIX_MULTIPLY_FILLED_SQL = f"""
WITH c AS (SELECT DISTINCT matrix, i, j FROM matrix_cells),
shape AS (
    SELECT a.pair, a.n_rows, b.n_cols FROM
        (SELECT regexp_extract(matrix, '^a_(.+)$', 1) AS pair, max(i) + 1 AS n_rows
         FROM c WHERE regexp_matches(matrix, '^a_.+$') GROUP BY 1) a
    JOIN
        (SELECT regexp_extract(matrix, '^b_(.+)$', 1) AS pair, max(j) + 1 AS n_cols
         FROM c WHERE regexp_matches(matrix, '^b_.+$') GROUP BY 1) b
    USING (pair)
),
grid AS (
    SELECT pair, unnest(range(n_rows)) AS i, n_cols FROM shape
),
cells AS (SELECT pair, i, unnest(range(n_cols)) AS j FROM grid)
SELECT cells.pair, cells.i, cells.j, coalesce(p.value, 0.0) AS value
FROM cells LEFT JOIN ({MATRIX_MULTIPLY_SQL}) p
  ON p.pair = cells.pair AND p.i = cells.i AND p.j = cells.j
"""

MATRIX_RECONCILE_CELLS_SQL = r"""
WITH c AS (SELECT DISTINCT matrix, i, j, value FROM matrix_cells),
x AS (SELECT regexp_extract(matrix, '^x_(.+)$', 1) AS pair, i, j, value FROM c
      WHERE regexp_matches(matrix, '^x_.+$')),
y AS (SELECT regexp_extract(matrix, '^y_(.+)$', 1) AS pair, i, j, value FROM c
      WHERE regexp_matches(matrix, '^y_.+$')),
cmp AS (
    SELECT coalesce(x.pair, y.pair) AS pair, coalesce(x.i, y.i) AS i, coalesce(x.j, y.j) AS j,
        CASE WHEN y.pair IS NULL THEN 'missing'
             WHEN x.pair IS NULL THEN 'extra'
             WHEN isnan(x.value) OR isnan(y.value) OR (x.value <> y.value AND abs(x.value - y.value) > 1e-10) THEN 'mismatch'
        END AS kind,
        x.value AS expected, y.value AS actual
    FROM x FULL OUTER JOIN y ON x.pair = y.pair AND x.i = y.i AND x.j = y.j
)
SELECT pair, i, j, kind, expected, actual FROM cmp WHERE kind IS NOT NULL
"""

DENSE_EXPORT_SQL = r"""
WITH c AS (SELECT DISTINCT matrix, i, j, value FROM matrix_cells),
shape AS (SELECT matrix, max(i) + 1 AS n, max(j) + 1 AS m FROM c GROUP BY matrix),
grid AS (SELECT matrix, unnest(range(n)) AS i, m FROM shape),
cells AS (SELECT matrix, i, unnest(range(m)) AS j FROM grid)
SELECT g.matrix, g.i, list(coalesce(c.value, 0.0) ORDER BY g.j) AS values
FROM cells g LEFT JOIN c ON c.matrix = g.matrix AND c.i = g.i AND c.j = g.j
GROUP BY g.matrix, g.i
"""

DENSE_TO_COO_SQL = r"""
WITH d AS (SELECT DISTINCT matrix, line_no, line FROM dense_rows),
data AS (
    SELECT * FROM d
    WHERE NOT regexp_full_match(line, '[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*')
      AND NOT regexp_matches(line, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]*#')
),
num AS (
    SELECT matrix, row_number() OVER (PARTITION BY matrix ORDER BY line_no) - 1 AS i,
        regexp_split_to_array(
            regexp_replace(line, '^[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+|[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'),
            '[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+') AS vals
    FROM data
),
ragged AS (SELECT matrix FROM num GROUP BY matrix HAVING min(len(vals)) <> max(len(vals)))
SELECT matrix, i::BIGINT AS i, (pos - 1)::BIGINT AS j, vals[pos]::DOUBLE AS value
FROM (SELECT *, generate_subscripts(vals, 1) AS pos FROM num)
WHERE matrix NOT IN (SELECT matrix FROM ragged)
"""
