"""Matrix products, shapes, reconciliation and dense conversion."""

import numpy as np
import pytest

from tallyspark.operators import matrix as mx

M = [[1, 2, 3, 4], [4, 5, 6, 7], [3, 3, 3, 3]]
N = [[10, 10], [20, 20], [30, 30], [40, 40]]


def _cells(spark, name, arr, skip_zero=False):
    rows = [(name, i, j, float(v)) for i, r in enumerate(arr) for j, v in enumerate(r)
            if not (skip_zero and v == 0)]
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "matrix string, i bigint, j bigint, value double")


def _dense(df, n, m):
    out = np.zeros((n, m))
    for r in df.collect():
        out[r.i, r.j] = r.value
    return out


def test_product_of_dense_pair(spark):
    cells = _df(spark, _cells(spark, "a_1", M) + _cells(spark, "b_1", N))
    a, b = mx.operand_pairs(cells)
    assert np.allclose(_dense(mx.multiply(a, b), 3, 2), np.array(M) @ np.array(N))


def test_sparse_operand_matched_by_index_not_position(spark):
    rows = _cells(spark, "a_s", [[0, 2], [3, 4]], skip_zero=True) + _cells(spark, "b_s", [[5, 6], [7, 8]])
    a, b = mx.operand_pairs(_df(spark, rows + rows[:1]))  # a repeated cell counts once
    got = {(r.i, r.j): r.value for r in mx.multiply(a, b).collect()}
    assert got == {(0, 0): 14.0, (0, 1): 16.0, (1, 0): 43.0, (1, 1): 50.0}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_sparse_rectangular_against_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    A = rng.normal(size=(7, 5)) * (rng.random((7, 5)) < 0.5)
    B = rng.normal(size=(5, 9)) * (rng.random((5, 9)) < 0.5)
    rows = _cells(spark, "a_r", A, True) + _cells(spark, "b_r", B, True)
    a, b = mx.operand_pairs(_df(spark, rows))
    filled = mx.multiply_filled(a, b)
    n, m = int(max(r[1] for r in rows if r[0] == "a_r")) + 1, int(max(r[2] for r in rows if r[0] == "b_r")) + 1
    assert filled.count() == n * m
    assert np.allclose(_dense(filled, n, m), (A @ B)[:n, :m], atol=1e-10)
    check = mx.reconcile(mx.multiply_dense(a, b), filled).first()
    assert check.mismatched == 0 and check.missing == 0 and check.extra == 0


def test_no_contributing_pair_is_omitted_but_filled_with_zero(spark):
    rows = [("a_z", 0, 0, 1.0), ("a_z", 1, 1, 1.0), ("b_z", 0, 0, 2.0)]
    a, b = mx.operand_pairs(_df(spark, rows))
    assert {(r.i, r.j) for r in mx.multiply(a, b).collect()} == {(0, 0)}
    filled = {(r.i, r.j): r.value for r in mx.multiply_filled(a, b).collect()}
    assert filled == {(0, 0): 2.0, (1, 0): 0.0}


def test_reconcile_kinds(spark):
    base = _cells(spark, "x_g", [[300.0, 300.0], [600.0, 600.0], [300.0, 300.0]])
    actual = [("y_g", i, j, v) for _, i, j, v in base]
    actual[0] = ("y_g", 0, 0, 300.0 + 1e-12)   # within tolerance
    actual[1] = ("y_g", 0, 1, 300.0 + 1e-9)    # out of tolerance
    actual[2] = ("y_g", 1, 0, float("nan"))    # NaN never matches
    del actual[3]                              # (1, 1) missing
    actual.append(("y_g", 5, 5, 1.0))          # extra
    x, y = mx.expected_actual(_df(spark, base + actual))
    r = mx.reconcile(x, y).first()
    assert (r.cells, r.mismatched, r.missing, r.extra, r.ok) == (7, 2, 1, 1, False)
    assert r.max_abs_diff == pytest.approx(1e-9, rel=1e-3)
    kinds = sorted((c.i, c.j, c.kind) for c in mx.reconcile_cells(x, y).collect())
    assert kinds == [(0, 1, "mismatch"), (1, 0, "mismatch"), (1, 1, "missing"), (5, 5, "extra")]


def test_dense_rows_fill_missing_cells_and_rows(spark):
    rows = [("m", 0, 0, 1.0), ("m", 2, 1, 2.0), ("m", 2, 1, 2.0), ("m", 0, 2, float("nan"))]
    got = sorted((r.i, r.values) for r in mx.dense_rows(_df(spark, rows)).collect())
    assert got[0][0] == 0 and got[0][1][:2] == [1.0, 0.0] and np.isnan(got[0][1][2])
    assert got[1:] == [(1, [0.0, 0.0, 0.0]), (2, [0.0, 2.0, 0.0])]


def test_dense_lines_skip_blank_and_comments_and_report_ragged(spark):
    lines = spark.createDataFrame(
        [("d", 1, "# header"), ("d", 2, "1 2  3"), ("d", 3, "   "), ("d", 4, " 4 5 6 "),
         ("r", 1, "1 2"), ("r", 2, "1 2 3")],
        "matrix string, line_no bigint, line string",
    )
    out = mx.dense_lines_to_cells(lines)
    got = sorted((r.matrix, r.i, r.j, r.value) for r in out.cells.collect())
    assert got == [("d", 0, 0, 1.0), ("d", 0, 1, 2.0), ("d", 0, 2, 3.0),
                   ("d", 1, 0, 4.0), ("d", 1, 1, 5.0), ("d", 1, 2, 6.0)]
    assert [r.matrix for r in out.ragged.collect()] == ["r"]


def test_row_numbering_across_buckets(spark):
    from pyspark.sql import functions as F

    from tallyspark.operators.numbering import number_rows

    df = spark.range(0, 5000, 3).select(F.lit("m").alias("g"), F.col("id").alias("line_no")).repartition(7)
    got = number_rows(df, ["g"], [F.floor(F.col("line_no") / 100)], [F.col("line_no")], "pos")
    assert sorted((r.line_no, r.pos) for r in got.collect()) == [(3 * k, k) for k in range(1667)]


def test_products_in_blocks_when_nothing_is_broadcast(spark):
    rng = np.random.default_rng(7)
    A = rng.normal(size=(9, 4)) * (rng.random((9, 4)) < 0.7)
    B = rng.normal(size=(4, 6))
    a, b = mx.operand_pairs(_df(spark, _cells(spark, "a_q", A, True) + _cells(spark, "b_q", B, True)))
    product = mx.multiply(a, b, broadcast_bytes=0, block_cells=100)
    plan = product._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    n = int(max(r.i for r in a.collect())) + 1
    assert np.allclose(_dense(product, n, 6), (A @ B)[:n], atol=1e-10)
    dense = mx.multiply_dense(a, b, broadcast_bytes=0, block_rows=2)
    assert np.allclose(_dense(dense, n, 6), (A @ B)[:n], atol=1e-10)
