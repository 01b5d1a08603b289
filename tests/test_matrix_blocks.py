"""Products of packed blocks against products cell by cell."""

import random

import numpy as np
import pytest

from tallyspark.operators.matrix_blocks import multiply_blocks

CELLS = "pair string, i long, j long, value double"


def cells(rnd, pair, rows, columns, share, far=1):
    found = [(pair, i * far, j * far, round(rnd.uniform(-9, 9), 3)) for i in range(rows) for j in range(columns) if rnd.random() < share]
    return found + found[:7]


def plain_product(a, b):
    out = {}
    right = {}
    for pair, k, j, value in set(b):
        right.setdefault((pair, k), []).append((j, value))
    for pair, i, k, value in set(a):
        for j, other in right.get((pair, k), ()):
            out[pair, i, j] = out.get((pair, i, j), 0.0) + value * other
    return out


@pytest.mark.parametrize("blocks", [(1, 1, 1), (3, 2, 5)])
def test_product_matches_cell_by_cell(spark, blocks):
    """Dense, sparse and far-apart cells; zeros, infinities and cells delivered twice."""
    rnd = random.Random(1)
    a = cells(rnd, "dense", 40, 30, 0.9) + cells(rnd, "sparse", 60, 70, 0.02) + cells(rnd, "far", 9, 9, 0.4, 10**12)
    b = cells(rnd, "dense", 30, 50, 0.8) + cells(rnd, "sparse", 70, 40, 0.03) + cells(rnd, "far", 9, 9, 0.4, 10**12)
    a += [("odd", 0, 0, float("inf")), ("odd", 0, 1, 0.0), ("odd", 1, 1, 2.0), ("alone", 1, 1, 1.0)]
    b += [("odd", 0, 0, 1.0), ("odd", 1, 1, 3.0), ("other", 1, 1, 1.0)]
    found = multiply_blocks(spark.createDataFrame(a, CELLS), spark.createDataFrame(b, CELLS), *blocks).collect()
    expected = plain_product(a, b)
    assert len(found) == len(expected)
    assert {(r.pair, r.i, r.j) for r in found} == set(expected)
    np.testing.assert_allclose([r.value for r in found], [expected[r.pair, r.i, r.j] for r in found], rtol=1e-9, atol=1e-9)


def test_operands_move_once(spark):
    table = spark.createDataFrame([("x", 0, 0, 1.0)], CELLS)
    plan = multiply_blocks(table, table, 2, 2, 2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_no_cells(spark):
    table = spark.createDataFrame([], CELLS)
    assert multiply_blocks(table, table, 2, 2, 2).collect() == []
