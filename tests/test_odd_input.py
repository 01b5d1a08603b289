"""Rows that are rare but valid: each gave a wrong result or stopped a job once."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.numbers import parse_decimal, parse_integer
from tallyspark.functions.stemming import porter_stem
from tallyspark.operators import matrix as mx
from tallyspark.operators import sales as so
from tallyspark.operators import similarity as sim
from tallyspark.plans import sales, titles
from tallyspark.sources import matrix_text, sales_files, titles_tsv
from tallyspark.sources.tables import RETAIL_LINES_SCHEMA, TITLES_SCHEMA
from tallyspark.streaming.totals import read_totals, write_changes


def test_numbers_may_end_in_any_white_space(spark):
    rows = spark.createDataFrame([(f"12{x}",) for x in ("", " ", "\n", "\r\n", "\x85", " ", "\t")], "v string")
    found = rows.select(parse_integer(F.col("v")), parse_decimal(F.col("v"), "decimal(14,3)")).collect()
    assert {(int(a), int(b)) for a, b in found} == {(12, 12)}


def test_long_runs_of_y_are_stemmed():
    assert porter_stem("y" * 50_000 + "ing").startswith("y" * 40_000)
    assert [porter_stem(w) for w in ("syzygy", "flying", "happy", "say")] == ["syzygi", "fli", "happi", "say"]


def test_scores_of_very_long_texts_do_not_overflow(spark):
    papers = spark.createDataFrame([("a", "word " * 60_000), ("b", "other")], "id string, summary string")
    queries = spark.createDataFrame([(1, "word " * 60_000)], "query_id bigint, query_text string")
    top = sim.top_similar(papers, sim.query_vectors(queries, []), [], k=2).collect()
    assert [(r.id, round(r.score, 9)) for r in top] == [("a", 1.0), ("b", 0.0)]


def test_equal_infinities_agree(spark):
    cells = lambda *values: spark.createDataFrame([("p", 0, j, v) for j, v in enumerate(values)], "pair string, i bigint, j bigint, value double")
    inf = math.inf
    row = mx.reconcile(cells(inf, -inf, 1.0, inf, math.nan), cells(inf, -inf, 1.0, -inf, math.nan)).first()
    assert (row.mismatched, row.max_abs_diff) == (2, inf)


def test_empty_titles_stay_empty_in_files(spark, scratch):
    rows = [("tt1", "movie", "", None, 0, 2000, None, None, "Drama"), ("tt2", "short", '"Open', "", None, None, None, 9, None)]
    table = spark.createDataFrame(rows, TITLES_SCHEMA)
    titles_tsv.write_titles_tsv(table, scratch)
    assert sorted(titles_tsv.read_titles_tsv(spark, scratch).collect()) == sorted(table.collect())


def test_matrix_names_survive_in_folder_names(spark, scratch):
    names = ["a b", "x:y", "p+q", "50%", "é", "k=v"]
    cells = spark.createDataFrame([(n, 0, 1, 2.5) for n in names], "matrix string, i bigint, j bigint, value double")
    matrix_text.write_coo_text(cells, f"{scratch}/coo")
    assert "a b_tuples" in os.listdir(f"{scratch}/coo")
    found = {r.matrix for r in matrix_text.read_coo_text(spark, f"{scratch}/coo").collect()}
    assert found == set(names)


def test_malformed_product_lines_are_set_aside(spark, scratch):
    lines = [("p", "[1, 2]\t0.5"), ("p", "[1, 2] 0.5"), ("p", "[1]\t2"), ("p", "[1, x]\t2")]
    spark.createDataFrame(lines, "pair string, line string").write.partitionBy("pair").text(f"{scratch}/in")
    scan = matrix_text.read_product_text(spark, f"{scratch}/in")
    matrix_text.write_bad_lines(scan, f"{scratch}/bad")
    assert [tuple(r) for r in scan.cells.collect()] == [("p", 1, 2, 0.5)]
    assert {r.value for r in spark.read.text(f"{scratch}/bad").collect()} == {x for _, x in lines[1:]}


def test_empty_and_missing_periods_stay_apart(spark, scratch):
    rows = [("1", "A", None, "1", None, "2", "3", None, p, None) for p in ("", None, "2031-32")]
    lines = spark.createDataFrame(rows, RETAIL_LINES_SCHEMA)
    for _ in range(2):
        sales_files.write_period_table(so.typed_lines(so.check_lines(lines)), scratch)
    assert {r.period for r in sales_files.read_period_table(spark, scratch).collect()} == {"", None, "2031-32"}


@pytest.mark.parametrize("limit", [0, 700, 1 << 20])
def test_products_are_equal_by_every_plan(spark, limit):
    """At 700 bytes only the smaller, left operand is broadcast."""
    schema = "pair string, i bigint, j bigint, value double"
    a = spark.createDataFrame([("p", i, j, float(i + 2 * j)) for i in range(2) for j in range(3)], schema)
    b = spark.createDataFrame([("p", j, k, float(j - k)) for j in range(3) for k in range(9)], schema)
    found = {(r.i, r.j): r.value for r in mx.multiply(a, b, broadcast_bytes=limit, block_cells=4).collect()}
    assert found == {(i, k): float(sum((i + 2 * j) * (j - k) for j in range(3))) for i in range(2) for k in range(9)}


def test_candidates_are_cut_before_they_move(spark, scratch):
    rows = [(f"p{i}", f"alpha beta w{i}") for i in range(50)]
    spark.createDataFrame(rows, "id string, summary string").write.parquet(f"{scratch}/papers")
    queries = spark.createDataFrame([(1, "alpha"), (2, "beta w3")], "query_id bigint, query_text string")
    vectors = sim.paper_vectors(spark.read.parquet(f"{scratch}/papers"), [], by_row=True)
    plan = sim.best_candidates(vectors, sim.query_vectors(queries, []), 3)._jdf.queryExecution().executedPlan().toString()
    join, first_cut = plan.index("BroadcastHashJoin"), plan.rindex("WindowGroupLimit")
    assert first_cut < join and "Exchange hashpartitioning" not in plan[first_cut:join]


def test_an_interrupted_batch_does_not_count(spark, scratch):
    schema = "word string, n bigint"
    write = write_changes(scratch)
    assert read_totals(spark, scratch, schema, ["word"]).count() == 0
    write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    write(spark.createDataFrame([("a", 5)], schema), 1)
    os.remove(f"{scratch}/batch=1/_SUCCESS")
    assert {tuple(r) for r in read_totals(spark, scratch, schema, ["word"]).collect()} == {("a", 1), ("b", 2)}
    write(spark.createDataFrame([("a", 6)], schema), 1)
    assert {tuple(r) for r in read_totals(spark, scratch, schema, ["word"]).collect()} == {("a", 6), ("b", 2)}


def test_revenue_by_month_of_worked_rows(spark, scratch):
    row = lambda date, quantity, price, period: ("1", "A", None, quantity, date, price, None, None, period, date)
    from datetime import datetime

    may, june = datetime(2032, 5, 31, 23, 59), datetime(2032, 6, 1)
    rows = [row(may, "2", "1.50", "x"), row(may, "-1", "0.25", "x"), row(june, "1", "4", "x"), row(june, "?", "4", "x"), row(may, "1", "1", "y")]
    spark.createDataFrame(rows, RETAIL_LINES_SCHEMA).write.parquet(f"{scratch}/retail_lines.parquet")
    found = {(r.period, r.month.month, float(r.revenue), r.lines) for r in sales.revenue_by_month(spark, scratch).collect()}
    assert found == {("x", 5, 2.75, 2), ("x", 6, 4.0, 1), ("y", 5, 1.0, 1)}


def test_keywords_by_decade_of_worked_rows(spark, scratch):
    row = lambda i, kind, title, year: (f"tt{i}", kind, title, None, 0, year, None, None, None)
    rows = [row(1, "movie", "Red the moon", 1999), row(2, "short", "red", 1990), row(3, "movie", "Moon", 2000), row(4, "video", "red", 1990), row(5, "movie", "red", None)]
    spark.createDataFrame(rows, TITLES_SCHEMA).write.parquet(f"{scratch}/titles.parquet")
    spark.createDataFrame([("the", "en")], "word string, lang string").write.parquet(f"{scratch}/stop_words.parquet")
    found = {(r.decade, r["rank"], r.word, r.n) for r in titles.title_keywords_by_decade(spark, scratch).collect()}
    assert {x for x in found if x[0] is not None} == {(1990, 1, "red", 2), (1990, 2, "moon", 1), (2000, 1, "moon", 1)}
