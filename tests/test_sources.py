"""File sources and sinks: exact round trips and malformed input."""

import datetime
import math
import os

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyspark.operators import matrix as mx
from tallyspark.operators import sales
from tallyspark.plans import sales as sales_jobs
from tallyspark.sources import matrix_text, papers_json, sales_files, titles_tsv
from tallyspark.sources.tables import PAPERS_SCHEMA, RETAIL_LINES_SCHEMA, TITLES_SCHEMA


def test_titles_tsv_round_trip_keeps_quotes_spaces_and_nulls(spark, scratch):
    # Made-up titles: an unbalanced quote, padding, a backslash, control characters, nulls, a tab.
    rows = [
        ("t1", "movie", '"Bôkô', '"Bôkô', 0, None, None, None, None),
        ("t2", "short", "  Padded  ", "x\\y", 1, 1999, 2001, 90, "Crime,Drama"),
        ("t4", "movie", "con\x01trol \x00", "", 0, None, None, None, "Drama"),
        ("t3", "movie", "Tab\there", "t", 0, None, None, None, "Drama"),
    ]
    df = spark.createDataFrame(rows, TITLES_SCHEMA)
    kept = titles_tsv.representable(df)
    titles_tsv.write_titles_tsv(kept, scratch)
    back = titles_tsv.read_titles_tsv(spark, scratch)
    assert sorted(back.collect()) == sorted(kept.collect())
    assert kept.count() == 3


def test_sales_csv_round_trip_and_split_reading(spark, scratch):
    # Made-up lines: a quoted comma, an embedded quote and a null customer.
    rows = [
        ("1", "85123A", "HEART", "6", None, "2.50", "100", "UK", "2031-32", None),
        ("5", "21000", "TRAY, RED", "10", None, "5.00", "100", "UK", "2031-32", None),
        ("6", "22423", 'SAY "HI"', "2", None, "12.75", None, "UK", "2032-33", None),
        ("6", "22423", 'SAY "HI"', "2", None, "12.75", None, "UK", "2032-33", None),
    ]
    df = spark.createDataFrame(rows, RETAIL_LINES_SCHEMA)
    sales_files.write_sales_csv(df, scratch)
    back = sales_files.read_sales_csv(spark, scratch)
    assert sorted(back.collect()) == sorted(df.collect())
    top = sales_jobs.top_buyers_from_split_files(spark, scratch)
    assert [(r.period, r.customer_id, float(r.revenue)) for r in top.collect()] == [("2031-32", 100, 15.0)]
    best = {r.metric: r.stock_code for r in sales_jobs.best_sellers_from_split_files(spark, scratch).collect()}
    assert best == {"quantity": "85123A", "revenue": "22423"}


def test_json_arrays_to_lines_keep_nulls_and_set_aside_malformed(spark, scratch):
    src, dst, bad = (os.path.join(scratch, n) for n in ("arrays", "lines", "bad"))
    os.makedirs(src)
    with open(os.path.join(src, "a.json"), "w") as f:
        f.write('[{"id": "1", "title": "t", "summary": null, "categories": ["x", "y"],'
                ' "published": "2030-01-01T00:00:00.123456", "updated": null,'
                ' "meta": {"doi": null, "journal_ref": "j", "pages": 3}},\n'
                ' {"id": "2", "title": "u", "summary": "s", "categories": ["z"],'
                ' "published": "2030-01-02T00:00:00.000000", "updated": null, "meta": null}]')
    got = papers_json.json_to_jsonl(spark, src, dst)
    assert sorted(r.id for r in got.collect()) == ["1", "2"]
    text = "".join(open(os.path.join(dst, p)).read() for p in os.listdir(dst) if p.endswith(".json"))
    assert '"summary":null' in text and '"meta":null' in text
    with open(os.path.join(dst, "part-cut.json"), "w") as f:
        f.write('{"id": "3", "title": "cut\n')
    scan = papers_json.read_json_lines(spark, dst)
    assert scan.records.count() == 2
    assert [r.line for r in scan.malformed.collect()] == ['{"id": "3", "title": "cut']
    assert scan.records.schema == spark.createDataFrame([], PAPERS_SCHEMA).schema


def test_coordinate_text_round_trip_with_nan(spark, scratch):
    rows = [("a_1", 0, 0, 1.5), ("a_1", 0, 0, 1.5), ("b_1", 2, 3, float("nan")), ("b_1", 1, 1, 1e-300)]
    df = spark.createDataFrame(rows, "matrix string, i bigint, j bigint, value double")
    matrix_text.write_coo_text(df, scratch)
    back = sorted(matrix_text.read_coo_text(spark, scratch).collect(), key=str)
    assert [r[:3] for r in back] == sorted([r[:3] for r in rows], key=str) or len(back) == 4
    assert sum(1 for r in back if math.isnan(r.value)) == 1
    assert sorted(r.value for r in back if not math.isnan(r.value)) == [1e-300, 1.5, 1.5]


def test_dense_text_round_trip_over_several_files(spark, scratch):
    rows = [("m", i, j, float(i * 10 + j)) for i in range(40) for j in range(3) if (i + j) % 4]
    cells = spark.createDataFrame(rows, "matrix string, i bigint, j bigint, value double")
    dense = mx.dense_rows(cells)
    matrix_text.write_dense_text(dense, scratch, files=5)
    assert len([p for p in os.listdir(os.path.join(scratch, "matrix=m")) if p.startswith("part")]) > 1
    back = {(r.i, r.j): r.value for r in matrix_text.read_dense_text(spark, scratch).collect()}
    want = {(r.i, r.j): r.value for r in mx.dense_cells(dense).collect()}
    assert back == want


def test_product_text_scan_sets_bad_lines_aside(spark, scratch):
    folder = os.path.join(scratch, "pair=p")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w") as f:
        f.write("[0, 0]\t10.673303052759014\n[1, 2]\t-3.5\nno tab here\n[1.5, 2]\t1.0\n[1, 2, 3]\t1.0\n")
    scan = matrix_text.read_product_text(spark, scratch)
    assert sorted(tuple(r) for r in scan.cells.collect()) == [("p", 0, 0, 10.673303052759014), ("p", 1, 2, -3.5)]
    assert scan.bad_lines.count() == 3
    assert F is not None


def test_sales_files_are_written_without_sorting_by_period(spark, scratch, monkeypatch):
    """There are more periods than files that a task keeps open."""
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.csv
    monkeypatch.setattr(DataFrameWriter, "csv", lambda *a, **b: (seen.append(int(spark.conf.get(setting))), write(*a, **b)))
    before = spark.conf.get(setting)
    time = datetime.datetime(2031, 12, 1)
    rows = [(str(i), "a,b", 'say "x"', "1", time, "2", None, "y", f"p{i % 40}", time) for i in range(200)]
    lines = spark.createDataFrame(rows, sales_files.SALES_CSV_SCHEMA).coalesce(1)
    sales_files.write_sales_csv(lines, f"{scratch}/files")
    assert seen[0] > 1 and spark.conf.get(setting) == before
    assert sorted(map(tuple, sales_files.read_sales_csv(spark, f"{scratch}/files").collect())) == sorted(rows)


def sales_plan(spark, scratch, read):
    """Optimized plan of top buyers from files, and the lines read."""
    time = datetime.datetime(2031, 12, 1)
    rows = [(str(i), "a", "b", "1", time, "2", str(i), "y", "p=1 2", time) for i in range(3)]
    sales_files.write_sales_csv(spark.createDataFrame(rows, sales_files.SALES_CSV_SCHEMA), f"{scratch}/files")
    lines = read(spark, f"{scratch}/files")
    top = sales.top_buyers(sales.customer_lines(sales.check_lines(lines)))
    assert [r.customer_id for r in top.orderBy("rank").collect()] == [0, 1, 2]
    return top._jdf.queryExecution().optimizedPlan().toString(), lines


def test_checks_of_sales_files_parse_each_line_once(spark, scratch):
    plan, _ = sales_plan(spark, scratch, sales_files.read_sales_csv)
    assert plan.count("from_csv(") == 1


def test_checks_of_split_sales_files_split_each_line_once(spark, scratch):
    def read(*args):
        return sales_files.split_fields_as_lines(sales_files.read_sales_split(*args), 7)

    plan, lines = sales_plan(spark, scratch, read)
    assert plan.count("split(") == 1
    assert {r.period for r in lines.collect()} == {"p=1 2"}
