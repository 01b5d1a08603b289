"""Sales checks, totals and rankings on small hand-built lines."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions.numbers import NUMBER_PATTERN
from tallyspark.operators import sales
from tallyspark.sources import reports
from tallyspark.sources.tables import RETAIL_LINES_SCHEMA

# Made-up sales lines: a return, an anonymous sale, a description with a
# comma, an empty stock code and a customer id written as a decimal.
LINES = [
    ("1", "85123A", "HEART", "6", "2.50", "100"),
    ("2", "22423", "CAKESTAND", "2", "12.75", "200"),
    ("C3", "85123A", "RETURN", "-2", "2.50", "100"),
    ("4", "84077", "NO CUSTOMER", "48", "0.25", None),
    ("5", "21000", "TRAY, RED", "10", "5.00", "100"),
    ("6", "", "NO CODE", "1", "10.00", "300"),
    ("7", "POST", "DECIMAL ID", "1", "18.00", "200.0"),
]


def _lines(spark, rows=LINES, period="2031-32"):
    full = [(inv, code, d, q, None, p, c, "UK", period, None) for inv, code, d, q, p, c in rows]
    return spark.createDataFrame(full, RETAIL_LINES_SCHEMA)


def test_top_buyers_net_returns_and_skip_bad_ids(spark):
    checked = sales.check_lines(_lines(spark))
    got = [(r.rank, r.customer_id, r.revenue) for r in
           sales.top_buyers(sales.customer_lines(checked), [], 10).collect()]
    assert got == [(1, 100, Decimal("60.0000000")), (2, 200, Decimal("25.5000000")),
                   (3, 300, Decimal("10.0000000"))]


def test_best_sellers_by_quantity_and_revenue(spark):
    totals = sales.product_totals(sales.product_lines(sales.check_lines(_lines(spark))))
    got = {r.metric: (r.stock_code, r.total) for r in sales.best_sellers(totals).collect()}
    assert got == {"quantity": ("84077", Decimal("48.0000000")), "revenue": ("21000", Decimal("50.0000000"))}


def test_second_copy_doubles_totals(spark):
    once = sales.check_lines(_lines(spark))
    twice = sales.check_lines(_lines(spark).unionByName(_lines(spark)))
    a = {r.customer_id: r.revenue for r in sales.customer_revenue(sales.customer_lines(once), []).collect()}
    b = {r.customer_id: r.revenue for r in sales.customer_revenue(sales.customer_lines(twice), []).collect()}
    assert b == {k: v * 2 for k, v in a.items()}


def test_best_seller_ties_go_to_smaller_code(spark):
    rows = [("1", "B", "x", "5", "1.00", "1"), ("2", "A", "x", "5", "1.00", "1")]
    totals = sales.product_totals(sales.product_lines(sales.check_lines(_lines(spark, rows))))
    assert {r.stock_code for r in sales.best_sellers(totals).collect()} == {"A"}


def test_no_valid_line_gives_no_rows(spark):
    rows = [("1", "", "x", "N/A", "?", None)]
    checked = sales.check_lines(_lines(spark, rows))
    assert sales.best_sellers(sales.product_totals(sales.product_lines(checked))).count() == 0
    assert sales.top_buyers(sales.customer_lines(checked), [], 10).count() == 0


def test_number_parsing(spark):
    texts = ["1e2", "12.0", " 7 ", "+3", ".5", "12.", "1,25", "£2.10", "N/A", "?", "", "nan", "1_000", "1.23456",
             "\t4\u00a0", "- 1", "."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from tallyspark.functions.numbers import parse_decimal

    rows = df.select(
        parse_decimal(F.col("t"), "decimal(14,3)").alias("v"), F.col("t").rlike(NUMBER_PATTERN).alias("ok")
    ).collect()
    assert [r.v for r in rows] == [
        Decimal("100.000"), Decimal("12.000"), Decimal("7.000"), Decimal("3.000"), Decimal("0.500"),
        Decimal("12.000"), None, None, None, None, None, None, None, Decimal("1.235"), Decimal("4.000"),
        None, None,
    ]
    assert all(r.ok == (r.v is not None) for r in rows)


def test_customer_ids(spark):
    from tallyspark.functions.numbers import parse_integer

    df = spark.createDataFrame([(t,) for t in ["012345", " 12345", "12345.0", "C12345", "", None]], "t string")
    assert [r.v for r in df.select(parse_integer(F.col("t")).alias("v")).collect()] == [
        12345, 12345, None, None, None, None]


def test_rejected_lines_account_for_every_row(spark):
    checked = sales.check_lines(_lines(spark))
    rejected = {r.invoice: (r.bad_customer, r.bad_product) for r in sales.rejected_lines(checked).collect()}
    assert rejected == {"4": (True, False), "6": (False, True), "7": (True, False)}


def test_report_lines(spark):
    df = spark.createDataFrame(
        [(40000, Decimal("1234.5"), "quantity", 'A"1', Decimal("108545.0000000")),
         (7, Decimal("-0.005"), "revenue", "22423", Decimal("327813.6450000"))],
        "c bigint, r decimal(38,7), metric string, code string, total decimal(38,7)",
    )
    got = df.select(
        reports.buyer_line(F.col("c"), F.col("r")).alias("b"),
        reports.best_seller_line(F.col("metric"), F.col("code"), F.col("total")).alias("s"),
    ).collect()
    assert got[0].b == '"Customer_ID: 40000"\t"With Total Revenues: 1234.50"'
    assert got[1].b == '"Customer_ID: 7"\t"With Total Revenues: -0.01"'
    assert got[0].s == ('"The Best Selling Product in Terms of (Quantity) has:"\t'
                        '["StockCode: A\\"1", "Total Quantity: 108545.0"]')
    assert got[1].s == ('"The Best Selling Product in Terms of (Revenues) has:"\t'
                        '["StockCode: 22423", "Total Revenues: 327813.65"]')


def test_late_delivery_share_by_retail_year(spark):
    from datetime import datetime as dt

    # Made-up deliveries: an on-time December invoice, a November invoice
    # delivered in the next retail year, a late line whose price does not
    # parse, and a period holding only lines without a parsable price.
    rows = [
        ("1", "A", None, "2", dt(2031, 12, 1, 9), "5.00", "1", "UK", "2031-32", dt(2031, 12, 2)),
        ("2", "A", None, "1", dt(2032, 11, 30, 23), "10.00", "1", "UK", "2032-33", dt(2032, 12, 3)),
        ("3", "A", None, "1", dt(2032, 12, 5), "30.00", "1", "UK", "2032-33", dt(2032, 12, 5)),
        ("4", "A", None, "1", dt(2032, 10, 1), "N/A", "1", "UK", "2032-33", dt(2032, 12, 11)),
        ("5", "A", None, "1", dt(2033, 11, 1), "?", "1", "UK", "2033-34", dt(2033, 12, 1)),
    ]
    df = spark.createDataFrame(rows, RETAIL_LINES_SCHEMA)
    got = {r.period: r for r in sales.late_delivery_share(sales.check_lines(df)).collect()}
    a, b, c = got["2031-32"], got["2032-33"], got["2033-34"]
    assert (a.lines, a.late_lines, a.late_line_share, a.revenue, a.late_revenue) == (
        1, 0, 0.0, Decimal("10.0000000"), Decimal("0E-7"))
    assert a.late_revenue_share == 0.0 and a.max_delay_days == 1
    assert (b.lines, b.late_lines, b.revenue, b.late_revenue) == (3, 2, Decimal("40.0000000"), Decimal("10.0000000"))
    assert abs(b.late_line_share - 2 / 3) < 1e-12 and b.late_revenue_share == 0.25 and b.max_delay_days == 71
    assert (c.lines, c.late_lines, c.revenue, c.late_revenue, c.late_revenue_share) == (1, 1, None, None, None)


def test_period_table_rerun_and_per_period_replace(spark, scratch):
    from tallyspark.sources.sales_files import read_period_table, write_period_table

    path = f"{scratch}/period_table"
    both = sales.typed_lines(sales.check_lines(_lines(spark).unionByName(_lines(spark, period="2032-33"))))
    write_period_table(both, path)
    write_period_table(both, path)
    first = read_period_table(spark, path)
    assert first.count() == 2 * len(LINES)
    assert first.exceptAll(both).count() == 0 and both.exceptAll(first).count() == 0
    # A new delivery for one period replaces that period only.
    newer = sales.typed_lines(sales.check_lines(_lines(spark, LINES[:2], period="2032-33")))
    write_period_table(newer, path)
    after = {r.period: r["count"] for r in read_period_table(spark, path).groupBy("period").count().collect()}
    assert after == {"2031-32": len(LINES), "2032-33": 2}


def _python_number(text, places, limit):
    """The parse rule written directly: strict pattern (Unicode white space,
    ASCII digits), then half-up rounding."""

    m = re.fullmatch(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*", text or "")
    if text is None or m is None:
        return None
    v = Decimal(m.group(1))
    if abs(v) >= limit:
        return None
    return v.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@settings(max_examples=10, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-.eE ,\t\u00a0£a", max_size=9)),
                      min_size=1, max_size=40))
def test_number_parsing_matches_the_rule(spark, texts):
    from tallyspark.functions.numbers import parse_decimal, parse_integer

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        parse_decimal(F.col("t"), "decimal(14,3)").alias("q"), parse_integer(F.col("t")).alias("c")
    ).collect()
    for t, r in zip(texts, rows):
        assert r.q == _python_number(t, 3, Decimal(10) ** 11), t
        whole = None if t is None else re.fullmatch(r"\s*[+-]?[0-9]+\s*", t)
        want = int(t) if whole and abs(int(t)) < 2**63 else None
        assert r.c == want, t
