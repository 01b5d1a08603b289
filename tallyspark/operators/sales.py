"""Sales line checks, revenue totals, top buyers and best sellers.

Input is a table of sales lines whose quantity, price and customer id are
text.  ``check_lines`` parses them strictly and flags each line for the two
uses it may serve: customer revenue (integer customer id) and product totals
(non-empty stock code).  The two checks are deliberately separate: a line with
no customer still counts for its product.

Money is summed as decimals, so totals and ties do not depend on how rows are
partitioned.  All totals are algebraic aggregates (partial per task, then
merged), so a customer holding a tenth of all lines costs one row per task in
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import PRICE_TYPE, QUANTITY_TYPE, parse_decimal, parse_integer
from tallyspark.operators.ranking import best_by_measures, top_k, top_k_per_group

REVENUE_TYPE = "decimal(33,7)"
TOTAL_REVENUE_TYPE = "decimal(38,7)"
TOTAL_QUANTITY_TYPE = "decimal(38,3)"

RAW_COLUMNS = [
    "invoice", "stock_code", "description", "quantity", "invoice_date", "price",
    "customer_id", "country", "period", "loaded_at",
]


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse text fields and flag validity; every input column is kept.

    Adds ``cust`` (bigint customer id or null), ``qty`` (decimal(14,3)),
    ``unit_price`` (decimal(18,4)), ``revenue`` (decimal(33,7), exact product,
    null unless both parse), ``valid_customer`` and ``valid_product``.
    """
    qty = parse_decimal(F.col("quantity"), QUANTITY_TYPE)
    price = parse_decimal(F.col("price"), PRICE_TYPE)
    cust = parse_integer(F.col("customer_id"))
    typed = lines.withColumns({"cust": cust, "qty": qty, "unit_price": price})
    numbers_ok = F.col("qty").isNotNull() & F.col("unit_price").isNotNull()
    return typed.withColumns(
        {
            "revenue": (F.col("unit_price") * F.col("qty")).cast(REVENUE_TYPE),
            "valid_customer": F.col("cust").isNotNull() & numbers_ok,
            "valid_product": F.coalesce(F.col("stock_code") != "", F.lit(False)) & numbers_ok,
        }
    )


def typed_lines(checked: DataFrame) -> DataFrame:
    """Parsed lines with both flags, as stored in the period table."""
    return checked.select(
        "invoice", "stock_code", F.col("cust").alias("customer_id"),
        F.col("qty").alias("quantity"), F.col("unit_price").alias("price"),
        "revenue", "period", "valid_customer", "valid_product",
    )


def customer_lines(checked: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Lines usable for customer revenue: ``invoice, customer_id, quantity, price,
    revenue, period`` (plus ``extra`` columns)."""
    return checked.filter("valid_customer").select(
        "invoice", F.col("cust").alias("customer_id"), F.col("qty").alias("quantity"),
        F.col("unit_price").alias("price"), "revenue", "period", *extra,
    )


def product_lines(checked: DataFrame) -> DataFrame:
    """Lines usable for product totals: ``invoice, stock_code, quantity, price,
    revenue, period``; stock codes are kept exactly (case and spaces matter)."""
    return checked.filter("valid_product").select(
        "invoice", "stock_code", F.col("qty").alias("quantity"),
        F.col("unit_price").alias("price"), "revenue", "period",
    )


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Lines failing either check: the raw columns plus ``bad_customer, bad_product``."""
    return checked.filter(~F.col("valid_customer") | ~F.col("valid_product")).select(
        *RAW_COLUMNS,
        (~F.col("valid_customer")).alias("bad_customer"),
        (~F.col("valid_product")).alias("bad_product"),
    )


def customer_revenue(cust_lines: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """``*by, customer_id, revenue, lines``: exact revenue and line count."""
    return cust_lines.groupBy(*by, "customer_id").agg(
        F.sum("revenue").cast(TOTAL_REVENUE_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_buyers(cust_lines: DataFrame, by: Sequence[str] = ("period",), k: int = 10) -> DataFrame:
    """``*by, rank, customer_id, revenue``: the k customers of highest revenue."""
    totals = customer_revenue(cust_lines, by).drop("lines")
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    if by:
        ranked = top_k_per_group(totals, list(by), order, k)
    else:
        ranked = top_k(totals, order, k)
    return ranked.select(*by, "rank", "customer_id", "revenue")


def product_totals(prod_lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, stock_code, total_quantity, total_revenue`` in one aggregation."""
    return prod_lines.groupBy(*by, "stock_code").agg(
        F.sum("quantity").cast(TOTAL_QUANTITY_TYPE).alias("total_quantity"),
        F.sum("revenue").cast(TOTAL_REVENUE_TYPE).alias("total_revenue"),
    )


def best_sellers(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, metric, stock_code, total``: the best product by quantity and by
    revenue; ties go to the smaller stock code."""
    return best_by_measures(
        totals, "stock_code", {"quantity": "total_quantity", "revenue": "total_revenue"}, by
    )


def retail_year_start(ts: Column) -> Column:
    """Calendar year in which the retail year of ``ts`` starts.

    Retail years run December to November, so December belongs to the year
    that starts in it and January to November to the one that started the
    December before.
    """
    return F.when(F.month(ts) == 12, F.year(ts)).otherwise(F.year(ts) - 1)


def late_delivery_share(checked: DataFrame) -> DataFrame:
    """Per delivery period: how many lines, and how much revenue, arrived in a
    later retail year than the one their invoice was raised in.

    ``period, lines, late_lines, late_line_share, revenue, late_revenue,
    late_revenue_share, max_delay_days``.  Line counts cover every delivered
    line; revenue covers lines whose quantity and price parse.  A revenue
    share is null when the period's revenue is zero or absent.  One
    aggregation with partial sums per task; the output has one row per period.
    """
    late = retail_year_start(F.col("invoice_date")) < retail_year_start(F.col("loaded_at"))
    totals = checked.groupBy("period").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.sum("revenue").cast(TOTAL_REVENUE_TYPE).alias("revenue"),
        F.sum(F.when(late, F.col("revenue"))).cast(TOTAL_REVENUE_TYPE).alias("late_revenue"),
        F.max(F.datediff(F.col("loaded_at"), F.col("invoice_date"))).alias("max_delay_days"),
    )
    rev = F.col("revenue").cast("double")
    return totals.select(
        "period", "lines", "late_lines",
        (F.col("late_lines").cast("double") / F.col("lines").cast("double")).alias("late_line_share"),
        "revenue",
        F.coalesce(F.col("late_revenue"), F.when(F.col("revenue").isNotNull(), F.lit(0).cast(TOTAL_REVENUE_TYPE)))
        .alias("late_revenue"),
        F.when(rev != 0, F.coalesce(F.col("late_revenue").cast("double"), F.lit(0.0)) / rev)
        .alias("late_revenue_share"),
        "max_delay_days",
    )
