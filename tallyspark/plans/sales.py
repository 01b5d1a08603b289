"""Sales jobs over the ``retail_lines`` table: checks, revenue, buyers, products.

Each job takes a Spark session and the folder holding the tables.  The jobs
from text files (quoted CSV or split on every comma) take the folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import sales
from tallyspark.session import materialize, work_folder
from tallyspark.sources import reports, sales_files
from tallyspark.sources.tables import read_table


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.check_lines(read_table(spark, data_dir, "retail_lines"))


def retail_customer_lines_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with an integer customer id and numeric price and quantity, with revenue."""
    return sales.customer_lines(_checked(spark, data_dir))


def retail_product_lines_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a non-empty stock code and numeric price and quantity, with revenue."""
    return sales.product_lines(_checked(spark, data_dir))


def retail_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines failing the customer check, the product check or both, with reasons."""
    return sales.rejected_lines(_checked(spark, data_dir))


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and line count of every customer in every period."""
    return sales.customer_revenue(sales.customer_lines(_checked(spark, data_dir)), ["period"])


def top_buyers_per_period(
    spark: SparkSession, data_dir: str, k: int = 10, report_path: str | None = None
) -> DataFrame:
    """The k customers of highest revenue in each period.

    Also writes one labelled text report folder per period.
    """
    return _buyers_reported(_checked(spark, data_dir), k, report_path or work_folder(spark, "top_buyers_per_period"))


def _buyers_reported(checked: DataFrame, k: int, path: str) -> DataFrame:
    top = sales.top_buyers(sales.customer_lines(checked), ["period"], k).transform(materialize)
    lines = top.withColumn("line", reports.buyer_line(F.col("customer_id"), F.col("revenue")))
    reports.write_lines(
        lines, "line", path,
        partition_by=["period"], order=[F.col("period"), F.col("rank")],
    )
    return top


def top_buyers_overall(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers of highest revenue over all periods together."""
    return sales.top_buyers(sales.customer_lines(_checked(spark, data_dir)), [], k)


def top_buyers_by_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers of highest revenue within each buyer country."""
    lines = sales.customer_lines(_checked(spark, data_dir), extra=["country"])
    return sales.top_buyers(lines, ["country"], k)


def top_buyers_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top buyers of each period as labelled report lines: ``period, rank, line``."""
    top = sales.top_buyers(sales.customer_lines(_checked(spark, data_dir)), ["period"], k)
    out = top.select(
        "period", "rank", reports.buyer_line(F.col("customer_id"), F.col("revenue")).alias("line")
    ).transform(materialize)
    reports.write_lines(out, "line", work_folder(spark, "top_buyers_report"),
                        partition_by=["period"], order=[F.col("period"), F.col("rank")])
    return out


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity and revenue of every product over all periods."""
    return sales.product_totals(sales.product_lines(_checked(spark, data_dir)))


def product_totals_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity and revenue of every product in each period."""
    return sales.product_totals(sales.product_lines(_checked(spark, data_dir)), ["period"])


def best_sellers(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """The best product by quantity and by revenue over all periods.

    Also writes the two labelled report lines.
    """
    return _best_reported(_checked(spark, data_dir), report_path or work_folder(spark, "best_sellers"))


def _best_reported(checked: DataFrame, path: str) -> DataFrame:
    best = sales.best_sellers(sales.product_totals(sales.product_lines(checked))).transform(materialize)
    lines = best.withColumn(
        "line", reports.best_seller_line(F.col("metric"), F.col("stock_code"), F.col("total"))
    )
    reports.write_lines(lines.coalesce(1), "line", path, order=[F.col("metric")])
    return best


def best_sellers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best product by quantity and by revenue within each period."""
    return sales.best_sellers(product_totals_per_period(spark, data_dir), ["period"])


def best_sellers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best-seller lines in the labelled report format: ``metric, line``."""
    best = sales.best_sellers(product_totals(spark, data_dir))
    return best.select(
        "metric",
        reports.best_seller_line(F.col("metric"), F.col("stock_code"), F.col("total")).alias("line"),
    )


def retail_lines_by_period_write(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Write checked, typed lines to a period-partitioned table and read it back.

    Only the periods present in the input are replaced, so a rerun leaves the
    same table.
    """
    path = table_path or work_folder(spark, "retail_lines_by_period")
    sales_files.write_period_table(sales.typed_lines(_checked(spark, data_dir)), path)
    return sales_files.read_period_table(spark, path)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue and line count per calendar month of ``invoice_date`` within
    each period, over lines whose quantity and price parse (any customer, any
    stock code).  Late deliveries show up as months outside their period."""
    checked = _checked(spark, data_dir).filter(F.col("revenue").isNotNull())
    month = F.trunc(F.col("invoice_date").cast("date"), "month").alias("month")
    return checked.groupBy("period", month).agg(
        F.sum("revenue").cast(sales.TOTAL_REVENUE_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def late_delivery_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines and of revenue in each delivery period whose invoice was
    raised in an earlier retail year (December to November), with the longest
    delay in days.  Separates late deliveries from a period's own sales."""
    return sales.late_delivery_share(_checked(spark, data_dir))


# Jobs over sales files rather than the table.


def top_buyers_from_files(spark: SparkSession, root: str, report_path: str, k: int = 10) -> DataFrame:
    """Top buyers per period, with their reports, from quoted CSV files."""
    return _buyers_reported(sales.check_lines(sales_files.read_sales_csv(spark, root)), k, report_path)


def best_sellers_from_files(spark: SparkSession, root: str, report_path: str) -> DataFrame:
    """Best sellers over all periods, with their report, from quoted CSV files."""
    return _best_reported(sales.check_lines(sales_files.read_sales_csv(spark, root)), report_path)


def top_buyers_from_split_files(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top buyers per period from CSV files split on every comma (legacy reading)."""
    lines = sales_files.split_fields_as_lines(sales_files.read_sales_split(spark, root), 7)
    return sales.top_buyers(sales.customer_lines(sales.check_lines(lines)), ["period"], k)


def best_sellers_from_split_files(spark: SparkSession, root: str) -> DataFrame:
    """Best sellers over all periods from CSV files split on every comma."""
    lines = sales_files.split_fields_as_lines(sales_files.read_sales_split(spark, root), 6)
    return sales.best_sellers(sales.product_totals(sales.product_lines(sales.check_lines(lines))))


# Expected-result SQL (DuckDB dialect) stating what the sales jobs return, over
# tables registered under their own names.  Used to test the jobs.

_CHECKED_LINES_SQL = r"""
SELECT invoice, stock_code, period, country, invoice_date{extra},
    CASE WHEN regexp_full_match(customer_id, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match(quantity, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(quantity) AS DECIMAL(14,3)) END AS quantity,
    CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(price) AS DECIMAL(18,4)) END AS price
FROM retail_lines
"""

# Lines with parsed customer id, quantity and price (null when malformed).
CHECKED_LINES_SQL = _CHECKED_LINES_SQL.replace("{extra}", "")

CUSTOMER_REVENUE_SQL = f"""
SELECT period, customer_id,
       sum(price * quantity)::DECIMAL(38,7) AS revenue, count(*)::BIGINT AS lines
FROM ({CHECKED_LINES_SQL})
WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
GROUP BY period, customer_id
"""

TOP_BUYERS_PER_PERIOD_SQL = f"""
SELECT period, rank, customer_id, revenue FROM (
    SELECT period,
           (row_number() OVER (PARTITION BY period ORDER BY revenue DESC, customer_id))::INTEGER AS rank,
           customer_id, revenue
    FROM ({CUSTOMER_REVENUE_SQL})
) WHERE rank <= 10
"""

PRODUCT_TOTALS_SQL = f"""
SELECT stock_code,
       sum(quantity)::DECIMAL(38,3) AS total_quantity,
       sum(price * quantity)::DECIMAL(38,7) AS total_revenue
FROM ({CHECKED_LINES_SQL})
WHERE stock_code IS NOT NULL AND stock_code <> '' AND quantity IS NOT NULL AND price IS NOT NULL
GROUP BY stock_code
"""

BEST_SELLERS_SQL = f"""
WITH t AS ({PRODUCT_TOTALS_SQL})
SELECT 'quantity' AS metric, stock_code, total_quantity::DECIMAL(38,7) AS total
FROM (SELECT *, row_number() OVER (ORDER BY total_quantity DESC, stock_code) AS r FROM t) WHERE r = 1
UNION ALL
SELECT 'revenue' AS metric, stock_code, total_revenue AS total
FROM (SELECT *, row_number() OVER (ORDER BY total_revenue DESC, stock_code) AS r FROM t) WHERE r = 1
"""

REVENUE_BY_MONTH_SQL = f"""
SELECT period, date_trunc('month', invoice_date)::DATE AS month,
       sum(price * quantity)::DECIMAL(38,7) AS revenue, count(*)::BIGINT AS lines
FROM ({CHECKED_LINES_SQL})
WHERE quantity IS NOT NULL AND price IS NOT NULL
GROUP BY period, month
"""

LATE_DELIVERY_SHARE_SQL = f"""
WITH y AS (
    SELECT period, invoice_date, loaded_at, price * quantity AS revenue,
        (CASE WHEN month(invoice_date) = 12 THEN year(invoice_date) ELSE year(invoice_date) - 1 END)
        < (CASE WHEN month(loaded_at) = 12 THEN year(loaded_at) ELSE year(loaded_at) - 1 END) AS late
    FROM ({_CHECKED_LINES_SQL.replace("{extra}", ", loaded_at")})
),
t AS (
    SELECT period, count(*)::BIGINT AS lines, count(*) FILTER (WHERE late)::BIGINT AS late_lines,
        sum(revenue)::DECIMAL(38,7) AS revenue,
        sum(CASE WHEN late THEN revenue END)::DECIMAL(38,7) AS late_revenue,
        max(date_diff('day', invoice_date::DATE, loaded_at::DATE))::INTEGER AS max_delay_days
    FROM y GROUP BY period
)
SELECT period, lines, late_lines, late_lines::DOUBLE / lines AS late_line_share, revenue,
    CASE WHEN revenue IS NULL THEN NULL ELSE coalesce(late_revenue, 0)::DECIMAL(38,7) END AS late_revenue,
    CASE WHEN revenue::DOUBLE <> 0 THEN coalesce(late_revenue::DOUBLE, 0) / revenue::DOUBLE END
        AS late_revenue_share,
    max_delay_days
FROM t
"""

RETAIL_CUSTOMER_LINES_VALID_SQL = f"""
SELECT invoice, customer_id, quantity, price, (price * quantity)::DECIMAL(33,7) AS revenue, period
FROM ({CHECKED_LINES_SQL})
WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
"""

RETAIL_PRODUCT_LINES_VALID_SQL = f"""
SELECT invoice, stock_code, quantity, price, (price * quantity)::DECIMAL(33,7) AS revenue, period
FROM ({CHECKED_LINES_SQL})
WHERE stock_code IS NOT NULL AND stock_code <> '' AND quantity IS NOT NULL AND price IS NOT NULL
"""

TOP_BUYERS_OVERALL_SQL = f"""
WITH t AS (
    SELECT customer_id, sum(price * quantity)::DECIMAL(38,7) AS revenue
    FROM ({CHECKED_LINES_SQL})
    WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
    GROUP BY customer_id
)
SELECT rank, customer_id, revenue FROM (
    SELECT (row_number() OVER (ORDER BY revenue DESC, customer_id))::INTEGER AS rank, customer_id, revenue
    FROM t
) WHERE rank <= 10
"""

TOP_BUYERS_BY_COUNTRY_SQL = f"""
WITH t AS (
    SELECT country, customer_id, sum(price * quantity)::DECIMAL(38,7) AS revenue
    FROM ({CHECKED_LINES_SQL})
    WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
    GROUP BY country, customer_id
)
SELECT country, rank, customer_id, revenue FROM (
    SELECT country,
           (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id))::INTEGER AS rank,
           customer_id, revenue
    FROM t
) WHERE rank <= 10
"""

PRODUCT_TOTALS_PER_PERIOD_SQL = f"""
SELECT period, stock_code,
       sum(quantity)::DECIMAL(38,3) AS total_quantity,
       sum(price * quantity)::DECIMAL(38,7) AS total_revenue
FROM ({CHECKED_LINES_SQL})
WHERE stock_code IS NOT NULL AND stock_code <> '' AND quantity IS NOT NULL AND price IS NOT NULL
GROUP BY period, stock_code
"""

BEST_SELLERS_BY_PERIOD_SQL = f"""
WITH t AS ({PRODUCT_TOTALS_PER_PERIOD_SQL})
SELECT period, 'quantity' AS metric, stock_code, total_quantity::DECIMAL(38,7) AS total
FROM (SELECT *, row_number() OVER (PARTITION BY period ORDER BY total_quantity DESC, stock_code) AS r FROM t)
WHERE r = 1
UNION ALL
SELECT period, 'revenue' AS metric, stock_code, total_revenue AS total
FROM (SELECT *, row_number() OVER (PARTITION BY period ORDER BY total_revenue DESC, stock_code) AS r FROM t)
WHERE r = 1
"""

RETAIL_REJECTED_LINES_SQL = r"""
WITH c AS (
    SELECT *,
        regexp_full_match(customer_id, '\s*[+-]?[0-9]+\s*')
            AND TRY_CAST(trim(customer_id) AS BIGINT) IS NOT NULL AS cust_ok,
        regexp_full_match(quantity, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            AND TRY_CAST(trim(quantity) AS DECIMAL(14,3)) IS NOT NULL
        AND regexp_full_match(price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            AND TRY_CAST(trim(price) AS DECIMAL(18,4)) IS NOT NULL AS num_ok,
        stock_code IS NOT NULL AND stock_code <> '' AS code_ok
    FROM retail_lines
)
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, period,
       loaded_at,
       NOT coalesce(cust_ok AND num_ok, false) AS bad_customer,
       NOT coalesce(code_ok AND num_ok, false) AS bad_product
FROM c
WHERE NOT coalesce(cust_ok AND num_ok, false) OR NOT coalesce(code_ok AND num_ok, false)
"""

TOP_BUYERS_REPORT_SQL = f"""
SELECT period, rank,
    to_json('Customer_ID: ' || customer_id::VARCHAR) || chr(9)
    || to_json('With Total Revenues: ' || round(revenue, 2)::DECIMAL(38,2)::VARCHAR) AS line
FROM ({TOP_BUYERS_PER_PERIOD_SQL})
"""

BEST_SELLERS_REPORT_SQL = f"""
SELECT metric,
    CASE WHEN metric = 'quantity'
         THEN to_json('The Best Selling Product in Terms of (Quantity) has:') || chr(9) || '['
              || to_json('StockCode: ' || stock_code) || ', '
              || to_json('Total Quantity: ' || regexp_replace(regexp_replace(total::VARCHAR, '0+$', ''), '\\.$', '.0'))
              || ']'
         ELSE to_json('The Best Selling Product in Terms of (Revenues) has:') || chr(9) || '['
              || to_json('StockCode: ' || stock_code) || ', '
              || to_json('Total Revenues: ' || round(total, 2)::DECIMAL(38,2)::VARCHAR) || ']'
    END AS line
FROM ({BEST_SELLERS_SQL})
"""

RETAIL_LINES_BY_PERIOD_WRITE_SQL = f"""
SELECT invoice, stock_code, customer_id, quantity, price,
    (price * quantity)::DECIMAL(33,7) AS revenue, period,
    coalesce(customer_id IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL, false) AS valid_customer,
    coalesce(stock_code IS NOT NULL AND stock_code <> '' AND quantity IS NOT NULL AND price IS NOT NULL, false)
        AS valid_product
FROM ({CHECKED_LINES_SQL})
"""
