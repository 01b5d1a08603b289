"""Result text lines: a JSON key, a tab, a JSON value; and a text sink for them.

Ranked results are saved as plain text lines, one per row, in the key/value
layout of the legacy batch reports.  Non-ASCII text is written raw (UTF-8);
decoding each JSON part gives the values back exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import plain_decimal, trimmed_decimal
from tallyspark.functions.text import json_string

def _tab() -> Column:
    return F.lit("\t")


def json_pair(a: Column, b: Column) -> Column:
    """Two strings as a JSON array written ``["a", "b"]`` (comma and one space)."""
    return F.concat(F.lit("["), json_string(a), F.lit(", "), json_string(b), F.lit("]"))


def count_word_line(n: Column, word: Column) -> Column:
    """``n<TAB>"word"``: a count in plain digits, then the word as JSON."""
    return F.concat(n.cast("string"), _tab(), json_string(word))


def group_word_count_line(group: Column, word: Column, n: Column) -> Column:
    """``["group", "word"]<TAB>n``."""
    return F.concat(json_pair(group, word), _tab(), n.cast("string"))


def buyer_line(customer_id: Column, revenue: Column) -> Column:
    """``"Customer_ID: <id>"<TAB>"With Total Revenues: <revenue, 2 places>"``."""
    return F.concat(
        json_string(F.concat(F.lit("Customer_ID: "), customer_id.cast("string"))),
        _tab(),
        json_string(F.concat(F.lit("With Total Revenues: "), plain_decimal(revenue, 2))),
    )


BEST_QUANTITY_KEY = "The Best Selling Product in Terms of (Quantity) has:"
BEST_REVENUE_KEY = "The Best Selling Product in Terms of (Revenues) has:"


def best_seller_line(metric: Column, stock_code: Column, total: Column) -> Column:
    """The labelled best-seller line for metric ``quantity`` or ``revenue``."""
    code = F.concat(F.lit("StockCode: "), stock_code)
    is_qty = metric == "quantity"
    key = F.when(is_qty, F.lit(BEST_QUANTITY_KEY)).otherwise(F.lit(BEST_REVENUE_KEY))
    value = F.when(
        is_qty, F.concat(F.lit("Total Quantity: "), trimmed_decimal(total))
    ).otherwise(F.concat(F.lit("Total Revenues: "), plain_decimal(total, 2)))
    return F.concat(json_string(key), _tab(), json_pair(code, value))


def similar_paper_line(score: Column, paper_id: Column) -> Column:
    """``score<TAB>"id"``."""
    return F.concat(score.cast("string"), _tab(), json_string(paper_id))


def product_cell_line(i: Column, k: Column, value: Column) -> Column:
    """``[i, k]<TAB>value``; the value is written so it parses back exactly."""
    return F.concat(
        F.lit("["), i.cast("string"), F.lit(", "), k.cast("string"), F.lit("]"), _tab(),
        value.cast("string"),
    )


def write_lines(
    df: DataFrame,
    line: str,
    path: str,
    partition_by: Sequence[str] = (),
    order: Sequence[Column] = (),
) -> None:
    """Write the ``line`` column as text, optionally one folder per partition value.

    With ``order`` the rows are range-sorted first, so part files in name order
    hold the lines in that order.
    """
    out = df
    if order:
        out = out.orderBy(*order)
    out.select(*partition_by, line).write.mode("overwrite").partitionBy(*partition_by).text(path)
