"""Schemas of the seven raw tables and a reader that applies them.

Tables are read with explicit schemas, never inferred: a column that changes
type upstream fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TITLES_SCHEMA = (
    "tconst string, title_type string, primary_title string, original_title string, "
    "is_adult int, start_year int, end_year int, runtime_minutes int, genres string"
)
RETAIL_LINES_SCHEMA = (
    "invoice string, stock_code string, description string, quantity string, "
    "invoice_date timestamp_ntz, price string, customer_id string, country string, "
    "period string, loaded_at timestamp_ntz"
)
PAPERS_SCHEMA = (
    "id string, title string, summary string, categories array<string>, "
    "published timestamp_ntz, updated timestamp_ntz, "
    "meta struct<doi: string, journal_ref: string, pages: int>"
)
PAPER_QUERIES_SCHEMA = "query_id bigint, query_text string"
STOP_WORDS_SCHEMA = "word string, lang string"
MATRIX_CELLS_SCHEMA = "matrix string, i bigint, j bigint, value double"
DENSE_ROWS_SCHEMA = "matrix string, line_no bigint, line string"

SCHEMAS = {
    "titles": TITLES_SCHEMA,
    "retail_lines": RETAIL_LINES_SCHEMA,
    "papers": PAPERS_SCHEMA,
    "paper_queries": PAPER_QUERIES_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "matrix_cells": MATRIX_CELLS_SCHEMA,
    "dense_rows": DENSE_ROWS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
