"""Jobs compared with their expected-result SQL run by DuckDB over the same tables."""

import math
import os
from decimal import Decimal

import duckdb
import pytest

from tallyspark.plans import matrices, papers, sales, titles

TABLES = ["titles", "stop_words", "retail_lines", "matrix_cells", "papers", "paper_queries", "dense_rows"]

CASES = [
    (titles.title_word_counts, titles.TITLE_WORD_COUNTS_SQL),
    (titles.title_keywords_top, titles.TITLE_KEYWORDS_TOP_SQL),
    (titles.title_genre_word_counts, titles.TITLE_GENRE_WORD_COUNTS_SQL),
    (titles.title_keywords_by_genre, titles.TITLE_KEYWORDS_BY_GENRE_SQL),
    (titles.stop_word_union, titles.STOP_WORD_UNION_SQL),
    (titles.title_keywords_by_decade, titles.TITLE_KEYWORDS_BY_DECADE_SQL),
    (sales.revenue_by_month, sales.REVENUE_BY_MONTH_SQL),
    (sales.late_delivery_share, sales.LATE_DELIVERY_SHARE_SQL),
    (sales.customer_revenue, sales.CUSTOMER_REVENUE_SQL),
    (sales.top_buyers_per_period, sales.TOP_BUYERS_PER_PERIOD_SQL),
    (sales.product_totals, sales.PRODUCT_TOTALS_SQL),
    (sales.best_sellers, sales.BEST_SELLERS_SQL),
    (matrices.matrix_multiply, matrices.MATRIX_MULTIPLY_SQL),
    (matrices.matrix_reconcile, matrices.MATRIX_RECONCILE_SQL),
    (titles.title_tokens, titles.TITLE_TOKENS_SQL),
    (titles.title_content_words, titles.TITLE_CONTENT_WORDS_SQL),
    (titles.title_keywords_by_type, titles.TITLE_KEYWORDS_BY_TYPE_SQL),
    (sales.retail_customer_lines_valid, sales.RETAIL_CUSTOMER_LINES_VALID_SQL),
    (sales.retail_product_lines_valid, sales.RETAIL_PRODUCT_LINES_VALID_SQL),
    (sales.top_buyers_overall, sales.TOP_BUYERS_OVERALL_SQL),
    (sales.top_buyers_by_country, sales.TOP_BUYERS_BY_COUNTRY_SQL),
    (sales.product_totals_per_period, sales.PRODUCT_TOTALS_PER_PERIOD_SQL),
    (sales.best_sellers_by_period, sales.BEST_SELLERS_BY_PERIOD_SQL),
    (matrices.matrix_multiply_filled, matrices.MATRIX_MULTIPLY_FILLED_SQL),
    (matrices.matrix_reconcile_cells, matrices.MATRIX_RECONCILE_CELLS_SQL),
    (titles.title_keywords_by_genre_compat, titles.TITLE_KEYWORDS_BY_GENRE_COMPAT_SQL),
    (titles.title_keywords_report, titles.TITLE_KEYWORDS_REPORT_SQL),
    (titles.title_keywords_by_genre_report, titles.TITLE_KEYWORDS_BY_GENRE_REPORT_SQL),
    (sales.retail_rejected_lines, sales.RETAIL_REJECTED_LINES_SQL),
    (sales.top_buyers_report, sales.TOP_BUYERS_REPORT_SQL),
    (sales.best_sellers_report, sales.BEST_SELLERS_REPORT_SQL),
    (matrices.dense_export, matrices.DENSE_EXPORT_SQL),
    (matrices.dense_to_coo, matrices.DENSE_TO_COO_SQL),
    (papers.paper_clean_text, papers.PAPER_CLEAN_TEXT_SQL),
    (papers.paper_terms, papers.PAPER_TERMS_SQL),
    (papers.query_terms, papers.QUERY_TERMS_SQL),
    (papers.paper_vector_norms, papers.PAPER_VECTOR_NORMS_SQL),
    (papers.paper_query_scores, papers.PAPER_QUERY_SCORES_SQL),
    (papers.similar_papers_unstemmed, papers.SIMILAR_PAPERS_UNSTEMMED_SQL),
    (papers.similar_papers_in_category, papers.SIMILAR_PAPERS_IN_CATEGORY_SQL),
    (papers.similar_papers_per_query_unstemmed, papers.SIMILAR_PAPERS_PER_QUERY_UNSTEMMED_SQL),
]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9) + 0.0
    if isinstance(v, Decimal):
        return str(v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    df = job(spark, path)
    cols, expected = _duck(path, sql)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    assert got == want
