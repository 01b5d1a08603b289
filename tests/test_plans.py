"""Physical plan properties of every table job."""

import os

import pytest

from tallyspark.plans import matrices, papers, sales, titles

JOBS = [
    titles.title_tokens, titles.title_content_words, titles.stop_word_union, titles.title_word_counts,
    titles.title_keywords_top, titles.title_keywords_report, titles.title_genre_word_counts,
    titles.title_keywords_by_genre, titles.title_keywords_by_genre_compat,
    titles.title_keywords_by_genre_report, titles.title_keywords_by_type, titles.title_keywords_by_decade,
    sales.retail_customer_lines_valid, sales.retail_product_lines_valid, sales.retail_rejected_lines,
    sales.customer_revenue, sales.top_buyers_per_period, sales.top_buyers_overall,
    sales.top_buyers_by_country, sales.top_buyers_report, sales.product_totals,
    sales.product_totals_per_period, sales.best_sellers, sales.best_sellers_by_period,
    sales.best_sellers_report, sales.revenue_by_month, sales.late_delivery_share, sales.retail_lines_by_period_write,
    papers.paper_clean_text, papers.paper_terms, papers.paper_terms_stemmed, papers.paper_vector_norms,
    papers.paper_stem_vocabulary, papers.query_terms, papers.paper_query_scores,
    papers.similar_papers_unstemmed, papers.similar_papers_in_category, papers.similar_papers, papers.similar_papers_per_query_unstemmed,
    papers.similar_papers_per_query,
    matrices.matrix_multiply, matrices.matrix_multiply_filled, matrices.matrix_multiply_and_check,
    matrices.matrix_reconcile, matrices.matrix_reconcile_cells, matrices.dense_to_coo, matrices.dense_export,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pair_explosion_or_row_udf(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(sales.customer_revenue(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<quantity:string,price:string,customer_id:string,period:string>" in plan


def test_group_top_k_limits_before_shuffle(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for df in (sales.top_buyers_by_country(spark, d), titles.title_keywords_by_type(spark, d)):
        assert "WindowGroupLimit" in _plan(df)


def test_global_top_k_is_take_ordered(spark, data_root):
    assert "TakeOrderedAndProject" in _plan(sales.top_buyers_overall(spark, os.path.join(data_root, "sf0.001")))


def test_counts_aggregate_before_shuffle(spark, data_root):
    plan = _plan(titles.title_word_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_count" in plan


@pytest.mark.parametrize("parts", [1, 13])
def test_results_do_not_depend_on_partitioning(spark, data_root, parts):
    from tallyspark.operators import keywords as kw
    from tallyspark.operators import sales as so
    from tallyspark.sources.tables import read_table

    d = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, d, "retail_lines")
    titles = read_table(spark, d, "titles")
    stops = kw.stop_word_union(read_table(spark, d, "stop_words"))

    def results(lines, titles):
        checked = so.check_lines(lines)
        return (
            so.top_buyers(so.customer_lines(checked), ["period"], 10).orderBy("period", "rank").collect(),
            so.best_sellers(so.product_totals(so.product_lines(checked))).orderBy("metric").collect(),
            kw.top_keywords(kw.title_keyword_counts(titles, stops), 50).orderBy("rank").collect(),
        )

    assert results(lines, titles) == results(lines.repartition(parts), titles.repartition(parts))
