"""Paper similarity jobs over ``papers``, ``paper_queries`` and ``stop_words``.

Query texts go through the same cleaning as summaries, as one-row (or
many-row) DataFrames; nothing about the corpus is collected to the driver
beyond the English stop list and two fill lists of at most 2k - 1 papers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import clean_tokens
from tallyspark.functions.stemming import stem
from tallyspark.operators import paper_index
from tallyspark.operators import similarity as sim
from tallyspark.session import materialize, work_folder
from tallyspark.sources import papers_json, reports
from tallyspark.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    papers = read_table(spark, data_dir, "papers")
    queries = read_table(spark, data_dir, "paper_queries")
    stops = sim.stop_list(read_table(spark, data_dir, "stop_words"), "en")
    return papers, queries, stops


def _one_query(spark: SparkSession, queries: DataFrame, query_text: str | None) -> DataFrame:
    """The given text as query 0, or the stored query with the smallest id."""
    if query_text is not None:
        return spark.createDataFrame([(0, query_text)], "query_id bigint, query_text string")
    return queries.orderBy("query_id").limit(1)


def paper_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each summary lower-cased, de-punctuated, split and without English stop words."""
    papers, _, stops = _inputs(spark, data_dir)
    return papers.select("id", F.array_join(clean_tokens("summary", stops), " ").alias("clean_text"))


def _paper_terms(spark: SparkSession, data_dir: str, stemmed: bool) -> DataFrame:
    papers, _, stops = _inputs(spark, data_dir)
    return sim.explode_terms(sim.paper_vectors(papers, stops, stemmed), ["id"])


def paper_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw counts of the unstemmed unigram and bigram terms of every summary."""
    return _paper_terms(spark, data_dir, stemmed=False)


def paper_terms_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw counts of the stemmed unigram and bigram terms of every summary."""
    return _paper_terms(spark, data_dir, stemmed=True)


def paper_vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared length of every summary's raw term-count vector."""
    papers, _, stops = _inputs(spark, data_dir)
    return sim.paper_vectors(papers, stops).select("id", "norm_sq")


def paper_stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cleaned summary word with its suffix-stripped stem."""
    papers, _, stops = _inputs(spark, data_dir)
    words = papers.select(F.explode(clean_tokens("summary", stops)).alias("word")).distinct()
    return words.withColumn("stem", stem("word"))


def query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw unstemmed term counts of every stored query text."""
    _, queries, stops = _inputs(spark, data_dir)
    return sim.explode_terms(sim.query_vectors(queries, stops), ["query_id"])


def paper_query_scores(spark: SparkSession, data_dir: str, query_text: str | None = None) -> DataFrame:
    """Cosine score of every paper against one query (unstemmed), without a cut."""
    papers, queries, stops = _inputs(spark, data_dir)
    q = sim.query_vectors(_one_query(spark, queries, query_text), stops)
    return sim.all_scores(sim.paper_vectors(papers, stops), q)


def _similar(spark, data_dir, query_text, k, stemmed, per_query):
    papers, queries, stops = _inputs(spark, data_dir)
    qsrc = queries if per_query else _one_query(spark, queries, query_text)
    top = sim.top_similar(papers, sim.query_vectors(qsrc, stops, stemmed), stops, stemmed, k)
    return top if per_query else top.select("rank", "id", "score")


def similar_papers_unstemmed(
    spark: SparkSession, data_dir: str, query_text: str | None = None, k: int = 10
) -> DataFrame:
    """The k papers closest to one query by cosine of raw unstemmed term counts."""
    return _similar(spark, data_dir, query_text, k, stemmed=False, per_query=False)


def similar_papers(
    spark: SparkSession, data_dir: str, query_text: str | None = None, k: int = 10
) -> DataFrame:
    """The k papers closest to one query by cosine of raw stemmed term counts."""
    return _similar(spark, data_dir, query_text, k, stemmed=True, per_query=False)


def similar_papers_from_files(
    spark: SparkSession, files: str, queries: DataFrame, stop_words: DataFrame, report_path: str,
    query_text: str | None = None, k: int = 10,
) -> DataFrame:
    """The k papers of JSON Lines files closest to one query by stemmed terms.

    Each comes with its report line, and the report is written in rank order.
    """
    papers, stops = papers_json.read_json_lines(spark, files).records, sim.stop_list(stop_words, "en")
    query = sim.query_vectors(_one_query(spark, queries, query_text), stops, True)
    top = sim.top_similar(papers, query, stops, True, k)
    line = reports.similar_paper_line(F.col("score"), F.col("id")).alias("line")
    top = top.select("rank", "id", "score", line).transform(materialize)
    reports.write_lines(top.coalesce(1), "line", report_path, order=[F.col("rank")])
    return top


def primary_category(categories: str = "categories"):
    """The first subject label of a paper (null for an empty list)."""
    return F.get(F.col(categories), 0)


def similar_papers_in_category(
    spark: SparkSession, data_dir: str, query_text: str | None = None, category: str | None = None,
    k: int = 10,
) -> DataFrame:
    """The k papers closest to one query (raw unstemmed term counts) among the
    papers whose primary category is ``category``.

    By default the category is the primary category of the most papers (ties
    by name), found with one grouped count.  Scores are as in the corpus-wide
    search; papers outside the category are not ranked.
    """
    papers, queries, stops = _inputs(spark, data_dir)
    if category is None:
        top = (
            papers.groupBy(primary_category().alias("category")).count()
            .filter(F.col("category").isNotNull())
            .orderBy(F.col("count").desc(), F.col("category")).limit(1).collect()
        )
        category = top[0].category if top else None
    subset = papers.filter(primary_category() == F.lit(category))
    qsrc = _one_query(spark, queries, query_text)
    ranked = sim.top_similar(subset, sim.query_vectors(qsrc, stops), stops, False, k)
    return ranked.select(F.lit(category).cast("string").alias("category"), "rank", "id", "score")


def similar_papers_per_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every stored query and primary category, the k closest papers of the
    category by unstemmed term counts."""
    papers, queries, stops = _inputs(spark, data_dir)
    papers = papers.withColumn("category", primary_category())
    return sim.top_similar_per_group(papers, "category", sim.query_vectors(queries, stops), stops, k)


def similar_papers_per_query_unstemmed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every stored query, the k closest papers by unstemmed term counts."""
    return _similar(spark, data_dir, None, k, stemmed=False, per_query=True)


def similar_papers_per_query(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every stored query, the k closest papers by stemmed term counts."""
    return _similar(spark, data_dir, None, k, stemmed=True, per_query=True)


def similar_papers_from_index(spark: SparkSession, data_dir: str, path: str | None = None, k: int = 10) -> DataFrame:
    """For every stored query, the k closest papers by unstemmed term counts, from a saved index.

    The index is written to ``path`` first; later searches can use it again
    (``paper_index.search_index``) and then read no text.
    """
    stops = sim.stop_list(read_table(spark, data_dir, "stop_words"))
    path = path or work_folder(spark, "paper_index")
    paper_index.write_index(read_table(spark, data_dir, "papers"), stops, path)
    return paper_index.search_index(spark, path, sim.query_vectors(read_table(spark, data_dir, "paper_queries"), stops), k)


# Expected-result SQL (DuckDB dialect) stating what the unstemmed paper jobs
# return, over tables registered under their own names.  Used to test the jobs.

_WS = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]"

_CLEAN = (
    r"regexp_replace(replace(regexp_replace(lower(coalesce({text}, '')), "
    rf"'^{_WS}+|{_WS}+$', '', 'g'), '-', ' '), "
    r"'[^\p{L}\p{N}_\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]', '', 'g')"
)


def _tokens_sql(table: str, key: str, text: str) -> str:
    """Rows ``rid, key, pos, tok``: cleaned tokens without English stop words."""
    return f"""
    WITH src AS (SELECT row_number() OVER () AS rid, {key} AS k, {text} AS t FROM {table}),
    split AS (
        SELECT rid, k, regexp_split_to_array({_CLEAN.replace('{text}', 't')}, '{_WS}+') AS toks FROM src
    ),
    tok AS (SELECT rid, k, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM split)
    SELECT rid, k, pos, tok FROM tok
    WHERE tok <> '' AND NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.lang = 'en' AND s.word = tok)
    """


def _terms_sql(table: str, key: str, text: str) -> str:
    """Rows ``rid, k, term, tf`` of unigrams and bigrams of 2+ character tokens."""
    return f"""
    WITH kept AS (SELECT * FROM ({_tokens_sql(table, key, text)}) WHERE length(tok) >= 2),
    seq AS (SELECT rid, k, tok, lead(tok) OVER (PARTITION BY rid ORDER BY pos) AS nxt FROM kept),
    terms AS (
        SELECT rid, k, tok AS term FROM seq
        UNION ALL SELECT rid, k, tok || ' ' || nxt FROM seq WHERE nxt IS NOT NULL
    )
    SELECT rid, k, term, count(*)::BIGINT AS tf FROM terms GROUP BY rid, k, term
    """


PAPER_CLEAN_TEXT_SQL = f"""
WITH src AS (SELECT row_number() OVER () AS rid, id FROM papers),
tok AS ({_tokens_sql('papers', 'id', 'summary')})
SELECT src.id, coalesce(string_agg(tok.tok, ' ' ORDER BY tok.pos), '') AS clean_text
FROM src LEFT JOIN tok USING (rid)
GROUP BY src.rid, src.id
"""

PAPER_TERMS_SQL = f"""
SELECT k AS id, term, tf FROM ({_terms_sql('papers', 'id', 'summary')})
"""

QUERY_TERMS_SQL = f"""
SELECT k AS query_id, term, tf FROM ({_terms_sql('paper_queries', 'query_id', 'query_text')})
"""

PAPER_VECTOR_NORMS_SQL = f"""
WITH src AS (SELECT row_number() OVER () AS rid, id FROM papers),
t AS ({_terms_sql('papers', 'id', 'summary')})
SELECT src.id, coalesce(sum(t.tf * t.tf), 0)::BIGINT AS norm_sq
FROM src LEFT JOIN t USING (rid)
GROUP BY src.rid, src.id
"""


def _scores_sql(papers: str) -> str:
    """Rows ``query_id, rid, id, dot, score`` of every stored query against
    every row of the ``papers`` relation."""
    return f"""
WITH p AS ({_terms_sql(papers, 'id', 'summary')}),
q AS ({_terms_sql('paper_queries', 'query_id', 'query_text')}),
pn AS (
    SELECT src.rid, src.id, coalesce(sum(p.tf * p.tf), 0) AS n
    FROM (SELECT row_number() OVER () AS rid, id FROM {papers}) src LEFT JOIN p USING (rid)
    GROUP BY src.rid, src.id
),
qn AS (
    SELECT qs.query_id, coalesce(sum(q.tf * q.tf), 0) AS n
    FROM paper_queries qs LEFT JOIN q ON q.k = qs.query_id
    GROUP BY qs.query_id
),
dots AS (
    SELECT q.k AS query_id, p.rid, sum(p.tf * q.tf) AS dot
    FROM p JOIN q USING (term) GROUP BY q.k, p.rid
),
pairs AS (
    SELECT qn.query_id, pn.rid, pn.id, coalesce(dots.dot, 0)::BIGINT AS dot,
        CASE WHEN pn.n > 0 AND qn.n > 0 THEN coalesce(dots.dot, 0) / sqrt(pn.n::DOUBLE * qn.n)
             ELSE -1.0 END AS score
    FROM qn, pn LEFT JOIN dots ON dots.rid = pn.rid AND dots.query_id = qn.query_id
)
SELECT * FROM pairs
"""


_SCORES_SQL = _scores_sql("papers")

PAPER_QUERY_SCORES_SQL = f"""
SELECT id, dot, score FROM ({_SCORES_SQL})
WHERE query_id = (SELECT min(query_id) FROM paper_queries)
"""

SIMILAR_PAPERS_PER_QUERY_UNSTEMMED_SQL = f"""
SELECT query_id, rank, id, score FROM (
    SELECT query_id, id, score,
        (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, id, rid))::INTEGER AS rank
    FROM ({_SCORES_SQL})
) WHERE rank <= 10
"""

SIMILAR_PAPERS_UNSTEMMED_SQL = f"""
SELECT rank, id, score FROM ({SIMILAR_PAPERS_PER_QUERY_UNSTEMMED_SQL})
WHERE query_id = (SELECT min(query_id) FROM paper_queries)
"""

_TOP_CATEGORY_SQL = """
SELECT category FROM (
    SELECT categories[1] AS category, count(*) AS n FROM papers
    WHERE categories[1] IS NOT NULL GROUP BY category
) ORDER BY n DESC, category LIMIT 1
"""

SIMILAR_PAPERS_IN_CATEGORY_SQL = f"""
SELECT ({_TOP_CATEGORY_SQL}) AS category, rank, id, score FROM (
    SELECT query_id, id, score,
        (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, id, rid))::INTEGER AS rank
    FROM ({_scores_sql(f"(SELECT * FROM papers WHERE categories[1] = ({_TOP_CATEGORY_SQL}))")})
) WHERE rank <= 10 AND query_id = (SELECT min(query_id) FROM paper_queries)
"""
