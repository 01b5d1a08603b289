"""Cosine similarity of texts by raw unigram and bigram counts.

A text becomes a bag of terms: cleaned tokens (English stop words removed,
optionally stemmed), tokens of two or more characters, then every token and
every adjacent pair.  Weights are raw counts (no IDF, no hashing).

Scale design:

* Bags of words are counted inside each row (``term_counts``), and stemming
  also works in place (``stem_tokens``), so building vectors and their norms
  needs no shuffle.
* Paper terms stream through a broadcast hash join with the numbered terms of
  all queries.  Each task then scores its papers against all queries as a
  product of matrices and passes on the best, so that no row is made for a
  pair of query and paper; a hot term never lands in one task.
* Papers sharing nothing with a query score 0 (or -1 when a vector is empty).
  They matter for a top-k only when fewer than k papers share a term, and then
  only the first ones by id; those few are taken from a bounded fill list
  (built only when some query needs it) instead of pairing every paper with
  every query.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.stemming import stem_tokens
from tallyspark.functions.text import (
    clean_tokens,
    min_length,
    squared_norm,
    term_counts,
    unigrams_and_bigrams,
)
from tallyspark.operators.joins import bounded_broadcast
from tallyspark.operators.matching import best_papers, query_set
from tallyspark.session import materialize, spread

# Scores closer than this count as tied when ranking.
TIE = 1e-12
# Distinct terms of the queries that are scored together, summed over queries.
QUERY_TERMS = 1_000_000


def stop_list(stop_words: DataFrame, lang: str = "en") -> list[str]:
    """The distinct stop words of one language, to be held inside expressions."""
    rows = stop_words.filter((F.col("lang") == lang) & F.col("word").isNotNull()).select("word").distinct().collect()
    return [r.word for r in rows]


def text_tokens(df: DataFrame, text: str, keys: list[str], stops: list[str], stemmed: bool) -> DataFrame:
    """``*keys, tokens``: cleaned tokens of ``text``, stop words removed, maybe stemmed."""
    tokens = clean_tokens(text, stops)
    return df.select(*keys, (stem_tokens(tokens) if stemmed else tokens).alias("tokens"))


def term_vectors(tokens_df: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, counts, norm_sq`` from a ``tokens`` column."""
    terms = term_counts(unigrams_and_bigrams(min_length("tokens", 2)))
    return tokens_df.select(*keys, terms.alias("counts")).withColumn("norm_sq", squared_norm("counts"))


def explode_terms(vectors: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, term, tf``: one row per distinct term of each vector.

    An outer explode followed by a null filter: a plain ``explode`` makes the
    optimizer infer ``size(counts) > 0`` and push it below the spreading
    shuffle, which would build every vector twice.
    """
    return (
        vectors.select(*keys, F.explode_outer("counts").alias("_t"))
        .filter(F.col("_t").isNotNull())
        .select(*keys, "_t.term", "_t.tf")
    )


def has_file_rows(df: DataFrame) -> bool:
    """Whether ``df`` reads files that expose a row index (parquet)."""
    try:
        df.select("_metadata.row_index")
        return True
    except AnalysisException:
        return False


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add ``_row``, an identity for every input row.

    For parquet scans it is (hash of the file path, row index in the file):
    deterministic, so recomputed tasks and filtered re-reads agree.  Other
    sources fall back to ``monotonically_increasing_id`` (stable only for the
    same, unfiltered input).
    """
    if has_file_rows(df):
        key = F.struct(
            F.xxhash64("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r")
        )
    else:
        key = F.struct(F.lit(0).cast("bigint").alias("f"), F.monotonically_increasing_id().alias("r"))
    return df.withColumn("_row", key)


def paper_vectors(
    papers: DataFrame, stops: list[str], stemmed: bool = False, by_row: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """``_row, id, *keep, counts, norm_sq`` for every papers row (repeats kept apart).

    ``_row`` identifies the row, so repeated records and repeated ids with
    different summaries are scored separately; papers that have one keep it.
    With ``by_row`` the rows are partitioned by it, so that sums per row need no
    shuffle later.
    """
    keys = ["_row", "id", *keep]
    keyed = (papers if "_row" in papers.columns else with_row_identity(papers)).select(*keys, "summary")
    keyed = keyed.repartition("_row") if by_row else spread(keyed)
    return term_vectors(text_tokens(keyed, "summary", keys, stops, stemmed), keys)


def query_vectors(queries: DataFrame, stops: list[str], stemmed: bool = False) -> DataFrame:
    """``query_id, counts, norm_sq`` for every query text."""
    return term_vectors(
        text_tokens(queries, "query_text", ["query_id"], stops, stemmed), ["query_id"]
    )


def exploded_query_terms(qvecs: DataFrame) -> DataFrame:
    return explode_terms(qvecs, ["query_id", "norm_sq"]).select(
        "query_id", F.col("norm_sq").alias("q_norm_sq"), "term", F.col("tf").alias("q_tf")
    )


def cosine(dot: Column, a: Column, b: Column) -> Column:
    # Squared lengths are multiplied as doubles: those of long texts overflow a bigint.
    denom = F.sqrt(a.cast("double") * b.cast("double"))
    return F.when(denom > 0, dot.cast("double") / denom).otherwise(F.lit(-1.0))


def all_scores(pvecs: DataFrame, qvecs_one: DataFrame) -> DataFrame:
    """``id, dot, score`` of every paper against a single query, without a cut."""
    pterms = pvecs.select("_row", "id", "norm_sq", F.explode_outer("counts").alias("_t")).select(
        "_row", "id", "norm_sq", F.col("_t.term").alias("term"), F.col("_t.tf").alias("tf")
    )
    q_norm = qvecs_one.select("norm_sq").first()
    q_norm_sq = q_norm.norm_sq if q_norm is not None else 0
    q = bounded_broadcast(exploded_query_terms(qvecs_one).select("term", "q_tf"))
    dots = pterms.join(q, "term", "left").groupBy("_row", "id", "norm_sq").agg(
        F.coalesce(F.sum(F.col("tf") * F.col("q_tf")), F.lit(0)).cast("bigint").alias("dot")
    )
    return dots.select(
        "id", "dot", cosine(F.col("dot"), F.col("norm_sq"), F.lit(q_norm_sq).cast("bigint")).alias("score")
    )


ROW_TYPE = "struct<f:bigint,r:bigint>"


def _literal_rows(rows) -> Column:
    items = [
        F.struct(
            F.struct(F.lit(r._row.f).cast("bigint").alias("f"), F.lit(r._row.r).cast("bigint").alias("r")).alias("_row"),
            F.lit(r.id).cast("string").alias("id"),
            F.lit(r.norm_sq).cast("bigint").alias("norm_sq"),
        )
        for r in rows
    ]
    return F.array(*items) if items else F.array().cast(
        f"array<struct<_row:{ROW_TYPE},id:string,norm_sq:bigint>>"
    )


def _fill_by_class(rows: DataFrame, k: int) -> Column:
    """The first 2k - 1 papers with terms by id, then papers without terms by
    id, as a bounded literal list.  Each task sends at most 2k - 1 of them."""
    order = [(F.col("norm_sq") > 0).desc(), F.col("id"), F.col("_row")]
    return _literal_rows(rows.orderBy(*order).limit(2 * k - 1).collect())


def _fill_by_id(rows: DataFrame, k: int) -> Column:
    """The first k papers by id, as a bounded literal list.  Only ids are read:
    against a query without terms every paper scores -1."""
    rows = rows.select("_row", "id", F.lit(0).cast("bigint").alias("norm_sq"))
    return _literal_rows(rows.orderBy("id", "_row").limit(k).collect())


def query_parts(qvecs: DataFrame) -> list[DataFrame]:
    """The queries in parts of about ``QUERY_TERMS`` terms, as every task holds those that it scores."""
    terms = qvecs.agg(F.sum(F.size("counts"))).first()[0] or 0
    parts = terms // QUERY_TERMS + 1
    part = F.pmod(F.xxhash64("query_id"), F.lit(parts))
    return [qvecs.where(part == i) for i in range(parts)] if parts > 1 else [qvecs]


def best_candidates(pvecs: DataFrame, qvecs: DataFrame, k: int, groups: Sequence[str] = ()) -> DataFrame:
    """``query_id, *groups, _row, id, score``: the best candidates of every query (in each group).

    Papers are scored and cut to the best where they are, and only those move.
    Besides the k best, as many again are kept twice over, so that near-equal
    scores at the cut are ranked by id.
    """
    rounded = [F.round("score", 11).desc(), F.col("id").asc(), F.col("_row").asc()]
    order = Window.partitionBy("query_id", *groups).orderBy(*rounded)
    keys = ["_row", "id", *groups, "norm_sq"]
    types = dict(pvecs.dtypes) | dict(qvecs.dtypes) | {"score": "double"}
    columns = ["query_id", *groups, "_row", "id", "score"]
    schema = ", ".join(f"`{c}` {types[c]}" for c in columns)

    def scored(part: DataFrame) -> DataFrame:
        queries, numbers = query_set(part)
        # A broadcast join leaves the terms of a paper together.
        terms = explode_terms(pvecs, keys).join(F.broadcast(numbers), "term").select(*keys, "number", "tf")
        return terms.mapInArrow(lambda batches: best_papers(batches, queries, 3 * k, groups), schema)

    scores = reduce(DataFrame.union, map(scored, query_parts(qvecs)))
    return scores.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= 3 * k).select(*columns)


def top_similar(
    papers: DataFrame, qvecs: DataFrame, stops: list[str], stemmed: bool = False, k: int = 10
) -> DataFrame:
    """``query_id, rank, id, score``: the k best papers of every query.

    Order: score descending (scores within 1e-12 tie), then id ascending.
    The corpus is vectorized once, for the candidate join, and the best
    candidates of every query are saved (at most 3k rows per query).  Papers
    sharing no term score 0 if they have terms, else -1, and every paper
    scores -1 against a query without terms; they are needed only by queries
    with fewer than k candidates, and then come from bounded fill lists.
    """
    best = materialize(best_candidates(paper_vectors(papers, stops, stemmed, by_row=True), qvecs, k))
    return fill_and_rank(best, qvecs, k, paper_vectors(papers, stops, stemmed), with_row_identity(papers))


def fill_and_rank(best: DataFrame, qvecs: DataFrame, k: int, vectors: DataFrame, papers: DataFrame) -> DataFrame:
    """``query_id, rank, id, score`` from the best candidates of every query and papers that share no term with it.

    ``vectors`` (``_row, id, norm_sq``) and ``papers`` (``_row, id``) are read
    only if some query has fewer than k candidates.
    """
    found = best.groupBy("query_id").agg(F.count(F.lit(1)).alias("_n"))
    short = (
        qvecs.select("query_id", (F.col("norm_sq") > 0).alias("_q_has_terms"))
        .join(found, "query_id", "left")
        .filter(F.coalesce(F.col("_n"), F.lit(0)) < k)
    )
    flags = short.agg(
        F.max(F.col("_q_has_terms").cast("int")).alias("with_terms"),
        F.max((~F.col("_q_has_terms")).cast("int")).alias("without_terms"),
    ).first()
    # At most k - 1 papers of a query can be candidates when it needs
    # filling, so the first 2k - 1 papers by (class, id) always hold enough
    # non-candidates.
    by_class = _fill_by_class(vectors.select("_row", "id", "norm_sq"), k) if flags.with_terms else _literal_rows([])
    by_id = _fill_by_id(papers, k) if flags.without_terms else _literal_rows([])
    fill = (
        qvecs.select(
            "query_id",
            F.explode(F.when(F.col("norm_sq") > 0, by_class).otherwise(by_id)).alias("_p"),
            (F.col("norm_sq") > 0).alias("_q_has_terms"),
        )
        .select(
            "query_id", "_p._row", "_p.id",
            F.when(F.col("_q_has_terms") & (F.col("_p.norm_sq") > 0), F.lit(0.0))
            .otherwise(F.lit(-1.0)).alias("score"),
        )
    )
    # A paper in both the candidates and the fill list keeps its candidate
    # score; the union is small (at most 5k rows per query).
    return _ranked(best.unionByName(fill), ["query_id"], k)


def _ranked(scores: DataFrame, groups: list[str], k: int) -> DataFrame:
    """``*groups, rank, id, score``: the k best papers of each group, counted once by their best score."""
    ranked = scores.groupBy(*groups, "_row", "id").agg(F.max("score").alias("score"))
    # Scores are tied if no gap between neighbours is larger than TIE.
    by_score = Window.partitionBy(*groups).orderBy(F.col("score").desc(), "id", "_row")
    gap = F.coalesce(F.lag("score").over(by_score) - F.col("score") > TIE, F.lit(False))
    ranked = ranked.withColumn("_gap", gap.cast("int")).withColumn("_level", F.sum("_gap").over(by_score))
    w = Window.partitionBy(*groups).orderBy("_level", "id", "_row")
    return (
        ranked.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select(*groups, "rank", "id", "score")
    )


def top_similar_per_group(
    papers: DataFrame, group: str, qvecs: DataFrame, stops: list[str], k: int = 10
) -> DataFrame:
    """``query_id, <group>, rank, id, score``: the k best papers of every query in every group.

    Scores and ties are those of ``top_similar``.  Papers that share no term
    with a query matter only as the first of their group by id, and only where
    the query has fewer than k candidates; only the texts of such groups are
    read again.  At most 3k - 1 papers of each group are paired with the
    queries.  The result has up to k rows for every query and group, so the
    queries' ids are a bounded list.
    """
    papers = papers.filter(F.col(group).isNotNull())
    vectors = paper_vectors(papers, stops, by_row=True, keep=[group])
    best = scores = materialize(best_candidates(vectors, qvecs, k, [group]))
    queries = qvecs.select("query_id", "norm_sq").collect()
    with_terms = {r.query_id for r in queries if r.norm_sq > 0}
    without_terms = {r.query_id for r in queries if r.norm_sq == 0}

    def fill(rows: DataFrame, order: list, n: int, query_ids: set, score: Column) -> DataFrame:
        """The first n papers of each group, for each query; each task sends no more than that."""
        place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
        query = F.explode(F.array(*map(F.lit, query_ids))).alias("query_id")
        return rows.withColumn("_n", place).where(F.col("_n") <= n).select(query, group, "_row", "id", score.alias("score"))

    if with_terms:
        full = _full_groups(best, group, len(with_terms), k)
        rows = paper_vectors(with_row_identity(papers).join(full, group, "left_anti"), stops, keep=[group])
        has_terms = F.col("norm_sq") > 0
        order = [has_terms.desc(), F.col("id"), F.col("_row")]
        scores = scores.unionByName(fill(rows, order, 2 * k - 1, with_terms, F.when(has_terms, 0.0).otherwise(-1.0)))
    if without_terms:
        rows = with_row_identity(papers).select(group, "_row", "id")
        scores = scores.unionByName(fill(rows, [F.col("id"), F.col("_row")], k, without_terms, F.lit(-1.0)))
    return _ranked(scores, ["query_id", group], k)


def _full_groups(best: DataFrame, group: str, queries: int, k: int) -> DataFrame:
    """The groups in which each of so many queries has at least k candidates."""
    found = best.groupBy("query_id", group).agg(F.count_distinct("_row").alias("_n")).where(F.col("_n") >= k)
    full = found.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == queries)
    return bounded_broadcast(full.select(group))
