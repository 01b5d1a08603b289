"""Cosine similarity: cleaning, terms, stemming and ranking."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions.stemming import porter_stem, stem, stem_tokens
from tallyspark.functions.text import clean_tokens, min_length, term_counts, unigrams_and_bigrams
from tallyspark.operators import similarity as sim

STOPS = ["the", "of", "a", "and"]
# Made-up summaries exercising stop words, hyphens, punctuation, stemming,
# raw counts, an empty text and a null.
PAPERS = [
    ("p1", "The image-model."),
    ("p2", "Models of images"),
    ("p3", "image x model"),
    ("p4", "model model"),
    ("p5", "image/model"),
    ("p6", "of the"),
    ("p7", None),
]


def _papers(spark, rows=PAPERS):
    return spark.createDataFrame(rows, "id string, summary string")


def _query(spark, text):
    return spark.createDataFrame([(1, text)], "query_id bigint, query_text string")


def test_cleaning_order(spark):
    df = spark.createDataFrame([(" And/or don't\tTHE  state-of-the-art “x” naïve ",)], "t string")
    got = df.select(clean_tokens("t", ["the", "of"]).alias("t")).first().t
    assert got == ["andor", "dont", "state", "art", "x", "naïve"]


def test_ngrams_skip_short_tokens(spark):
    df = spark.createDataFrame([(["a", "bb", "c", "dd", "ee"],), ([],), (["x"],)], "t array<string>")
    got = [r.g for r in df.select(unigrams_and_bigrams(min_length("t", 2)).alias("g")).collect()]
    assert got == [["bb", "dd", "ee", "bb dd", "dd ee"], [], []]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "c", "dd", "é"]), max_size=30))
def test_term_counts_match_counter(spark, terms):
    df = spark.createDataFrame([(terms,)], "t array<string>")
    got = {r.term: r.tf for r in df.select(term_counts("t").alias("c")).first().c}
    assert got == dict(Counter(terms))


def test_stemmed_scores(spark):
    pv = sim.paper_vectors(_papers(spark), STOPS, stemmed=True)
    qv = sim.query_vectors(_query(spark, "image models"), STOPS, stemmed=True)
    got = {r.id: r.score for r in sim.all_scores(pv, qv).collect()}
    want = {"p1": 1.0, "p2": 2 / 3, "p3": 1.0, "p4": 2 / math.sqrt(15), "p5": 0.0, "p6": -1.0, "p7": -1.0}
    assert got == pytest.approx(want)


def test_top_k_ranks_ties_by_id_and_keeps_zero_and_empty(spark):
    qv = sim.query_vectors(_query(spark, "image models"), STOPS, stemmed=True)
    got = [(r.rank, r.id) for r in sim.top_similar(_papers(spark), qv, STOPS, True, 10).orderBy("rank").collect()]
    assert got == [(1, "p1"), (2, "p3"), (3, "p2"), (4, "p4"), (5, "p5"), (6, "p6"), (7, "p7")]


def test_query_of_stop_words_scores_minus_one_everywhere(spark):
    rows = [(f"q{i:02d}", "graph model words") for i in range(12)]
    qv = sim.query_vectors(_query(spark, "the of a"), STOPS)
    got = sim.top_similar(_papers(spark, rows), qv, STOPS, False, 10).orderBy("rank").collect()
    assert [r.id for r in got] == [f"q{i:02d}" for i in range(10)]
    assert {r.score for r in got} == {-1.0}


def test_fill_when_few_papers_share_terms(spark):
    rows = [("b", "graph theory"), ("a", "other words"), ("c", ""), ("d", "graph")]
    qv = sim.query_vectors(_query(spark, "graph"), STOPS)
    top = sim.top_similar(_papers(spark, rows), qv, STOPS, False, 3)
    got = [(r.id, round(r.score, 6)) for r in top.orderBy("rank").collect()]
    assert got == [("d", 1.0), ("b", round(1 / math.sqrt(3), 6)), ("a", 0.0)]


def test_repeated_records_scored_separately(spark):
    rows = [("p", "graph"), ("p", "graph"), ("p", "graph graph")]
    pv = sim.paper_vectors(_papers(spark, rows), STOPS)
    qv = sim.query_vectors(_query(spark, "graph"), STOPS)
    assert sim.top_similar(_papers(spark, rows), qv, STOPS, False, 10).count() == 3
    assert sim.all_scores(pv, qv).count() == 3


def test_scores_are_symmetric(spark):
    a, b = "graph models of text", "text graph graph"
    s1 = sim.all_scores(sim.paper_vectors(_papers(spark, [("x", a)]), STOPS),
                        sim.query_vectors(_query(spark, b), STOPS)).first().score
    s2 = sim.all_scores(sim.paper_vectors(_papers(spark, [("x", b)]), STOPS),
                        sim.query_vectors(_query(spark, a), STOPS)).first().score
    assert s1 == pytest.approx(s2)


def test_porter_examples():
    pairs = {"caresses": "caress", "ponies": "poni", "cats": "cat", "agreed": "agre",
             "plastered": "plaster", "motoring": "motor", "hopping": "hop", "filing": "file",
             "happy": "happi", "relational": "relat", "generalization": "gener",
             "adjustable": "adjust", "controlling": "control", "images": "imag", "models": "model"}
    assert {w: porter_stem(w) for w in pairs} == pairs


def test_in_row_stemming_equals_word_stemming(spark):
    rows = [
        (1, ["running", "runs", "running", "ponies", "a"]),
        (2, []),
        (3, None),
        (4, ["generalizations", "caresses", "sky", "skies"]),
    ]
    df = spark.createDataFrame(rows, "k int, tokens array<string>")
    got = {r.k: r.s for r in df.select("k", stem_tokens("tokens").alias("s")).collect()}
    want = {k: None if t is None else [porter_stem(w) for w in t] for k, t in rows}
    assert got == want
    words = df.select(F.explode("tokens").alias("w")).distinct()
    by_word = {r.w: r.s for r in words.select("w", stem("w").alias("s")).collect()}
    assert all(by_word[w] == porter_stem(w) for w in by_word)


def test_porter_extended_and_paper_modes_differ_where_expected():
    extended = {"skies": "sky", "dying": "die", "ties": "tie", "died": "die", "news": "news",
                "sensibly": "sensibl", "analogi": "analog", "hopefulli": "hope", "on": "on", "a": "a"}
    assert {w: porter_stem(w) for w in extended} == extended
    paper = {"ties": "ti", "died": "di", "sensibly": "sensibli"}
    assert {w: porter_stem(w, extended=False) for w in paper} == paper


def test_plan_has_no_cartesian_product_or_row_udf(spark):
    qv = sim.query_vectors(_query(spark, "image models"), STOPS)
    plan = sim.top_similar(_papers(spark), qv, STOPS, False, 10)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    assert F is not None


def test_stemmed_vectors_need_no_shuffle(spark):
    pv = sim.paper_vectors(_papers(spark), STOPS, stemmed=True)
    plan = pv._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "hashpartitioning" not in plan


def test_category_search_ranks_only_that_primary_category(spark, scratch):
    from tallyspark.plans import papers as paper_plans

    # Made-up papers: two in cs.LG (one listing it second only), one with no
    # categories at all.
    rows = [
        ("p1", "t", "image model", ["cs.CV", "cs.LG"]),
        ("p2", "t", "image model image", ["cs.LG"]),
        ("p3", "t", "graph model", ["cs.LG", "cs.CV"]),
        ("p4", "t", "image", []),
    ]
    spark.createDataFrame(rows, "id string, title string, summary string, categories array<string>") \
        .write.parquet(f"{scratch}/papers.parquet")
    spark.createDataFrame([(1, "image model")], "query_id bigint, query_text string") \
        .write.parquet(f"{scratch}/paper_queries.parquet")
    spark.createDataFrame([(w, "en") for w in STOPS], "word string, lang string") \
        .write.parquet(f"{scratch}/stop_words.parquet")
    got = [(r.category, r.rank, r.id) for r in paper_plans.similar_papers_in_category(spark, scratch).collect()]
    assert got == [("cs.LG", 1, "p2"), ("cs.LG", 2, "p3")]
    one = paper_plans.similar_papers_in_category(spark, scratch, category="cs.CV").collect()
    assert [(r.id, round(r.score, 6)) for r in one] == [("p1", 1.0)]


def _brute_top(papers, queries, k):
    """Per query, the k best (id, score) by a direct Python computation."""

    def vec(text):
        toks = [t for t in (text or "").lower().split() if t not in STOPS and len(t) >= 2]
        return Counter(toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])])

    out = {}
    pvecs = [(pid, vec(text)) for pid, text in papers]
    for qid, qtext in queries:
        qv = vec(qtext)
        scored = []
        for pid, pv in pvecs:
            na, nb = sum(v * v for v in pv.values()), sum(v * v for v in qv.values())
            dot = sum(v * qv[t] for t, v in pv.items())
            scored.append((pid, dot / math.sqrt(na * nb) if na and nb else -1.0))
        scored.sort(key=lambda x: (-round(x[1], 12), x[0]))
        out[qid] = [(pid, round(s, 9)) for pid, s in scored[:k]]
    return out


_WORD = st.sampled_from(["aa", "bb", "cc", "dd", "the", "x"])
_TEXT = st.one_of(st.none(), st.lists(_WORD, max_size=5).map(" ".join))


@settings(max_examples=8, deadline=None)
@given(
    papers=st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3", "p4", "p5", "p6"]), _TEXT), min_size=1, max_size=9),
    queries=st.lists(st.lists(_WORD, max_size=4).map(" ".join), min_size=1, max_size=3),
)
def test_top_k_matches_brute_force(spark, papers, queries):
    qrows = list(enumerate(queries))
    qv = sim.query_vectors(spark.createDataFrame(qrows, "query_id bigint, query_text string"), STOPS)
    top = sim.top_similar(_papers(spark, papers), qv, STOPS, False, 3)
    got = {}
    for r in top.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, round(r.score, 9)))
    assert got == _brute_top(papers, qrows, 3)


@pytest.mark.parametrize("queries", [
    [(1, "alpha beta"), (2, "zeta"), (3, "")],
    # Every query has enough candidates in some categories only; the second comes twice, once without terms.
    [(1, "alpha beta gamma"), (2, "gamma delta"), (2, "")],
])
def test_best_papers_of_each_category_match_a_full_ranking(spark, queries):
    rnd = random.Random(11)
    word = lambda: rnd.choice(["alpha", "beta", "gamma", "delta", "eta"])
    papers = [(f"p{i:02}", " ".join(word() for _ in range(rnd.randrange(4))), rnd.choice("xyz")) for i in range(60)]
    papers += [("p99", "alpha", None), ("p98", None, "w"), ("p97", "alpha", "w")]
    table = spark.createDataFrame(papers, "id string, summary string, category string")
    vectors = sim.query_vectors(spark.createDataFrame(queries, "query_id bigint, query_text string"), [])
    found = [tuple(r) for r in sim.top_similar_per_group(table, "category", vectors, [], 4).collect()]
    scores = {}
    for query, text in queries:
        one = sim.query_vectors(_query(spark, text), [])
        for row in sim.all_scores(sim.paper_vectors(table, [], keep=["category"]), one).collect():
            scores[query, row.id] = max(row.score, scores.get((query, row.id), -1))
    expected = []
    for query in sorted({q for q, _ in queries}):
        for category in "wxyz":
            ids = [p[0] for p in papers if p[2] == category]
            best = sorted(ids, key=lambda i: (-round(scores[query, i], 11), i))[:4]
            expected += [(query, category, rank, i, scores[query, i]) for rank, i in enumerate(best, 1)]
    assert [x[:4] for x in sorted(found)] == [x[:4] for x in sorted(expected)]
    assert [x[4] for x in sorted(found)] == pytest.approx([x[4] for x in sorted(expected)])


def test_texts_are_read_again_only_in_categories_with_few_candidates(spark):
    papers = [("p1", "alpha", "x"), ("p2", "alpha beta", "x"), ("p3", "alpha", "y"), ("p4", "beta", "y"), ("p5", "", "z")]
    table = spark.createDataFrame(papers, "id string, summary string, category string")
    vectors = sim.query_vectors(_query(spark, "alpha"), [])
    found = sim.top_similar_per_group(table, "category", vectors, [], 2)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    _, _, below = plan.partition("regexp_replace(")
    assert "Join LeftAnti" in below and "regexp_replace(" not in below
    ranked = [(r.category, r.rank, r.id) for r in found.orderBy("category", "rank").collect()]
    assert ranked == [("x", 1, "p1"), ("x", 2, "p2"), ("y", 1, "p3"), ("y", 2, "p4"), ("z", 1, "p5")]
    scores = sim.best_candidates(sim.paper_vectors(table, [], keep=["category"]), vectors, 2, ["category"])
    assert [r.category for r in sim._full_groups(scores, "category", 1, 2).collect()] == ["x"]
