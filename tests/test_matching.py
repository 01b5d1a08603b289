"""The best papers of many queries: what a task passes on, against all scores."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.operators import matching
from tallyspark.operators import similarity as sim

WORDS = [f"w{i}" for i in range(12)]


def tables(spark, groups=1):
    """Made-up papers of few words, so that many have equal scores."""
    rnd = random.Random(5)
    text = lambda n: " ".join(rnd.choice(WORDS) for _ in range(n))
    papers = [(f"p{rnd.randrange(150):03}", text(rnd.randrange(1, 7)), f"g{rnd.randrange(groups)}") for _ in range(200)]
    queries = [(i, text(rnd.randrange(1, 9))) for i in range(30)]
    return spark.createDataFrame(papers, "id string, summary string, category string").coalesce(1), spark.createDataFrame(queries, "query_id long, query_text string")


@pytest.mark.parametrize("groups", [1, 4])
@pytest.mark.parametrize("dense", [0, 1 / 200, 9])
def test_parts_of_a_task_keep_the_best_of_all(spark, monkeypatch, groups, dense):
    monkeypatch.setattr(matching, "ROWS", 100)
    monkeypatch.setattr(matching, "CELLS", 210)
    monkeypatch.setattr(matching, "DENSE", dense)
    monkeypatch.setattr(matching, "DENSE_TERMS", 5)
    papers, queries = tables(spark, groups)
    vectors, qvecs = sim.paper_vectors(papers, [], keep=["category"]).cache(), sim.query_vectors(queries, [])
    found, numbers = matching.query_set(qvecs)
    terms = sim.explode_terms(vectors, ["_row", "id", "category", "norm_sq"]).join(numbers.hint("broadcast"), "term")
    rows = terms.select("_row", "id", "category", "norm_sq", "number", "tf").orderBy("_row").toArrow()
    passed = [r for b in matching.best_papers(iter(rows.to_batches(max_chunksize=7)), found, 3, ["category"]) for r in b.to_pylist()]
    counts = {(*r._row, r.id, r.category): ({t.term: t.tf for t in r.counts}, r.norm_sq) for r in vectors.collect()}
    total = 0
    for query in qvecs.collect():
        own = {t.term: t.tf for t in query.counts}
        for category in {key[3] for key in counts}:
            scores = []
            for (f, r, i, c), (theirs, norm) in counts.items():
                if c == category and (dot := sum(n * theirs.get(t, 0) for t, n in own.items())):
                    scores.append((-round(dot / np.sqrt(norm * query.norm_sq), 11), i, f, r))
            kept = [(-round(x["score"], 11), x["id"], *x["_row"].values()) for x in passed if (x["query_id"], x["category"]) == (query.query_id, category)]
            assert sorted(kept)[:3] == sorted(scores)[:3]
            assert set(kept) <= set(scores)
            total += len(scores)
    assert len(passed) < total
    vectors.unpersist()


def test_many_equal_scores_pass_on_no_more_than_asked_for():
    query, paper, _ = matching.best_cells(np.full((2, 1000), 0.5), 3)
    assert (query.tolist(), paper.tolist()) == ([0, 0, 0, 1, 1, 1], [0, 1, 2, 0, 1, 2])


def test_no_row_is_made_for_a_pair_of_query_and_paper(spark):
    papers, queries = tables(spark)
    best = sim.best_candidates(sim.paper_vectors(papers, [], by_row=True), sim.query_vectors(queries, []), 3)
    plan = best._jdf.queryExecution().executedPlan().toString()
    # Sums by query and paper would need one.
    assert "Aggregate" not in plan and "MapInArrow" in plan


def test_no_row_is_made_for_a_pair_within_groups(spark):
    papers, queries = tables(spark, 4)
    vectors = sim.paper_vectors(papers, [], by_row=True, keep=["category"])
    best = sim.best_candidates(vectors, sim.query_vectors(queries, []), 3, ["category"])
    assert "Aggregate" not in best._jdf.queryExecution().executedPlan().toString()
    assert best.groupBy("query_id", "category").count().where("count > 9").isEmpty()


def test_queries_in_parts_find_the_same(spark, monkeypatch):
    papers, queries = tables(spark)
    find = lambda: sim.top_similar(papers, sim.query_vectors(queries, []), [], k=4).orderBy("query_id", "rank").collect()
    whole = find()
    monkeypatch.setattr(sim, "QUERY_TERMS", 100)
    assert len(sim.query_parts(sim.query_vectors(queries, []))) > 1
    assert find() == whole


def test_no_queries():
    none = matching.Queries(pa.array([], pa.int64()), np.zeros(0), *[np.zeros(0, int)] * 3, 0)
    assert list(matching.best_papers(iter([]), none, 3, [])) == []


def test_no_row_is_made_for_a_pair_with_stemmed_terms(spark):
    papers, queries = tables(spark)
    best = sim.best_candidates(sim.paper_vectors(papers, [], True, by_row=True), sim.query_vectors(queries, [], True), 3)
    assert "Aggregate" not in best._jdf.queryExecution().executedPlan().toString()
