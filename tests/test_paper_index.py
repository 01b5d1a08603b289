"""Searches of the saved index against rankings of all papers."""

import random

from pyspark.sql import functions as F

from tallyspark.operators import paper_index
from tallyspark.operators import similarity as sim

STOPS = ["the", "of"]


def tables(spark, seed):
    """Made-up papers whose words go with their category; many have equal scores."""
    rnd = random.Random(seed)
    rows = [(f"p{rnd.randrange(400):03}", f"cat{c}", " ".join(f"c{c}w{rnd.randrange(12)}" for _ in range(rnd.randrange(1, 9))))
            for c in range(8) for _ in range(60)]
    rows += [("b0", "cat3", "c3w1 c3w2"), ("a0", "cat1", None), ("a1", None, "the of"), ("a2", None, "c1w1 c2w2"), ("a2", None, "c1w1 c2w2")]
    papers = spark.createDataFrame(rows, "id string, c string, summary string").select("id", F.array("c").alias("categories"), "summary")
    texts = ["c1w1 c1w2 c1w3", "c2w1 c3w1 c3w2", "nothing alike", "the", "c5w1", " ".join(f"c4w{i}" for i in range(12))]
    queries = spark.createDataFrame(list(enumerate(texts)), "query_id long, query_text string")
    return papers, sim.query_vectors(queries, STOPS)


def test_search_equals_ranking_all_papers(spark, scratch):
    papers, queries = tables(spark, 1)
    # Rows keep their place only in files.
    papers.coalesce(2).write.parquet(f"{scratch}/papers")
    papers = spark.read.parquet(f"{scratch}/papers")
    paper_index.write_index(papers, STOPS, f"{scratch}/index", block_papers=10)
    for k in (1, 10):
        found = paper_index.search_index(spark, f"{scratch}/index", queries, k).orderBy("query_id", "rank").collect()
        assert found == sim.top_similar(papers, queries, STOPS, k=k).orderBy("query_id", "rank").collect()


def test_search_skips_blocks_and_reads_only_the_index(spark, scratch):
    papers, queries = tables(spark, 2)
    paper_index.write_index(papers, STOPS, f"{scratch}/index", block_papers=10)
    one = queries.where("query_id = 1")
    every = paper_index.candidate_blocks(spark, f"{scratch}/index", one)
    _, later = paper_index.blocks_to_score(spark, f"{scratch}/index", one, 1)
    assert later.count() + paper_index.FIRST_BLOCKS < every.count()
    plan = every._jdf.queryExecution().executedPlan().toString()
    assert "summary" not in plan and "papers" not in plan.split("ReadSchema: ")[1].splitlines()[0]


def test_no_papers(spark, scratch):
    papers, queries = tables(spark, 3)
    paper_index.write_index(papers.limit(0), STOPS, f"{scratch}/index")
    assert paper_index.search_index(spark, f"{scratch}/index", queries).collect() == []


def test_blocks_pass_on_only_the_best_papers(spark, scratch):
    rows = [(f"p{i:03}", ["x"], "alpha beta" if i % 3 else "alpha") for i in range(300)]
    papers = spark.createDataFrame(rows, "id string, categories array<string>, summary string")
    queries = sim.query_vectors(spark.createDataFrame([(1, "alpha"), (2, "beta")], "query_id long, query_text string"), STOPS)
    paper_index.write_index(papers, STOPS, f"{scratch}/index", block_papers=100)
    blocks = paper_index.candidate_blocks(spark, f"{scratch}/index", queries)
    assert blocks.count() == 6
    scores = paper_index._scores(spark, f"{scratch}/index", queries, blocks, 2)
    assert scores.groupBy("query_id").count().where("count > 3 * 3 * 2").isEmpty()
    found = paper_index.search_index(spark, f"{scratch}/index", queries, 2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.id) for r in found] == [(1, "p000"), (1, "p003"), (2, "p001"), (2, "p002")]
