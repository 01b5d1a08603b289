"""A saved inverted index of papers, searched without reading their texts.

Papers are dealt to blocks of one category each.  For every term and block the
index holds the papers with the term, by their place in the block, and the greatest
weight that the term has in any of them.  These weights bound the score that a query
can reach in a block: a search first scores each query's most promising blocks, and
then only those that could still hold one of its k best papers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.joins import bounded_broadcast
from tallyspark.operators.matching import CELLS, Queries, best_cells, by_id, query_set
from tallyspark.operators.similarity import (
    ROW_TYPE,
    exploded_query_terms,
    fill_and_rank,
    query_parts,
    term_vectors,
    text_tokens,
    with_row_identity,
)
from tallyspark.session import materialize

#: A row has a term's papers in a block (``places`` in it and ``counts``), or without a term all papers of a block.
INDEX = (
    "term string, block bigint, greatest double, places array<int>, counts array<bigint>, "
    f"papers array<struct<_row:{ROW_TYPE},id:string,norm_sq:bigint>>"
)
_ROW = pa.struct([("f", pa.int64()), ("r", pa.int64())])
_LISTS = [pa.list_(pa.field("element", kind)) for kind in (pa.int32(), pa.int64(), pa.struct([("_row", _ROW), ("id", pa.string()), ("norm_sq", pa.int64())]))]
INDEX_ARROW = pa.schema(list(zip(["term", "block", "greatest", "places", "counts", "papers"], [pa.string(), pa.int64(), pa.float64(), *_LISTS])))
#: Papers in a block, about.
BLOCK_PAPERS = 4096
#: Folders that the terms are dealt to; a search reads those of its own terms.  As many more hold the blocks' papers.
SHARDS = 64
#: Blocks of each query that are scored first.
FIRST_BLOCKS = 2
#: Bounds are compared with this much room for rounding.
ROUNDING = 1e-9


def write_index(papers: DataFrame, stops: list[str], path: str, stemmed: bool = False, block_papers: int = BLOCK_PAPERS) -> None:
    """Write the index of ``papers`` to the folder ``path``, which must not exist.

    Only texts and finished lists move between tasks; a block's lists are made where its texts are.
    """
    category = F.coalesce(F.get("categories", F.lit(0)), F.lit("")).alias("category")
    keyed = with_row_identity(papers).select("_row", "id", "summary", category)
    slots = keyed.groupBy("category").agg(F.ceil(F.count("*") / block_papers).alias("slots"))
    slot = F.pmod(F.xxhash64("_row"), "slots")
    dealt = keyed.join(bounded_broadcast(slots), "category").withColumn("block", F.xxhash64("category", slot))
    dealt = dealt.repartition("block").sortWithinPartitions("block")
    keys = ["block", "_row", "id"]
    vectors = term_vectors(text_tokens(dealt, "summary", keys, stops, stemmed), keys)
    vectors = vectors.select(*keys, F.col("norm_sq").cast("bigint").alias("norm_sq"), "counts")
    lists = vectors.groupBy("block").applyInArrow(_block_lists, INDEX)
    shard = F.when(F.col("term").isNotNull(), _shard()).otherwise(F.pmod("block", F.lit(SHARDS)).cast("int") + SHARDS)
    lists = lists.withColumn("shard", shard).repartition("shard").sortWithinPartitions("shard", "term")
    lists.write.partitionBy("shard").parquet(path)


def _block_lists(papers: pa.Table) -> pa.Table:
    """The index rows of one block."""
    papers = papers.combine_chunks()
    vectors = pa.concat_arrays(papers["counts"].chunks)
    entries = vectors.flatten()
    coded = entries.field("term").dictionary_encode()
    terms, counts = coded.indices.to_numpy(zero_copy_only=False), entries.field("tf").to_numpy(zero_copy_only=False)
    places = np.repeat(np.arange(len(vectors), dtype=np.int32), np.diff(vectors.offsets.to_numpy()))
    greatest = np.zeros(len(coded.dictionary))
    np.maximum.at(greatest, terms, counts / np.sqrt(papers["norm_sq"].to_numpy())[places])
    order = np.argsort(terms, kind="stable")
    offsets = pa.array(np.r_[0, np.cumsum(np.bincount(terms, minlength=len(greatest)))].astype(np.int32))
    block = papers["block"][0].as_py()
    n = len(greatest)
    rows = pa.StructArray.from_arrays([pa.concat_arrays(papers[c].chunks) for c in ("_row", "id", "norm_sq")], ["_row", "id", "norm_sq"])
    whole = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
    blocks = pa.array(np.full(n, block), pa.int64())
    places, counts = (pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (places, counts))
    by_term = [coded.dictionary, blocks, pa.array(greatest), places, counts, pa.nulls(n)]
    of_all = [pa.nulls(1), pa.array([block], pa.int64()), *[pa.nulls(1)] * 3, whole]
    return pa.concat_tables([pa.table(x, names=INDEX_ARROW.names).cast(INDEX_ARROW) for x in (by_term, of_all)])


def _shard():
    return F.pmod(F.xxhash64("term"), F.lit(SHARDS)).cast("int")


def candidate_blocks(spark: SparkSession, path: str, qvecs: DataFrame) -> DataFrame:
    """``query_id, block, bound``: the greatest score that each query can reach in each block that shares a term with it."""
    return (
        _postings(spark, path, exploded_query_terms(qvecs), ["term", "block", "greatest"])
        .groupBy("query_id", "block")
        .agg(F.sum(F.col("greatest") * F.col("q_tf") / F.sqrt("q_norm_sq")).alias("bound"))
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{INDEX}, shard int").parquet(path)


def _postings(spark: SparkSession, path: str, terms: DataFrame, columns: list[str]) -> DataFrame:
    """The index rows of ``terms``, with what else stands beside each term."""
    shards = [r.shard for r in terms.select(_shard().alias("shard")).distinct().collect()]
    return _read(spark, path).where(F.col("shard").isin(shards)).select(*columns).join(bounded_broadcast(terms), "term")


def _papers(spark: SparkSession, path: str) -> DataFrame:
    """``block, papers`` of every block."""
    return _read(spark, path).where(F.col("shard") >= SHARDS).select("block", "papers")


def _scores(spark: SparkSession, path: str, qvecs: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """``query_id, _row, id, score`` of the best papers in the given blocks of each query."""
    wanted = blocks.groupBy("block").agg(F.collect_list("query_id").alias("queries"))
    whole = _papers(spark, path).join(wanted, "block")
    schema = f"query_id {dict(qvecs.dtypes)['query_id']}, _row {ROW_TYPE}, id string, score double"

    def scored(part: DataFrame) -> DataFrame:
        queries, numbers = query_set(part)
        lists = _postings(spark, path, numbers, ["term", "block", "places", "counts"]).drop("term")
        lists = lists.join(wanted.select("block"), "block", "left_semi")
        score = lambda lists, whole: _score_block(lists, whole, queries, 3 * k)
        return lists.groupBy("block").cogroup(whole.groupBy("block")).applyInArrow(score, schema)

    return reduce(DataFrame.union, map(scored, query_parts(qvecs)))


def _score_block(lists: pa.Table, whole: pa.Table, queries: Queries, most: int) -> pa.Table:
    """The best papers of one block for each query that asks for it."""
    asked = set(whole["queries"][0].as_py()) if len(whole) else set()
    queries = queries.take(np.array([i for i, q in enumerate(queries.ids.to_pylist()) if q in asked], np.int64))
    tables = list(_best_of_block(lists, whole, queries, most)) if len(queries.norms) and len(lists) else []
    schema = pa.schema([("query_id", queries.ids.type), ("_row", _ROW), ("id", pa.string()), ("score", pa.float64())])
    return pa.concat_tables([t.cast(schema) for t in tables]) if tables else schema.empty_table()


def _best_of_block(lists: pa.Table, whole: pa.Table, queries: Queries, most: int) -> Iterator[pa.Table]:
    lists = lists.combine_chunks()
    papers = pa.Table.from_struct_array(pa.concat_arrays(whole["papers"].chunks).flatten())
    order = by_id(papers)
    papers, place = papers.take(pa.array(order)), np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    places, counts = (pa.concat_arrays(lists[c].chunks) for c in ("places", "counts"))
    terms = np.repeat(lists["number"].to_numpy(), np.diff(places.offsets.to_numpy()))
    places, counts = place[places.flatten().to_numpy()], counts.flatten().to_numpy()
    norms, reached = papers["norm_sq"].to_numpy().astype(float), None
    step = max(CELLS // len(queries.norms), 1)
    for start in range(0, len(papers), step):
        here = (places >= start) & (places < start + step)
        scores = queries.scores(places[here] - start, terms[here], counts[here], norms[start : start + step])
        query, paper, reached = best_cells(scores, most, reached)
        found = papers.select(["_row", "id"]).take(pa.array(paper + start))
        yield pa.table([queries.ids.take(pa.array(query)), *found.columns, pa.array(scores[query, paper])], names=["query_id", "_row", "id", "score"])


def _best(scores: DataFrame, k: int) -> DataFrame:
    """Each query's best scores; more than k, so that near-equal ones at the cut are ranked by id."""
    order = Window.partitionBy("query_id").orderBy(F.round("score", 11).desc(), "id", "_row")
    return scores.withColumn("place", F.row_number().over(order)).where(F.col("place") <= 3 * k)


def blocks_to_score(spark: SparkSession, path: str, qvecs: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Scores of the most promising blocks, and the other blocks that could hold one of a query's k best papers."""
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("bound"), "block")
    blocks = materialize(candidate_blocks(spark, path, qvecs).withColumn("place", F.row_number().over(by_bound)))
    first = materialize(_best(_scores(spark, path, qvecs, blocks.where(F.col("place") <= FIRST_BLOCKS), k), k))
    reached = first.where(F.col("place") == k).select("query_id", F.col("score").alias("reached"))
    later = blocks.where(F.col("place") > FIRST_BLOCKS).join(bounded_broadcast(reached), "query_id", "left")
    return first, materialize(later.where(F.col("reached").isNull() | (F.col("bound") >= F.col("reached") - ROUNDING)))


def search_index(spark: SparkSession, path: str, qvecs: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, id, score``: the k best papers of every query, as ``top_similar`` ranks them."""
    first, later = blocks_to_score(spark, path, qvecs, k)
    best = first.drop("place")
    if not later.isEmpty():
        best = materialize(_best(best.union(_scores(spark, path, qvecs, later, k)), k).drop("place"))
    papers = _papers(spark, path).select(F.explode("papers").alias("p")).select("p.*")
    return fill_and_rank(best, qvecs, k, papers, papers)
