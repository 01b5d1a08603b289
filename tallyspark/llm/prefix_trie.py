"""Prefix trie of conversations: which beginnings they share, and what storing shared ones once would save.

Conversations are sorted and cut into shards.  Each shard's trie is held as
balanced parentheses; only the nodes on the path where two shards meet are in
both, and those are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.joins import bounded_broadcast
from tallyspark.session import materialize

#: Turns in one shard, about.
SHARD = 1 << 20
#: Stands for a missing conversation id.
NO_ID = np.iinfo(np.int64).max

NODE = (
    "key long, parent_key long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends string"
)
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class Parentheses:
    """A balanced sequence, True for open, with the least excess of blocks of 1, 2, 4, ... places."""

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1))
        self.lowest = [self.excess]
        while len(self.lowest[-1]) > 1:
            last = self.lowest[-1]
            self.lowest.append(np.minimum.reduceat(last, np.arange(0, len(last), 2)))

    def find_close(self, places: np.ndarray) -> np.ndarray:
        """Where what opens at ``places`` is closed: the next place with less excess."""
        excess, block = self.excess[places], places.copy()
        level = np.full(len(places), -1)
        for height, lowest in enumerate(self.lowest):
            # Up, until the block to the right holds the place.
            right = np.minimum(block + 1, len(lowest) - 1)
            found = (level < 0) & (block % 2 == 0) & (block < right) & (lowest[right] < excess)
            block, level = np.where(found, right, block), np.where(found, height, level)
            block = np.where(level < 0, block // 2, block)
        for height in range(len(self.lowest) - 1, 0, -1):
            # Down, into the first half that holds it.
            first = 2 * np.minimum(block, (len(self.lowest[height - 1]) - 1) // 2)
            half = first + (self.lowest[height - 1][first] >= excess)
            block = np.where(level >= height, half, block)
        return block


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements are the same."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


def shard_nodes(
    ids: np.ndarray, ends: np.ndarray, turns: np.ndarray, sizes: np.ndarray, before: int, after: int
) -> pa.RecordBatch:
    """Nodes of the trie of sorted conversations, the i-th of which ends at ``ends[i]`` in ``turns`` and ``sizes``.

    The first conversation shares its first ``before`` turns with the one
    before it in the shard before, the last one ``after`` turns with the next;
    -1 if there is none.  Nodes up to there get a key, and what is counted for
    them here adds up with what other shards count.
    """
    begins = np.r_[0, ends[:-1]]
    lengths = ends - begins
    conv = np.repeat(np.arange(len(ids)), lengths)
    depth = np.arange(len(turns)) - begins[conv]
    above = begins[np.maximum(conv - 1, 0)] + depth
    same = (conv > 0) & (depth < lengths[np.maximum(conv - 1, 0)])
    same[same] = turns[same] == turns[above[same]]
    # The first turn that is not as in the conversation before.
    shared = lengths.copy()
    np.minimum.at(shared, conv[~same], depth[~same])

    # The root, then the turns that open a node, are the nodes in preorder.
    new = depth >= shared[conv]
    node_conv, node_depth = np.r_[0, conv[new]], np.r_[0, depth[new] + 1]
    node_size = np.r_[0, sizes[new]]
    closed = np.r_[0, lengths[:-1] - shared[1:]]
    steps = np.column_stack([closed, lengths - shared]).ravel()
    tail = lengths[-1] + 1
    opens = np.r_[True, np.repeat(np.tile([False, True], len(ids)), steps), np.zeros(tail, bool)]
    reached = np.r_[0, np.repeat(np.repeat(np.arange(len(ids)), 2), steps), np.full(tail, len(ids))]
    place = np.flatnonzero(opens)
    close = Parentheses(opens).find_close(place)

    stop = reached[close]
    n_convs = stop - node_conv
    lowest = np.minimum.reduceat(np.r_[ids, NO_ID], np.column_stack([node_conv, stop]).ravel())[::2]
    n_nodes = len(place)
    by_depth = np.argsort(node_depth, kind="stable")
    keys = node_depth[by_depth] * n_nodes + by_depth
    inner = np.arange(1, n_nodes)
    parent = np.r_[0, by_depth[np.searchsorted(keys, (node_depth[1:] - 1) * n_nodes + inner) - 1]]
    first_here = ~((node_conv == 0) & (node_depth <= before))
    n_children = np.bincount(parent[1:], first_here[1:], n_nodes).astype(np.int64)

    leaf = opens & np.r_[~opens[1:], False]
    leaf[place[-1]] = after < lengths[-1]
    leaves = np.r_[0, np.cumsum(leaf)]
    saved = np.r_[0, np.cumsum((n_convs - first_here) * node_size)]
    last_inside = np.arange(n_nodes) + (close - place + 1) // 2

    # Equal conversations follow each other and end at one node.
    opened = np.r_[0, np.cumsum(lengths - shared)][1:]
    starts = np.flatnonzero(np.r_[True, lengths[1:] != shared[1:]])
    listed = np.full(n_nodes, "", object)
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)], strict=True):
        node = opened[start] if lengths[start] else 0
        listed[node] = ",".join(map(str, ids[start:end][ids[start:end] != NO_ID].tolist()))

    on_edge = (node_conv == 0) & (node_depth <= before) | (stop == len(ids)) & (node_depth <= after)
    key = np.zeros(n_nodes, np.int64)
    for node in np.flatnonzero(on_edge).tolist():
        path = turns[begins[node_conv[node]] :][: node_depth[node]]
        key[node] = np.uint64(xxhash.xxh3_64_intdigest(path.tobytes())).view(np.int64)
    ends_of = [x if edge else hashlib.sha256(x.encode()).hexdigest() for x, edge in zip(listed, on_edge.tolist(), strict=True)]
    root = np.arange(n_nodes) == 0
    columns = [
        pa.array(key, mask=~on_edge),
        pa.array(key[parent], mask=root | ~on_edge[parent]),
        pa.array(lowest, mask=lowest == NO_ID),
        pa.array(node_depth),
        pa.array(lowest[parent], mask=root | (lowest[parent] == NO_ID)),
        pa.array(n_convs),
        pa.array(n_children),
        pa.array(leaves[close + 1] - leaves[place]),
        pa.array(saved[last_inside] - saved[:-1]),
        pa.array(ends_of, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in NODE.split(", ")])


def _columns(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, ends, turns and sizes of all conversations in the batches."""
    table = pa.Table.from_batches(batches).combine_chunks()
    ids = table.column("id").fill_null(NO_ID).to_numpy()
    path, sizes = (table.column(c).combine_chunks() for c in ("path", "sizes"))
    ends = np.cumsum(path.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    return ids, ends, path.flatten().to_numpy(), sizes.flatten().to_numpy()


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last path of a partition."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            path = batch.column("path")
            first, last = first or path[0], path[batch.num_rows - 1]
    if first is not None:
        names, kind = ["part", "first", "last"], first.type
        rows = [[TaskContext.get().partitionId()], pa.array([first.as_py()], kind), pa.array([last.as_py()], kind)]
        yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int32()), *rows[1:]], names=names)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lists ``ends`` of each key, which come in order, joined by commas."""

    def result(key: int | None, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([digest.hexdigest()])], names=["key", "ends"])

    last = digest = None
    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if digest is None or key != last:
                if digest is not None:
                    yield result(last, digest)
                last, digest, begun = key, hashlib.sha256(), False
            if text:
                digest.update((("," if begun else "") + text).encode())
                begun = True
    if digest is not None:
        yield result(last, digest)


def conversation_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", shard: int = SHARD) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns_col`` is an array of structs (role, text); ids are whole numbers.
    A node of depth d stands for the first d turns of its ``n_convs`` members
    and is named by the smallest of their ids.  ``n_children`` and ``n_leaves``
    count the nodes right below it and the childless ones in its subtree;
    ``saved_tokens`` sums, over its subtree, the UTF-8 bytes of each node's last
    text for all members but one; ``ends_sha256`` hashes the ascending ids of
    members that end there, joined by commas.

    A null list of turns is an empty one, a null role or text the empty text.
    Members without an id count but are not named.  Repeated rows are members
    of their own.  An empty table has no nodes.

    Conversations are dealt by ranges of (turns, id), so that a beginning that
    very many share, or very many equal conversations, lie in many shards.
    Only how far neighbouring partitions agree passes through the driver.
    """
    turns = F.coalesce(F.col(turns_col), F.expr("array()").cast(conversations.schema[turns_col].dataType))

    def text(x):
        return F.coalesce(x, F.lit(""))

    paths = conversations.select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(turns, lambda t: F.xxhash64(text(t["role"]), text(t["text"]))).alias("path"),
        F.transform(turns, lambda t: F.octet_length(text(t["text"])).cast("long")).alias("sizes"),
    )
    paths = materialize(paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id"))
    met: dict[int, list[int]] = {}
    found = paths.select("path").mapInArrow(_edges, "part int, first array<long>, last array<long>").collect()
    found.sort(key=lambda r: r.part)
    for a, b in zip([None, *found], [*found, None], strict=True):
        depth = common(np.array(a["last"]), np.array(b["first"])) if a and b else -1
        if a:
            met[a.part][1] = depth
        if b:
            met[b.part] = [depth, -1]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        before, at_end = met.get(TaskContext.get().partitionId(), [-1, -1])
        for batch in batches:
            if not batch.num_rows:
                continue
            if size >= shard:
                after = common(held[-1].column("path")[-1].values.to_numpy(), batch.column("path")[0].values.to_numpy())
                yield shard_nodes(*_columns(held), before, after)
                held, size, before = [], 0, after
            held.append(batch)
            size += len(batch.column("path").flatten()) + batch.num_rows
        if held:
            yield shard_nodes(*_columns(held), before, at_end)

    nodes = materialize(paths.mapInArrow(build, NODE))
    edge = nodes.where("key is not null")
    lists = edge.where("ends != ''").select("key", "conv_id", "ends")
    # Lists of one node come from successive shards, each with greater ids than the one before.
    lists = lists.withColumn("from", F.split("ends", ",", 2)[0].cast("long")).repartition("key").sortWithinPartitions("key", "from")
    hashed = lists.select("key", "ends").mapInArrow(_hash_lists, "key long, ends string")
    merged = edge.groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in SUMS))
    merged = merged.join(hashed, "key", "left").withColumn("ends", F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)))
    merged = materialize(merged)
    names = merged.select(F.col("key").alias("parent_key"), F.struct(F.col("conv_id")).alias("above"))
    every = nodes.where("key is null").unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")))
    every = every.join(bounded_broadcast(names), "parent_key", "left")
    parent = F.when(F.col("above").isNull(), F.col("parent_conv_id")).otherwise(F.col("above.conv_id"))
    return every.select("conv_id", "depth", parent.alias("parent_conv_id"), *SUMS, F.col("ends").alias("ends_sha256"))
