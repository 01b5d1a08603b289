"""Texts that share most of their word n-grams, joined through prefix trees of their n-gram sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tallyspark.llm.graph import components
from tallyspark.llm.words import row_key
from tallyspark.operators.joins import bounded_broadcast
from tallyspark.session import materialize

#: n-grams in one prefix tree, about.
BLOCK = 1 << 17
#: Bytes of text hashed at once, about; what is worked out for each of them then stays in the processor's cache.
PIECE = 1 << 15

STEP = 0x9E3779B97F4A7C15
#: A random number for each byte value, the same in every run.
BYTES = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size, np.uint64(base))])


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; the first one does."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new


class NgramHasher:
    """Hashes the distinct word n-grams of texts."""

    def __init__(self, size: int):
        self.size, self.up, self.down = size, _powers(STEP, 0), _powers(STEP, 0)

    def of(self, data: bytes | None) -> np.ndarray:
        """Hashes in ascending order.  A text of fewer words has one n-gram, a text of none has none."""
        words = (data or b"").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        size = min(self.size, len(words))
        hashed = self._words(np.frombuffer(b" ".join(words) + b" ", np.uint8))
        hashes = hashed[: len(words) - size + 1].copy()
        for i in range(1, size):
            hashes *= np.uint64(STEP | 2)
            hashes += hashed[i : i + len(hashes)]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(STEP | 2)
        hashes ^= hashes >> np.uint64(29)
        hashes.sort()
        return hashes[_changes(hashes)]

    def _words(self, text: np.ndarray) -> np.ndarray:
        """Hashes of the words of a text, each of which ends in one space.

        Sums of byte hashes times powers are taken along the text, so that the
        hash of a word is the difference of two sums.
        """
        ends = np.flatnonzero(text == 32) + 1
        hashes, done, start = np.empty(len(ends), np.uint64), 0, 0
        while done < len(ends):
            last = max(int(ends.searchsorted(start + PIECE, "right")), done + 1)
            stop = int(ends[last - 1])
            if stop - start >= len(self.up):
                room = 2 * (stop - start)
                self.up, self.down = _powers(STEP, room), _powers(pow(STEP, -1, 1 << 64), room)
            sums = BYTES[text[start:stop]]
            sums *= self.up[: len(sums)]
            np.cumsum(sums, out=sums)
            until = ends[done:last] - start
            part, sums = hashes[done:last], sums[until - 1]
            part[0] = sums[0]
            part[1:] = (sums[1:] - sums[:-1]) * self.down[until[:-1]]
            done, start = last, stop
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(STEP | 2)
        return hashes


class NearSizes:
    """What follows from two sets of n-grams sharing ``percent`` of their union, for one of size n.

    It has at most ``lacking`` n-grams that the other has not.  Of the n-grams
    they share, the first few in any one order are therefore among the first
    ``listed`` of each; there are at least ``needed`` of those.
    """

    def __init__(self, percent: int):
        self.lacking = F.expr(f"n_ngrams * {100 - percent} div 100")
        self.listed = F.expr(f"cast(n_ngrams * {100 - percent} div 100 + n_ngrams div 10 + 1 as int)")
        self.needed = F.expr(f"cast((n_ngrams * {percent} + 99) div 100 div 10 + 1 as int)")


class PrefixTree:
    """Ascending lists of numbers; what several begin with is stored once.

    A node is (a list through it, where it starts and ends in that list, least
    and greatest length below it, lists that end there, nodes below it).
    """

    def __init__(self, lists: list[np.ndarray]):
        # Big-endian bytes sort like the lists themselves.
        order = sorted(range(len(lists)), key=lambda i: lists[i].astype(">u4").tobytes())
        self.lists = lists
        agree = np.array([0, *(self._common(lists[a], lists[b]) for a, b in zip(order, order[1:], strict=False))])
        sizes = np.array([len(lists[i]) for i in order])
        self.top: list[tuple] = []
        todo = [(0, len(order), 0, self.top)]
        while todo:
            low, high, depth, siblings = todo.pop()
            # All lists in the range agree up to ``depth``: those that also agree in the next number are one node.
            cuts = [low, *(low + 1 + np.flatnonzero(agree[low + 1 : high] <= depth)).tolist(), high]
            for a, b in zip(cuts, cuts[1:], strict=False):
                end = int(agree[a + 1 : b].min()) if b - a > 1 else int(sizes[a])
                here = a
                while here < b and sizes[here] == end:
                    here += 1
                below: list = []
                least, most = int(sizes[a:b].min()), int(sizes[a:b].max())
                siblings.append((order[a], depth, end, least, most, order[a:here], below))
                if here < b:
                    todo.append((here, b, end, below))

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        size = min(len(a), len(b))
        differ = np.flatnonzero(a[:size] != b[:size])
        return int(differ[0]) if len(differ) else size

    def near(self, asked: np.ndarray, member: np.ndarray, percent: int) -> Iterator[int]:
        """Lists whose overlap with ``asked`` is at least ``percent`` of their union.

        ``member`` is True at the numbers in ``asked``.  The overlap of a path is
        counted once for all lists below it, and a subtree is left out if even
        the best length in it, with all that is left in common, is not enough.
        """
        todo = [(node, 0) for node in self.top]
        while todo:
            (owner, start, depth, least, most, ending, below), overlap = todo.pop()
            part = self.lists[owner][start:depth]
            overlap += int(np.count_nonzero(member[part]))
            left = len(asked) - int(asked.searchsorted(part[-1], "right")) if len(part) else len(asked)
            size = min(max(depth + left, least), most)
            if (100 + percent) * (overlap + min(size - depth, left)) < percent * (len(asked) + size):
                continue
            if ending and (100 + percent) * overlap >= percent * (len(asked) + depth):
                yield from ending
            todo += [(node, overlap) for node in below]


def tree_links(sets: list[np.ndarray], asking: list[int], percent: int, center: int | None) -> tuple[list[tuple[int, int]], list[int]]:
    """Links (i, j) that connect all near sets of which one asks, and the sets left out of the center's group.

    If all sets ask, the center first, one already in its group need not: what
    it is near to is in that group too, or asks itself.
    """
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Common n-grams come first, so that near sets share long beginnings.
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    ends = np.cumsum([len(s) for s in sets])
    lists = [np.sort(part) for part in np.split(rank[inverse], ends[:-1])]
    tree, member, group, links = PrefixTree(lists), np.zeros(len(values), bool), list(range(len(sets))), []

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i in asking:
        if center is not None and i != center and root(i) == root(center):
            continue
        member[lists[i]] = True
        for j in tree.near(lists[i], member, percent):
            if root(i) != root(j):
                group[root(i)] = root(j)
                links.append((i, j))
        member[lists[i]] = False
    return links, [i for i in asking if center is not None and root(i) != root(center)]


def _meet(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) within each (center, block) of sorted rows; rows without b are sets to be compared with other blocks."""
    rows: list[tuple[int, int, int | None]] = []
    ids: list[int] = []
    asks: list[bool] = []
    sets: list[np.ndarray] = []

    def compare(key: tuple[int, int, int]) -> None:
        center, _, blocks = key
        asking = [i for i, x in enumerate(asks) if x]
        at = ids.index(center) if len(asking) == len(ids) else None
        if at is not None:
            asking = [at, *(i for i in asking if i != at)]
        links, out = tree_links(sets, asking, percent, at)
        rows.extend((center, ids[i], ids[j]) for i, j in links)
        if blocks > 1:
            rows.extend((center, ids[i], None) for i in out)
        for held in (ids, asks, sets):
            held.clear()

    def found() -> pa.RecordBatch:
        columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, names=["center", "a", "b"])

    last = None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("center", "block", "blocks", "set", "asks")]
        lists = batch.column("ngrams")
        for i, (center, block, blocks, one, ask) in enumerate(zip(*columns, strict=True)):
            if ids and (center, block, blocks) != last:
                compare(last)
            last = center, block, blocks
            ids.append(one)
            asks.append(ask)
            sets.append(lists[i].values.to_numpy().view(np.uint64))
        yield found()
    if ids:
        compare(last)
        yield found()


def near_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80, block: int = BLOCK
) -> DataFrame:
    """Adds ``n_ngrams`` and ``component_id`` to (id, text) rows; returns ``id_col`` and both.

    A text's set holds its distinct ``size``-word n-grams, A-Z lower-cased; a
    text of fewer words has one, of all its words.  Texts are linked if the
    n-grams in both are at least ``percent`` (50 to 100) of those in either;
    component_id is the smallest id reachable over links.  Null and empty texts
    have no n-grams and are linked with nothing.  Repeated rows stay; a null id
    gets a component but never names one.

    1. Equal sets are merged, and sets are left out of which too many n-grams
       occur in no other set: they can have no links.
    2. Two near sets share one of their rarest n-grams.  The set with that
       n-gram that has the fewest n-grams of its own is the center where both
       meet.  Copies of one text so meet once, however many n-grams they share.
    3. The sets that meet are held in a prefix tree, which is searched for near
       ones.  A center with many sets has several trees; only sets that are
       not connected to the center in their own tree are looked up in the others.
    """
    near = NearSizes(percent)
    row = row_key(F.col(id_col), F.col(text_col)).alias("row")
    keyed = docs.select(F.col(id_col).alias("id"), row, F.col(text_col).cast("binary").alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = NgramHasher(size)
        for batch in batches:
            sets = [hasher.of(x.as_py()) for x in batch.column("text")]
            n = np.array([len(x) for x in sets], np.int64)
            names = [int(np.bitwise_xor.reduce((x ^ x >> np.uint64(27)) * np.uint64(STEP))) ^ len(x) for x in sets]
            first = [x[: len(x) * (100 - percent) // 100 + len(x) // 10 + 1] for x in sets]
            ends = np.cumsum([0, *(len(x) for x in first)])
            values = pa.array(np.concatenate([np.empty(0, np.uint64), *first]).view(np.int64))
            columns = [
                batch.column("id"),
                batch.column("row"),
                pa.array(np.array(names, np.uint64).view(np.int64), mask=n == 0),
                pa.array(n),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "row", "set", "n_ngrams", "first"])

    schema = keyed.select("id", "row").schema.add("set", "long").add("n_ngrams", "long").add("first", ArrayType(LongType()))
    marked = materialize(keyed.mapInArrow(mark, schema))
    kinds = materialize(
        marked.where("n_ngrams > 0").groupBy("set", "n_ngrams").agg(F.min("id").alias("first_id"), F.min("row").alias("row"))
    )
    holders = marked.select("set", F.explode("first").alias("ngram")).groupBy("ngram")
    alone = holders.agg(F.min("set").alias("set"), F.max("set").alias("other")).where("set = other")
    alone = alone.groupBy("set").agg(F.count("*").cast("int").alias("alone"))
    open_ = kinds.join(alone, "set", "left").fillna(0, ["alone"]).where(near.listed - F.col("alone") >= near.needed)
    open_ = materialize(open_.select("row", "set", "n_ngrams", "alone"))

    def list_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = NgramHasher(size)
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                columns = [batch.column(c).slice(i, 1) for c in ("set", "n_ngrams", "alone")]
                columns.append(pa.array([hasher.of(text.as_py()).view(np.int64)], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names=["set", "n_ngrams", "alone", "ngrams"])

    texts = keyed.select("row", "text").join(bounded_broadcast(open_), "row").dropDuplicates(["row"])
    sets = materialize(texts.mapInArrow(list_ngrams, "set long, n_ngrams long, alone int, ngrams array<long>"))

    held = sets.select("set", "n_ngrams", "alone", F.explode("ngrams").alias("ngram"))
    centers = held.groupBy("ngram").agg(F.count("*").alias("holders"), F.min(F.struct("alone", "set")).alias("center"))
    centers = materialize(centers.where("holders > 1").select("ngram", "holders", F.col("center.set").alias("center")))
    rarest = F.sort_array(F.collect_list(F.struct("holders", "ngram", "center")))
    mine = held.join(bounded_broadcast(centers), "ngram").groupBy("set", "n_ngrams").agg(rarest.alias("shared"))
    # N-grams that no other set has are the rarest, and use up some of those to look at.
    wanted = near.lacking + 1 - (F.col("n_ngrams") - F.size("shared"))
    within = F.slice("shared", F.lit(1), F.greatest(wanted, F.lit(0)).cast("int"))
    pairs = mine.select("set", "n_ngrams", F.explode(F.array_distinct(F.transform(within, lambda x: x.center))).alias("center"))
    pairs = materialize(pairs.where("set != center"))

    trees = pairs.groupBy("center").agg((F.floor(F.sum("n_ngrams") / block) + 1).alias("blocks"))
    trees = materialize(trees)
    dealt = pairs.join(bounded_broadcast(trees), "center")
    dealt = dealt.select("center", F.pmod(F.xxhash64("set"), "blocks").alias("block"), "blocks", "set")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    with_center = dealt.union(trees.select("center", every, "blocks", F.col("center").alias("set")))

    def meet(members: DataFrame) -> DataFrame:
        rows = members.join(sets.select("set", "ngrams"), "set").repartition("center", "block")
        rows = rows.sortWithinPartitions("center", "block")
        return materialize(rows.mapInArrow(lambda batches: _meet(batches, percent), "center long, a long, b long"))

    links = meet(with_center.withColumn("asks", F.lit(True)))
    left_out = links.where("b is null").select("center", F.col("a").alias("set"))
    links = links.where("b is not null").select("a", "b")
    if not left_out.isEmpty():
        asking = left_out.join(dealt, ["center", "set"]).select("center", "set", "blocks", F.col("block").alias("own"), every)
        asking = asking.where("block != own").select("center", "block", "blocks", "set", F.lit(True).alias("asks"))
        asked = dealt.join(left_out.select("center").distinct(), "center", "left_semi").withColumn("asks", F.lit(False))
        links = links.union(meet(asking.union(asked)).where("b is not null").select("a", "b"))

    groups = components(links)
    rooted = kinds.join(groups, kinds.set == groups.node, "left")
    rooted = materialize(rooted.select("set", "first_id", F.coalesce("root", "set").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(rooted.join(named, "root").select("set", "component_id"))
    found = marked.select("id", "set", "n_ngrams").join(bounded_broadcast(named), "set", "left")
    component = F.when(F.col("n_ngrams") == 0, F.col("id")).otherwise(F.col("component_id"))
    return found.select(F.col("id").alias(id_col), "n_ngrams", component.alias("component_id"))
