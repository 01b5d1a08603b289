"""Long passages that occur more than once, within or across documents, found by suffix arrays over sampled places."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tallyspark.llm.words import row_key
from tallyspark.operators.joins import bounded_broadcast
from tallyspark.session import materialize

#: Bytes of the string that marks a sampled place.
MARK = 32
#: Bytes of text hashed at once; longer texts are cut into overlapping blocks.
BLOCK = 1 << 21
#: Bytes of passages in one suffix array, about; with under 2 million, rank pairs and places fit into 64 bits.
CHUNK = 3 << 19

MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``MARK`` bytes and of the ``least`` bytes from each place on (wrong near the end)."""
    level, size, taken = data.astype(np.uint64) * MIX + np.uint64(1), 1, 0
    whole = np.zeros(len(data), np.uint64)
    while True:
        if size == MARK:
            marks = level ^ level >> np.uint64(31)
        if least & size:
            whole = whole * MIX + np.roll(level, -taken)
            taken += size
        if 2 * size > least:
            return marks * MIX, whole
        level = (level ^ level >> np.uint64(29)) * (MIX + np.uint64(2 * size)) + np.roll(level, -size)
        size *= 2


def _window_owners(marks: np.ndarray, width: int) -> np.ndarray:
    """For each place, which of the ``width`` places from it on has the smallest mark."""
    best = marks & ~np.uint64(0xFFFFFFFF) | np.arange(len(marks), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        best = np.minimum(best, np.roll(best, -size))
        size *= 2
    best = np.minimum(best, np.roll(best, size - width))
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def sample_places(docs: DataFrame, least: int) -> DataFrame:
    """Groups of successive passages of ``least`` bytes that share a mark: ``row, mark, content, first, last``.

    The mark of a passage is the 32-byte string in it with the smallest hash,
    so equal passages have equal marks.  ``first`` and ``last`` are where the
    group's first and last passages start; ``content`` hashes all of its bytes.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, size = [], 0
            for i, text in enumerate(batch.column("text")):
                text = text.as_py()
                for at in range(0, max(len(text) - least + 1, 0), BLOCK):
                    part.append((i, at, text[at : at + BLOCK + least - 1]))
                    size += len(part[-1][2])
                    if size > BLOCK:
                        yield places(batch, part)
                        part, size = [], 0
            if part:
                yield places(batch, part)

    def places(batch: pa.RecordBatch, part: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(x[2] for x in part), np.uint8)
        sizes = np.array([len(x[2]) for x in part])
        begins = np.cumsum(sizes) - sizes
        marks, whole = _hashes(data, least)
        owners = _window_owners(marks, least - MARK + 1)
        inside = np.arange(len(data)) - np.repeat(begins, sizes) <= np.repeat(sizes - least, sizes)
        starts = np.flatnonzero(inside)
        new = np.flatnonzero(np.diff(owners[starts], prepend=-1))
        first, last = starts[new], starts[np.r_[new[1:], len(starts)] - 1]
        owner = owners[first]
        content = (whole[first] * MIX + whole[last]) * MIX + (first - owner).astype(np.uint64) * MIX + (last - first).astype(np.uint64)
        block = np.searchsorted(begins, first, side="right") - 1
        text, offset = np.array([x[0] for x in part])[block], np.array([x[1] for x in part])[block] - begins[block]
        columns = [marks[owner].view(np.int64), content.view(np.int64), first + offset, last + offset]
        rows = batch.column("row").take(pa.array(text))
        return pa.RecordBatch.from_arrays([rows, *map(pa.array, columns)], names=["row", "mark", "content", "first", "last"])

    schema = docs.select("row").schema.add("mark", "long").add("content", "long").add("first", "long").add("last", "long")
    return docs.mapInArrow(sample, schema)


def _pair_ranks(ranks: np.ndarray, size: int) -> np.ndarray:
    """Ranks of strings of twice ``size``, from those of their halves.

    Rank pairs are sorted together with their places where 64 bits hold all
    three, which is much faster than sorting places by rank.
    """
    bits = np.uint64(len(ranks).bit_length())
    high, low = ranks.astype(np.uint64), np.zeros(len(ranks), np.uint64)
    low[:-size] = high[size:]
    if 3 * int(bits) > 64:
        return np.unique(high << np.uint64(32) | low, return_inverse=True)[1].astype(np.uint32)
    pairs = np.sort((high << bits | low) << bits | np.arange(len(ranks), dtype=np.uint64))
    found = np.empty(len(ranks), np.uint32)
    new = np.diff(pairs >> bits, prepend=pairs[:1] >> bits) != 0
    found[(pairs & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = np.cumsum(new)
    return found


def suffix_array(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, reach: int = 512
) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that begin at ``starts`` in order, and what each shares with the one before it.

    Suffix i ends at ``stops[i]``.  Ranks of single bytes are doubled up to
    strings of ``reach``, a power of two; common prefixes, of less than twice
    that, are added up from equal ranks.
    """
    padded = np.r_[data, np.zeros(2 * reach, np.uint8)].astype(np.uint64)
    first = np.zeros(len(data) + 2 * reach - 8, np.uint64)
    for i in range(8):
        first |= padded[i : i + len(first)] << np.uint64(56 - 8 * i)
    ranks, size = [(first >> np.uint64(56)).astype(np.uint32)], 1
    while size < reach:
        ranks.append(_pair_ranks(ranks[-1], size))
        size *= 2
    ranks = ranks[3:]
    order = np.argsort(ranks[-1][starts], kind="stable")
    a, b = starts[order[:-1]], starts[order[1:]]
    shared = np.zeros(len(a), np.int64)
    for rank in reversed(ranks):
        shared += np.where(rank[a + shared] == rank[b + shared], size, 0)
        size //= 2
    other = first[a + shared] ^ first[b + shared]
    shared += sum((other < np.uint64(1 << 8 * i)).astype(np.int64) for i in range(1, 8))
    room = (stops - starts)[order]
    return order, np.r_[0, np.minimum(shared, np.minimum(room[:-1], room[1:]))]


def maximal_repeats(before: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Groups of sorted suffixes that share at least ``least`` bytes and cannot all be extended to the left.

    Yields (length, first, last) with all occurrences of each repeat, by a scan
    over common prefixes that keeps the open intervals on a stack.  ``before``
    holds what precedes each suffix.
    """
    changes = np.cumsum(np.diff(before, prepend=before[:1]) != 0)
    stack: list[tuple[int, int]] = []
    wanted = np.flatnonzero(np.r_[shared >= least, False] | np.r_[False, shared >= least])
    for i in wanted.tolist():
        length = int(shared[i]) if i < len(shared) and shared[i] >= least else 0
        start = i - 1
        while stack and stack[-1][0] > length:
            depth, start = stack.pop()
            if changes[i - 1] != changes[start]:
                yield depth, start, i - 1
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, start))


def repeats_in(
    pieces: list[bytes], owned: np.ndarray, least: int
) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Repeats among pieces, each of which counts from its first ``owned`` places.

    Returns (piece, place, length) of every repeat, and (piece, place, hash)
    of each different string of ``least`` bytes.
    """
    data = np.frombuffer(b"".join(x + b"\xff" for x in pieces), np.uint8)
    sizes = np.array([len(x) + 1 for x in pieces])
    begins = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(pieces)), owned)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(owned) - owned, owned)
    starts = begins[piece] + place
    # Whole pieces are ordered: among suffixes that only begin alike, the longest matches need not be neighbours.
    reach = 1 << int(sizes.max(initial=512) - 1).bit_length()
    order, shared = suffix_array(data, starts, (begins + sizes - 1)[piece], reach)
    # What stands before a piece is not known, so it counts as different each time.
    before = np.where(place > 0, data[starts - 1].astype(np.int64), -1 - piece)[order]
    longest = np.zeros(len(order), np.int64)
    for length, first, last in maximal_repeats(before, shared, least):
        np.maximum(longest[first : last + 1], length, out=longest[first : last + 1])
    found, kinds = order[longest > 0], order[shared < least]
    hashes = _hashes(data, least)[1][starts[kinds]].view(np.int64)
    return (piece[found], place[found], longest[longest > 0]), (piece[kinds], place[kinds], hashes)


def runs(piece: np.ndarray, place: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches (piece, start, stop) that overlapping repeats cover together."""
    start = piece << 32 | place
    order = np.argsort(start)
    start, reached = start[order], np.maximum.accumulate((start + length)[order])
    new = np.flatnonzero(np.r_[True, start[1:] > reached[:-1]][: len(start)])
    stop = reached[np.r_[new[1:], len(start)] - 1] if len(start) else start
    return start[new] >> 32, start[new] & 0xFFFFFFFF, stop & 0xFFFFFFFF


def _compare(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Repeats among pieces sorted by ``mark, slot``; different strings too, where a mark has several slots."""
    held: list[pa.RecordBatch] = []
    size, last = 0, None

    def compared() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        first, owned, slots, mark = (table.column(c).to_numpy() for c in ("first", "owned", "slots", "mark"))
        found, kinds = repeats_in(table.column("piece").to_pylist(), owned, least)
        covered, start, stop = runs(*found)
        # Different strings at successive places of a piece are one row.
        split = np.flatnonzero(slots[kinds[0]] > 1)
        split = split[np.lexsort((kinds[1][split], kinds[0][split]))]
        in_piece, place, hashes = (x[split] for x in kinds)
        new = np.flatnonzero(np.r_[True, (np.diff(in_piece) != 0) | (np.diff(place) != 1)][: len(split)])
        piece = np.r_[covered, in_piece[new]]
        offsets = np.r_[np.zeros(len(covered), np.int64), new, len(split)]
        strings = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes))
        start, stop = np.r_[start, place[new]], np.r_[stop, place[new]]
        rows = table.column("row").combine_chunks().take(pa.array(piece))
        columns = [rows, *map(pa.array, (first[piece] + start, first[piece] + stop, mark[piece])), strings]
        return pa.RecordBatch.from_arrays(columns, names=["row", "start", "stop", "mark", "strings"])

    for batch in batches:
        begin = 0
        groups = zip(batch.column("mark").to_pylist(), batch.column("slot").to_pylist(), strict=True)
        lengths = pa.compute.binary_length(batch.column("piece")).to_pylist()
        for i, (group, length) in enumerate(zip(groups, lengths, strict=True)):
            if group != last and size >= CHUNK:
                held.append(batch.slice(begin, i - begin))
                yield compared()
                held.clear()
                size, begin = 0, i
            size += length
            last = group
        held.append(batch.slice(begin))
    if size:
        yield compared()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 400) -> DataFrame:
    """Removes from ``text_col`` every byte in a string of ``least`` (32 or more) bytes that also starts anywhere else.

    Adds ``repeats``: the text's bytes, how many were removed and in how many
    runs, and what is left (bytes, as a cut can split a character).  Texts are
    judged as given, not by what is left of others; matches do not cross texts.
    Null and empty texts have no bytes.  Repeated rows are repeats of each
    other.  ``text_col`` goes; other columns and all rows stay.

    Equal passages share a mark, so only passages with one mark are compared.
    Groups of them with equal contents are repeats at once, and one of each goes
    on.  What the others share is read from suffix arrays over their texts.  A
    mark with more text than one array should hold is dealt to several, whose
    different strings are then matched by hash: no group of copies is ever
    gathered in one task.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    keyed = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("row"), text)
    places = materialize(sample_places(keyed, least))
    one = F.min(F.struct("row", "first", "last")).alias("one")
    contents = materialize(places.groupBy("mark", "content").agg(F.count("*").alias("n"), one))
    copied = places.join(contents.where("n > 1").select("mark", "content"), ["mark", "content"])
    copied = copied.select("row", F.col("first").alias("start"), (F.col("last") + least).alias("stop"))

    slots = F.ceil(F.count("*") * 2 * least / CHUNK).alias("slots")
    several = contents.groupBy("mark").agg(F.count("*").alias("kinds"), slots).where("kinds > 1")
    open_ = contents.join(several, "mark").select("mark", "slots", "one.*").groupBy("row")
    open_ = materialize(open_.agg(F.collect_list(F.struct("mark", "slots", "first", "last")).alias("places")))
    at = F.col("at")
    pieces = (
        keyed.join(bounded_broadcast(open_), "row")
        .select("row", "text", F.explode_outer("places").alias("at"))
        .select(
            "row", at.mark.alias("mark"), at.slots.alias("slots"), at.first.alias("first"),
            (at.last - at.first + 1).alias("owned"),
            F.pmod(F.xxhash64("row", at.first), at.slots).alias("slot"),
            F.substring("text", at.first.cast("int") + 1, (at.last - at.first + least).cast("int")).alias("piece"),
        )
        .repartition("mark", "slot")
        .sortWithinPartitions("mark", "slot")
    )
    schema = keyed.select("row").schema
    for name in ("start", "stop", "mark"):
        schema = schema.add(name, "long")
    schema = schema.add("strings", ArrayType(LongType()))
    shared = materialize(pieces.mapInArrow(lambda batches: _compare(batches, least), schema))
    # A mark with many strings has them in a few tasks: they are dealt evenly before they become rows.
    strings = shared.where(F.size("strings") > 0).repartition("row", "start")
    strings = strings.select("row", "mark", "start", F.posexplode_outer("strings").alias("at", "string"))
    twice = strings.groupBy("mark", "string").agg(F.count("*").alias("n")).where("n > 1")
    start = F.col("start") + F.col("at")
    matched = strings.join(twice, ["mark", "string"]).select("row", start.alias("start"), (start + least).alias("stop"))
    spans = (
        copied.union(shared.where(F.size("strings") == 0).select("row", "start", "stop"))
        .union(matched)
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    )

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, begins, ends in zip(texts, starts, stops, strict=True):
            kept, done, runs = [], 0, 0
            for begin, end in zip(begins, ends, strict=True) if begins is not None else ():
                if begin > done or not runs:
                    kept.append(text[done:begin])
                    runs += 1
                done = max(done, end)
            left = b"".join([*kept, text[done:]])
            rows.append((len(text), len(text) - len(left), runs, left))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    others = F.struct(*(c for c in docs.columns if c not in (text_col, "repeats"))).alias("_row")
    result = docs.select(others, row_key(F.col(id_col), F.col(text_col)).alias("row"), text)
    result = result.join(bounded_broadcast(materialize(spans)), "row", "left")
    return result.select("_row.*", cut("text", "spans.start", "spans.stop").alias("repeats"))
