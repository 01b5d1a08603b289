"""Near-duplicate documents by the bit distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.graph import components
from tallyspark.session import materialize

SEED = 42
CHUNK = 1 << 16


def fingerprint_of(data: bytes | None, shingle: int) -> int:
    """The 64-bit fingerprint of one text, as a signed number; zero if it has no word."""
    words = (data or b"").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    text, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    spans = zip(starts, (ends[shingle - 1 :] - 1).tolist(), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(text[s:e], SEED) for s, e in spans), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column over its ``shingle``-word shingles, repeats included.

    Words are runs of non-white-space with A-Z lower-cased.  A bit is set if it
    is set in over half of the shingles' XXH64 hashes.
    """

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([fingerprint_of(x, shingle) for x in part], dtype="int64")

    return of(text.cast("binary"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Adds ``fingerprint`` (long) and ``component_id`` to (id, text) rows; returns ``id_col`` and both.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; component_id is the smallest id reachable over links.  Null and
    empty texts have fingerprint zero and are linked like others.  Repeated
    rows stay; a null id gets a component but never names one.

    Equal fingerprints are merged first, so copies cost one comparison.
    """
    marked = materialize(docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle).alias("fingerprint")))
    distinct = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    groups = components(near_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = materialize(rooted)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def near_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_distance`` bits.

    The 64 bits are cut into so few segments that two near fingerprints agree
    in one of them but for at most one bit.  Each fingerprint is indexed under
    every segment as it is, and under the segment with one of its set bits
    deleted: a pair that differs in one bit meets where that bit is deleted.
    Fingerprints under one key are then compared in full.  Not every pair is
    returned, but enough to connect the same groups.
    """
    cuts = np.linspace(0, 64, max_distance // 2 + 2).astype(int).tolist()

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for part, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
                segment = prints >> np.uint64(low) & np.uint64((1 << high - low) - 1)
                for bit in range(-1, high - low):
                    has = slice(None) if bit < 0 else (segment >> np.uint64(bit) & np.uint64(1)).astype(bool)
                    value = segment[has] & ~np.uint64(0 if bit < 0 else 1 << bit)
                    columns = [
                        np.full(len(value), part, np.int8),
                        value.view(np.int64),
                        np.full(len(value), bit >= 0),
                        prints[has].view(np.int64),
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "value", "cut", "fp"])

    keyed = fingerprints.mapInArrow(variants, "part byte, value long, cut boolean, fp long")
    together = keyed.repartition("part", "value").sortWithinPartitions("part", "value", "cut", "fp")
    return together.mapInArrow(lambda batches: _linked(batches, max_distance), "a long, b long")


def _linked(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with one key; a run may go on in the next batch."""
    rest = None
    for batch in batches:
        part, value, cut, fp = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        rows = np.empty(len(fp), "i1,i8,?,u8")
        rows.dtype.names = "part", "value", "cut", "fp"
        rows["part"], rows["value"], rows["cut"], rows["fp"] = part, value, cut, fp.view(np.uint64)
        rows = rows if rest is None else np.concatenate([rest, rows])
        if not len(rows):
            continue
        last = np.flatnonzero((rows["part"] != rows["part"][-1]) | (rows["value"] != rows["value"][-1]))
        end = last[-1] + 1 if len(last) else 0
        rest = rows[end:]
        yield _links_of(rows[:end], most)
    if rest is not None:
        yield _links_of(rest, most)


def _links_of(rows: np.ndarray, most: int) -> pa.RecordBatch:
    found = [np.empty((0, 2), np.uint64)]
    if len(rows):
        starts = np.flatnonzero(np.r_[True, (np.diff(rows["part"]) != 0) | (np.diff(rows["value"]) != 0)])
        sizes = np.diff(np.r_[starts, len(rows)])
        worth = (sizes > 1) & ~rows["cut"][starts]
        for start, size in zip(starts[worth].tolist(), sizes[worth].tolist(), strict=True):
            run = rows[start : start + size]
            found.append(_connect(run["fp"], int((~run["cut"]).sum()), most))
    pairs = np.concatenate(found).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _connect(prints: np.ndarray, whole: int, most: int) -> np.ndarray:
    """Links from the first ``whole`` fingerprints to all of ``prints``, without those that connect nothing new.

    Groups grow from one fingerprint: what it reaches is taken out of the rows
    still open, so a dense group costs little more than its size.  The others
    can be reached once by every group, as they may tie two groups together.
    """
    links, open_ = [], np.ones(len(prints), bool)
    for start in range(whole):
        if not open_[start]:
            continue
        open_[start], open_[whole:] = False, True
        queue = [start]
        while queue:
            at = queue.pop()
            left = np.flatnonzero(open_)
            near = left[np.bitwise_count(prints[left] ^ prints[at]) <= most]
            if len(near):
                links.append(np.column_stack([np.full(len(near), prints[at]), prints[near]]))
                open_[near] = False
                queue += near[near < whole].tolist()
    return np.concatenate(links) if links else np.empty((0, 2), np.uint64)
