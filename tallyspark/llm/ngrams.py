"""Byte n-grams of texts: counting them with Spark and finding them in sorted arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 22
EDGE = 0xFF

#: An odd number near 2^64 divided by the golden ratio; multiplying by it spreads keys over hash slots.
MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in lists of about 4 MB, so that arrays over them stay small."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size > SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


def gram_type(order: int) -> type:
    """The number type that holds n-grams of this many bytes."""
    return np.uint32 if order <= 4 else np.uint64


def grams_of(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of each text, and the place where each text's n-grams start.

    An n-gram is a number of ``order`` bytes, the last one lowest.  0xFF, which
    UTF-8 never uses, stands before each text and once after it, so a text of
    n bytes has n + 1 n-grams.  ``order`` is at most 7.
    """
    edge = bytes([EDGE]) * (order - 1)
    data = np.frombuffer(b"".join(x for text in texts for x in (edge, text, b"\xff")), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    number = gram_type(order)
    grams = np.zeros(len(data) - order + 1, number)
    for i in range(order):
        grams |= data[i : i + len(grams)].astype(number) << number(8 * (order - 1 - i))
    starts = np.cumsum(sizes) - sizes
    inside = np.ones(len(grams), bool)
    later = starts[1:] + (order - 1) * np.arange(len(starts) - 1)
    for i in range(order - 1):
        inside[later + i] = False
    return grams[inside], starts


def partial_counts(docs: DataFrame, text: Column, group: Column, order: int) -> DataFrame:
    """Counts of byte n-grams per group and slice of text: ``(group, gram, n)``, still to be summed.

    Null texts count as empty.  What is to be shuffled for the sums grows with
    the distinct n-grams of a task, not with its text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0).dictionary_encode()
            codes = groups.indices.to_numpy(zero_copy_only=False)
            for code, name in enumerate(groups.dictionary.to_pylist()):
                texts = (batch.column(1)[i].as_py() for i in np.flatnonzero(codes == code))
                for part in slices(texts):
                    found, n = np.unique(grams_of(part, order)[0], return_counts=True)
                    columns = [pa.repeat(name, len(found)), pa.array(found.astype(np.int64)), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, names=["group", "gram", "n"])

    texts = docs.select(
        F.coalesce(group.cast("string"), F.lit("")).alias("group"),
        F.coalesce(text, F.lit("")).cast("binary").alias("text"),
    )
    return texts.mapInArrow(count, "group string, gram long, n long")


def count_grams(docs: DataFrame, text: Column, group: Column, order: int) -> DataFrame:
    """Counts of all byte n-grams per group: ``(group, gram, n)``; null texts count as empty."""
    return partial_counts(docs, text, group, order).groupBy("group", "gram").agg(F.sum("n").alias("n"))


def least_frequent(counts: DataFrame, column: str, most: int) -> int:
    """The lowest power of two that at most ``most`` rows of a table of counts reach."""
    left = counts.agg(*(F.count_if(F.col(column) >= 1 << i) for i in range(63))).first()
    return next((1 << i for i, rows in enumerate(left) if rows <= most), 1 << 62)


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of a table of counts ``n`` from some power of two on: the lowest that leaves at most ``most`` rows."""
    return counts.where(F.col("n") >= least_frequent(counts, "n", most))


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in the sorted ``keys``, and which of them do."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def finder(keys: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """``find`` in these sorted 64-bit keys, several times as fast for long arrays.

    Most keys have a slot of their own in a table of hashes, which tells where
    they stand; only what is not found there is searched for.
    """
    bits = len(keys).bit_length() + 1

    def slot(numbers: np.ndarray) -> np.ndarray:
        return numbers.view(np.uint64) * MIX >> np.uint64(64 - bits)

    slots = np.zeros(1 << bits, np.int32)
    slots[slot(keys)] = np.arange(len(keys))

    def found(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(keys):
            return find(keys, wanted)
        at = slots[slot(wanted)]
        known = keys[at] == wanted
        left = np.flatnonzero(~known)
        at[left], known[left] = find(keys, wanted[left])
        return at, known

    return found
