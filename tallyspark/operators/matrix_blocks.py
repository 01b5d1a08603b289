"""Product of two large matrices as products of packed blocks.

Cells are packed where they lie: a row holds the cells that one task has for a
group of A's rows (or B's columns) and a bucket of the inner index.  Each packed
piece is sent to every output block that needs it, and the task of an output
block multiplies the pieces bucket by bucket and sums them.  So the operands
move once, and no partial sum moves at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells packed at once, and products made at once.
CHUNK = 1 << 20
#: A block is multiplied as a dense one if its terms are at least this share of all places.
DENSE = 0.02

PIECE = "pair string, left boolean, block long, bucket long, outer array<long>, inner array<long>, cells array<double>"
PRODUCT = "pair string, i long, j long, value double"


def _names(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end of the last one."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.r_[np.flatnonzero(new), len(new)]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    size = 0

    def packed() -> pa.RecordBatch:
        by = ["pair", "block", "bucket", "outer", "inner"]
        table = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in by])
        pair = table.column("pair").combine_chunks().dictionary_encode().indices.to_numpy()
        keys = [pair, *(table.column(c).to_numpy() for c in by[1:])]
        # A cell delivered many times is sent once.
        once = _runs(*keys)[:-1]
        table, keys = table.take(pa.array(once)), [k[once] for k in keys]
        starts = _runs(*keys[:3])
        columns = [table.column(c).take(pa.array(starts[:-1])).combine_chunks() for c in ("pair", "left", "block", "bucket")]
        offsets = pa.array(starts, pa.int32())
        columns += [pa.ListArray.from_arrays(offsets, table.column(c).combine_chunks()) for c in ("outer", "inner", "cell")]
        return pa.RecordBatch.from_arrays(columns, names=_names(PIECE))

    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= CHUNK:
            yield packed()
            held, size = [], 0
    if size:
        yield packed()


def dealt(column: str, groups: int) -> Column:
    """One of ``groups`` numbers for each value of a column."""
    return F.pmod(F.xxhash64(column), F.lit(groups)).cast("long")


def every(groups: int) -> Column:
    """One row for each of ``groups`` numbers."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))


class _Sums:
    """Sums per place of an output block, which is kept sparse."""

    def __init__(self):
        self.outer, self.inner, self.values, self.size, self.merged = [], [], [], 0, 0

    def add(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
        for held, new in zip((self.outer, self.inner, self.values), (rows, columns, values), strict=True):
            held.append(new)
        self.size += len(rows)
        if self.size > 2 * self.merged + CHUNK:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, columns, values = (np.concatenate([*x, x[0][:0]]) for x in (self.outer, self.inner, self.values))
        order = np.lexsort((columns, rows))
        rows, columns, values = rows[order], columns[order], values[order]
        starts = _runs(rows, columns)[:-1]
        sums = np.add.reduceat(values, starts)
        self.outer, self.inner, self.values = [rows[starts]], [columns[starts]], [sums]
        self.size = self.merged = len(starts)
        return self.outer[0], self.inner[0], self.values[0]


def _once(pieces: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells (inner, outer, value) by inner index; those delivered twice count once."""
    outer, inner, value = (np.concatenate([p[i] for p in pieces]) for i in range(3))
    order = np.lexsort((outer, inner))
    first = order[_runs(inner[order], outer[order])[:-1]]
    return inner[first], outer[first], value[first]


def add_product(sums: _Sums, left: list, right: list) -> None:
    """Adds the product of two blocks; only places with a term are touched."""
    k, i, a = _once(left)
    m, j, b = _once(right)
    first, last = np.searchsorted(m, k, "left"), np.searchsorted(m, k, "right")
    terms = last - first
    if not terms.any():
        return
    rows, row = np.unique(i, return_inverse=True)
    columns, column = np.unique(j, return_inverse=True)
    inner, at = np.unique(k, return_inverse=True)
    places = len(rows) * len(columns) * len(inner)
    if terms.sum() >= DENSE * places and max(len(rows), len(columns)) * len(inner) <= 4 * CHUNK \
            and len(rows) * len(columns) <= 4 * CHUNK and np.isfinite(a).all() and np.isfinite(b).all():
        both = np.isin(m, inner)
        to = np.searchsorted(inner, m[both])
        x, y = np.zeros((2, len(rows), len(inner))), np.zeros((2, len(inner), len(columns)))
        x[0, row, at], x[1, row, at] = a, 1
        y[0, to, column[both]], y[1, to, column[both]] = b[both], 1
        p, q = np.nonzero(x[1] @ y[1])
        sums.add(rows[p], columns[q], (x[0] @ y[0])[p, q])
        return
    # Cells are taken in turns of about CHUNK terms; one cell has at most as many as B has columns here.
    turns = np.searchsorted(np.cumsum(terms), np.arange(0, terms.sum(), CHUNK), "right")
    for start, stop in zip(turns, [*turns[1:], len(k)], strict=True):
        n = terms[start:stop]
        other = np.repeat(first[start:stop] - np.cumsum(n) + n, n) + np.arange(n.sum())
        sums.add(np.repeat(i[start:stop], n), j[other], np.repeat(a[start:stop], n) * b[other])


def _multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Output blocks from pieces sorted by output block, then bucket."""
    sums, block, bucket = _Sums(), None, None
    sides: dict[bool, list] = {True: [], False: []}

    def close_bucket() -> None:
        if sides[True] and sides[False]:
            add_product(sums, sides[True], sides[False])
        sides[True], sides[False] = [], []

    def output() -> Iterator[pa.RecordBatch]:
        close_bucket()
        if sums.size:
            i, j, value = sums.merge()
            for at in range(0, len(i), CHUNK):
                part = [pa.array(x[at : at + CHUNK]) for x in (i, j, value)]
                pair = pa.array([block[0]], pa.string()).take(pa.array(np.zeros(len(part[0]), np.int64)))
                yield pa.RecordBatch.from_arrays([pair, *part], names=_names(PRODUCT))

    for batch in batches:
        keys = [batch.column(c).to_pylist() for c in ("pair", "rows", "columns", "bucket", "left")]
        lists = [batch.column(c) for c in ("outer", "inner", "cells")]
        for at, (pair, rows, columns, now, left) in enumerate(zip(*keys, strict=True)):
            if (pair, rows, columns) != block:
                if block is not None:
                    yield from output()
                sums, block, bucket = _Sums(), (pair, rows, columns), now
            elif now != bucket:
                close_bucket()
                bucket = now
            sides[left].append(tuple(x[at].values.to_numpy() for x in lists))
    if block is not None:
        yield from output()


def multiply_blocks(a: DataFrame, b: DataFrame, row_blocks: int, column_blocks: int, buckets: int) -> DataFrame:
    """``pair, i, j, value`` of A · B per pair, where both are ``pair, i, j, value`` cells.

    A's rows are dealt to ``row_blocks`` groups and B's columns to
    ``column_blocks``; the inner index is dealt to ``buckets``, two blocks of
    which are in memory at a time.  Repeated cells count once.
    """

    def pieces(df: DataFrame, outer: str, inner: str, left: bool, blocks: int) -> DataFrame:
        cells = df.select(
            "pair", F.lit(left).alias("left"), dealt(outer, blocks).alias("block"), dealt(inner, buckets).alias("bucket"),
            F.col(outer).alias("outer"), F.col(inner).alias("inner"), F.col("value").alias("cell"),
        )
        return cells.mapInArrow(_pack, PIECE)

    left = pieces(a, "i", "j", True, row_blocks).select("*", F.col("block").alias("rows"), every(column_blocks).alias("columns"))
    right = pieces(b, "j", "i", False, column_blocks).select("*", every(row_blocks).alias("rows"), F.col("block").alias("columns"))
    both = left.unionByName(right).drop("block").repartition("pair", "rows", "columns")
    return both.sortWithinPartitions("pair", "rows", "columns", "bucket").mapInArrow(_multiply, PRODUCT)
