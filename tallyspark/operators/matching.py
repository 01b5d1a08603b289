"""The best papers of many queries, scored as products of count matrices within each task.

A join with one row for every term that a query and a paper share grows with
queries times papers, and so does all that is sorted or summed after it.  Here a
task takes some papers at a time, multiplies their counts with those of all
queries and passes on only what can still be among a query's best.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Scores that are held at a time: queries times papers.
CELLS = 1 << 22
#: Paper terms that are gathered before they are scored, about.
ROWS = 1 << 18
#: Terms that would fill this share of all cells are multiplied as dense matrices.
DENSE = 1 / 200
DENSE_TERMS = 512
#: Scores are compared in steps of 1e-11; nearly equal ones are ranked by id.
STEPS = 1e11


@dataclass
class Queries:
    """Count vectors of queries: ``counts`` of ``terms`` in the queries at ``places``, in the order of terms."""

    ids: pa.Array
    norms: np.ndarray
    terms: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    size: int

    def take(self, places: np.ndarray) -> Queries:
        """Some of the queries, in the given order."""
        new = np.full(len(self.norms), -1)
        new[places] = np.arange(len(places))
        kept = new[self.places] >= 0
        return Queries(self.ids.take(pa.array(places)), self.norms[places], self.terms[kept], new[self.places[kept]], self.counts[kept], self.size)

    def scores(self, papers: np.ndarray, terms: np.ndarray, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Cosines of all queries (rows) with papers (columns), -1 where no term is shared.

        ``papers``, ``terms`` and ``counts`` have an entry for every term of a paper,
        ``norms`` the papers' squared lengths.
        """
        n = len(norms)
        dots = np.zeros((len(self.norms), n))
        uses = np.bincount(self.terms, minlength=self.size)
        often = np.bincount(terms, minlength=self.size) * uses > DENSE * dots.size
        frequent = np.flatnonzero(often)
        for start in range(0, len(frequent), DENSE_TERMS):
            part = frequent[start : start + DENSE_TERMS]
            column = np.full(self.size, -1)
            column[part] = np.arange(len(part))
            ours, theirs = column[self.terms], column[terms]
            left, right = np.zeros((len(dots), len(part))), np.zeros((len(part), n))
            left[self.places[ours >= 0], ours[ours >= 0]] = self.counts[ours >= 0]
            right[theirs[theirs >= 0], papers[theirs >= 0]] = counts[theirs >= 0]
            dots += left @ right
        # Every other term is met by each query that has it.
        begins = np.cumsum(uses) - uses
        rare = np.flatnonzero(~often[terms])
        total = int(uses[terms[rare]].sum())
        for part in np.array_split(rare, total // CELLS + 1):
            times = uses[terms[part]]
            entry = np.repeat(begins[terms[part]] - np.cumsum(times) + times, times) + np.arange(times.sum())
            cells = self.places[entry] * n + np.repeat(papers[part], times)
            products = self.counts[entry] * np.repeat(counts[part], times)
            dots += np.bincount(cells, products, dots.size).reshape(dots.shape)
        lengths = np.sqrt(np.multiply.outer(self.norms, norms))
        return np.divide(dots, lengths, out=np.full(dots.shape, -1.0), where=dots > 0)


def query_set(qvecs: DataFrame) -> tuple[Queries, DataFrame]:
    """The vectors ``query_id, counts, norm_sq`` as arrays, and their terms' numbers (``term, number``)."""
    table = qvecs.select("query_id", "norm_sq", "counts").toArrow().combine_chunks()
    ids, norms, vectors = (pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in table.columns)
    entries = vectors.flatten()
    coded = entries.field("term").dictionary_encode()
    terms = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.argsort(terms, kind="stable")
    places = pc.list_parent_indices(vectors).to_numpy(zero_copy_only=False)[order]
    counts = entries.field("tf").to_numpy(zero_copy_only=False)[order].astype(float)
    names = coded.dictionary.cast(pa.string())
    numbers = pa.table({"term": names, "number": pa.array(np.arange(len(names)), pa.int64())})
    norms = norms.to_numpy(zero_copy_only=False).astype(float)
    return Queries(ids, norms, terms[order], places, counts, len(names)), qvecs.sparkSession.createDataFrame(numbers, "term string, number long")


def _whole_papers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Successive rows with all terms of their papers, and where each paper begins."""
    held: list[pa.RecordBatch] = []
    rows = 0

    def joined() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        row = table.select(["_row"]).flatten()
        new = np.zeros(len(table), bool)
        new[:1] = True
        for c in row.columns:
            values = c.to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return table, np.flatnonzero(new)

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= ROWS:
            table, begins = joined()
            # The last paper may go on in the next batch.
            if begins[-1]:
                yield table.slice(0, begins[-1]), begins[:-1]
            held = table.slice(begins[-1]).to_batches()
            rows = 0
    if sum(b.num_rows for b in held):
        yield joined()


def by_id(papers: pa.Table) -> np.ndarray:
    """The order of papers with equal scores."""
    keys = papers.select(["id", "_row"]).flatten()
    return pc.sort_indices(keys, [(c, "ascending") for c in keys.column_names], null_placement="at_start").to_numpy()


def best_cells(scores: np.ndarray, most: int, reached: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Queries and papers of the ``most`` best scores of each query, and the best that it has reached so far.

    Of equal scores the first come first.  What is below ``most`` scores reached before is left out.
    """
    n = scores.shape[1]
    keys = np.rint(scores * STEPS).astype(np.int64) * n + np.arange(n)[::-1]
    cut = max(n - most, 0)
    top = np.partition(keys, cut, axis=1)[:, cut:]
    if reached is None:
        reached = np.full((len(scores), most), -1)
    reached = np.sort(np.concatenate([reached, np.maximum(top // n, -1)], axis=1), axis=1)[:, -most:]
    least = np.maximum(np.maximum(top.min(axis=1), reached[:, 0] * n), 0)
    return *np.nonzero(keys >= least[:, None]), reached


def best_papers(batches: Iterator[pa.RecordBatch], queries: Queries, most: int, groups: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """``query_id, *groups, _row, id, score``: what can be among the ``most`` best papers of each query (in each group).

    The batches hold ``_row, id, *groups, norm_sq, number, tf`` for every term, those of a paper one after another.
    """
    if not len(queries.norms):
        return
    reached: dict[tuple, np.ndarray] = {}
    step = max(CELLS // len(queries.norms), 1)
    for table, begins in _whole_papers(batches):
        for first in range(0, len(begins), step):
            starts = begins[first : first + step]
            end = begins[first + step] if first + step < len(begins) else len(table)
            rows, papers = table.slice(starts[0], end - starts[0]), table.take(pa.array(starts))
            order = by_id(papers)
            papers, place = papers.take(pa.array(order)), np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            place = np.repeat(place, np.diff(np.r_[starts, end]))
            terms, counts = rows["number"].to_numpy(), rows["tf"].to_numpy()
            scores = queries.scores(place, terms, counts, papers["norm_sq"].to_numpy().astype(float))
            members = defaultdict(list)
            for i, group in enumerate(zip(*(papers[c].to_pylist() for c in groups), strict=True) if groups else [()] * len(papers)):
                members[group].append(i)
            if (len(reached) + len(members)) * len(scores) * most > CELLS:
                # Only saves passing on papers that others have surpassed.
                reached.clear()
            for group, among in members.items():
                own = scores if len(members) == 1 else scores[:, among]
                query, paper, level = best_cells(own, most, reached.get(group))
                if len(level) * most * len(reached) <= CELLS:
                    reached[group] = level
                found = papers.select([*groups, "_row", "id"]).take(pa.array(np.asarray(among)[paper]))
                columns = [queries.ids.take(pa.array(query)), *found.combine_chunks().columns, pa.array(own[query, paper])]
                yield from pa.table(columns, names=["query_id", *groups, "_row", "id", "score"]).to_batches()
