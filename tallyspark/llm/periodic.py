"""Stretches of text that repeat themselves back to back, found as maximal pairs of a suffix array over words."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)


class Places:
    """Places in a text, all in order and in one list for each word that stands before them."""

    def __init__(self, place: int, left: int):
        self.all, self.by_left = [place], {left: [place]}

    def take(self, other: Places) -> None:
        for place in other.all:
            insort(self.all, place)
        for left, places in other.by_left.items():
            mine = self.by_left.setdefault(left, [])
            for place in places:
                insort(mine, place)

    def near(self, place: int, left: int, reach: int) -> Iterator[int]:
        """Places within ``reach`` of ``place`` that another word than ``left`` stands before."""
        at = bisect_left(self.all, place - reach)
        if at < len(self.all) and self.all[at] <= place + reach:
            for word, places in self.by_left.items():
                if word != left:
                    yield from places[bisect_left(places, place - reach) : bisect_right(places, place + reach)]


def sorted_suffixes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of the suffixes there, and how many words each shares with the next one.

    Ranks of single words are doubled to ranks of longer and longer strings
    until no two are equal; common prefixes are added up from equal ranks.
    """
    ranks, size = [np.r_[np.unique(words, return_inverse=True)[1] + 1, 0]], 1
    while size < len(words) and len(np.unique(ranks[-1][starts])) < len(starts):
        after = np.zeros_like(ranks[-1])
        after[:-size] = ranks[-1][size:]
        ranks.append(np.unique(ranks[-1] * (len(words) + 2) + after, return_inverse=True)[1])
        size *= 2
    order = starts[np.argsort(ranks[-1][starts], kind="stable")]
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), np.int64)
    for rank in reversed(ranks):
        shared += np.where(rank[a + shared] == rank[b + shared], size, 0)
        size //= 2
    return order, np.r_[shared, 0]


def maximal_pairs(words: np.ndarray, starts: np.ndarray, least: int, times: int) -> Iterator[tuple[int, int, int]]:
    """Pairs of equal strings that differ in the word before and the word after them: (start, distance, length).

    Only strings of at least ``least`` words, and ``times`` their distance, are
    given.  Common prefixes are scanned bottom-up: each open interval holds its
    places by the word before them, and the smaller of two joined intervals
    looks its places up in the larger one.
    """
    order, shared = sorted_suffixes(words, starts)
    open_: list[tuple[int, Places]] = []
    for place, ahead in zip(order.tolist(), shared.tolist(), strict=True):
        node = Places(place, int(words[place - 1]) if place else -1)
        while open_ and open_[-1][0] >= ahead:
            length, held = open_.pop()
            few, many = sorted((node, held), key=lambda x: len(x.all))
            for left, places in few.by_left.items():
                for one in places:
                    for other in many.near(one, left, length // times):
                        yield min(one, other), abs(one - other), length
            many.take(few)
            node = many
            if length == ahead:
                break
        if ahead >= least:
            open_.append((ahead, node))


def runs_of(words: list[bytes], least: int, times: int) -> list[tuple[int, int, int]]:
    """Every run (start, length, period) of the words, by start, then period."""
    # In a run of period q, the words from its start and those from q on agree for this long at least.
    seed = min(max(least - q, (times - 1) * q, 1) for q in range(1, least + 1))
    if len(words) < max(least, seed + 1):
        return []
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    seeds = ids[: len(ids) - seed + 1].copy()
    for i in range(1, seed):
        seeds = (seeds ^ seeds >> np.uint64(32)) * MIX + ids[i : len(ids) - seed + 1 + i]
    order = np.argsort(seeds, kind="stable")
    same = seeds[order[1:]] == seeds[order[:-1]]
    if not same.any():
        return []
    starts = np.sort(order[np.r_[same, False] | np.r_[False, same]])
    number: dict[bytes, int] = {}
    exact = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    periods: dict[tuple[int, int], int] = {}
    for start, distance, length in maximal_pairs(exact, starts, seed, times - 1):
        if length + distance >= least:
            # Multiples of the period give the same stretch.
            stretch = start, length + distance
            periods[stretch] = min(distance, periods.get(stretch, distance))
    return sorted(((start, length, q) for (start, length), q in periods.items()), key=lambda x: (x[0], x[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, with one period left of each run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(w for w, keep in zip(words, kept.tolist(), strict=True) if keep) if runs else b" ".join(words)


def find_runs(docs: DataFrame, text_col: str = "text", least: int = 6, times: int = 4) -> DataFrame:
    """Adds ``periodic``: the runs in ``text_col`` and the text with one period left of each.

    A run is a stretch of words with a smallest period, at least ``least``
    words and ``times`` periods long, that no neighbouring word extends.
    ``periodic.runs`` lists (start, length, period) in words from 0, by start,
    then period; ``periodic.collapsed`` joins the words left by one space.
    Words are parted by ASCII white space.  Null and empty texts have no words
    and no runs.  All rows and other columns stay, but for a ``periodic``
    column, which is replaced.

    Each text is searched by itself in the task that reads it.  ``least`` and
    ``times`` must be 2 or more.
    """

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed binary")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            rows = []
            for text in part:
                words = (text or b"").split()
                runs = runs_of(words, least, times)
                rows.append((*([run[i] for run in runs] for i in range(3)), collapsed(words, runs)))
            yield pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    found = docs.withColumn("periodic", search(F.col(text_col).cast("binary")))
    runs = F.arrays_zip("periodic.start", "periodic.length", "periodic.period")
    return found.withColumn(
        "periodic", F.struct(runs.alias("runs"), F.col("periodic.collapsed").cast("string").alias("collapsed"))
    )


def strongest(runs: Column) -> Column:
    """The run with the most repetitions, the first of equals; null if there is none."""
    return F.aggregate(
        runs, F.get(runs, 0), lambda best, x: F.when(x.length * best.period > best.length * x.period, x).otherwise(best)
    )
