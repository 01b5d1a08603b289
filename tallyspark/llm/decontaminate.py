"""Passages of benchmark items in training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import row_key, words
from tallyspark.operators.joins import bounded_broadcast
from tallyspark.session import materialize


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Every run of ``window`` words of each item as ``(item, passage)``; a shorter item is one run."""
    size = F.least(F.lit(window), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return (
        items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words"))
        .where(F.size("words") > 0)
        .select("item", F.explode(F.transform(starts, lambda at: F.slice("words", at, size))).alias("passage"))
        .distinct()
    )


def rarest_words(passages: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """Each passage with the word of it that is rarest in ``docs``, and that word's place in it.

    Passages with a word that no document has are left out: they occur nowhere.
    """
    placed = passages.select("passage", F.posexplode("passage").alias("place", "word"))
    vocabulary = materialize(placed.select("word").distinct())
    seen = docs.select(F.explode_outer(words(F.col(text_col))).alias("word"))
    counts = seen.join(bounded_broadcast(vocabulary), "word").groupBy("word").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("first")
    return placed.join(counts, "word", "left").groupBy("passage").agg(first).where(
        "first.n > 0"
    ).select("passage", "first.word", "first.place")


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    least_percent: int = 5,
) -> DataFrame:
    """Adds a struct ``benchmark``: words, words hit, the items found, and whether the document is contaminated.

    A document word is hit if it lies in an occurrence of ``window`` successive
    words of an item (of the whole item, if it is shorter).  A document is
    contaminated if at least ``least_percent`` % of its words are hit.  Null and
    empty texts have no words and are clean; items without words match nothing.
    Rows and columns of ``docs`` stay as they are, repeated rows included, but
    for a column named ``benchmark``, which is replaced.

    All words of a passage must occur, so one of them is enough to find its
    candidates: passages are indexed under their word that is rarest in the
    corpus.  A document word that equals it gives the one place where the
    passage could start; the words there are then compared.
    """
    windows = materialize(item_windows(items, item_id_col, item_text_col, window))
    index = materialize(rarest_words(windows.select("passage").distinct(), docs, text_col))

    # The words around each document word are taken before the join, so that no row needs the whole text after it.
    before = F.least(F.col("at"), F.lit(window - 1))
    around = F.slice("words", F.col("at") - before + 1, F.lit(2 * window - 1))
    start = F.col("before") - F.col("place") + 1
    occurrences = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("row"), words(F.col(text_col)).alias("words"))
    occurrences = occurrences.select("row", "words", F.posexplode_outer("words").alias("at", "word"))
    shared = bounded_broadcast(index)
    if shared is index:
        # Passages too large for every task: only places with one of their rarest words are to move.
        rarest = materialize(index.select("word").distinct())
        occurrences = occurrences.join(bounded_broadcast(rarest), "word", "left_semi")
    found = (
        occurrences.select("row", "at", "word", before.alias("before"), around.alias("around"))
        .join(shared, "word")
        .where(start >= 1)
        .where(F.slice("around", F.greatest(start, F.lit(1)), F.size("passage")) == F.col("passage"))
        .select("row", "passage", (F.col("at") - F.col("place")).alias("start"))
    )
    found = materialize(found.distinct())

    covered = F.transform("spans", lambda s: F.sequence(s.start, s.start + s.size - 1))
    hits = found.groupBy("row").agg(
        F.collect_set(F.struct("start", F.size("passage").alias("size"))).alias("spans")
    )
    hits = hits.select("row", F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit"))
    named = found.select("row", "passage").distinct().join(windows, "passage")
    named = named.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    result = hits.join(named, "row").withColumnRenamed("row", "_key")

    # Words are counted and keys made before the join, so that the text moves only if the caller wants it.
    n_words = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")).cast("long")
    kept = F.struct(*(c for c in docs.columns if c != "benchmark")).alias("_row")
    keyed = docs.select(kept, n_words.alias("_words"), row_key(F.col(id_col), F.col(text_col)).alias("_key"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    benchmark = F.struct(
        F.col("_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= least_percent * F.col("_words"))).alias("contaminated"),
    )
    return keyed.join(result, "_key", "left").select("_row.*", benchmark.alias("benchmark"))
