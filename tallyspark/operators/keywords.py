"""Keyword counting over short titles: tokens, stop-word removal, counts, top-k.

The shape of every keyword job is: filter → generate one row per word
occurrence (``explode``) → anti-join with a broadcast stop list → partial and
final count per key → top-k.  Counting is algebraic, so a hot word is
collapsed to one row per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import WORD_PATTERN, extract_words, split_names
from tallyspark.operators.joins import bounded_broadcast
from tallyspark.operators.ranking import top_k, top_k_per_group

# The five stop-word languages used for title keywords.
KEYWORD_LANGS = ("en", "de", "es", "fr", "it")


def stop_word_union(stop_words: DataFrame, langs: Iterable[str] | None = KEYWORD_LANGS) -> DataFrame:
    """Distinct ``word`` of the chosen languages (``None`` = every language).

    Words are taken exactly as stored; an empty choice gives no rows.
    """
    if langs is not None:
        langs = list(langs)
        stop_words = stop_words.filter(F.col("lang").isin(langs) if langs else F.lit(False))
    return stop_words.select("word").filter(F.col("word").isNotNull()).distinct()


def word_occurrences(
    df: DataFrame, text: str, keep: Sequence[str] = (), pattern: str = WORD_PATTERN
) -> DataFrame:
    """One row per word of ``text``: ``*keep, pos`` (1-based) ``, word``.

    An outer explode plus a null filter keeps the optimizer from inferring a
    filter that would run the word extraction a second time.
    """
    words = df.select(*keep, F.posexplode_outer(extract_words(text, pattern)).alias("pos", "word"))
    return words.filter(F.col("word").isNotNull()).select(
        *keep, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def remove_stop_words(words: DataFrame, stop_words: DataFrame, word_col: str = "word") -> DataFrame:
    """Drop rows whose ``word_col`` is a stop word (one ``word`` column table).

    A left anti join never duplicates rows, even if a word is listed under
    several languages; the stop table is broadcast after a size check.
    """
    stops = stop_words.select(F.col("word").alias("_stop")).distinct()
    return words.join(
        bounded_broadcast(stops), words[word_col] == F.col("_stop"), "left_anti"
    )


def count_words(words: DataFrame, groups: Sequence[str] = (), word_col: str = "word") -> DataFrame:
    """Occurrences per ``(*groups, word)`` as ``n`` bigint."""
    return words.groupBy(*groups, word_col).agg(F.count(F.lit(1)).alias("n"))


def keyword_order(word_col: str = "word") -> list[Column]:
    """n descending, then word ascending by code point."""
    return [F.col("n").desc(), F.col(word_col).asc()]


def top_keywords(counts: DataFrame, k: int = 50) -> DataFrame:
    """``rank, word, n``: the k most frequent words."""
    return top_k(counts, keyword_order(), k).select("rank", "word", "n")


def top_keywords_by_group(counts: DataFrame, group: str, k: int = 15) -> DataFrame:
    """``group, rank, word, n``: the k most frequent words of every group."""
    return top_k_per_group(counts, [group], keyword_order(), k).select(group, "rank", "word", "n")


def genre_names(genres: Column | str, compat: bool = False) -> Column:
    """The genre list of a title.

    Default: split on commas, empty pieces skipped, names kept whole
    (``Sci-Fi`` stays one genre); null stays null.  ``compat=True`` splits the
    way the word pattern does, as legacy jobs did: a null reads as the
    text backslash-N, ``Sci-Fi`` gives ``Sci`` and ``Fi``, and case is kept.
    """
    g = F.col(genres) if isinstance(genres, str) else genres
    if compat:
        return F.regexp_extract_all(F.coalesce(g, F.lit("\\N")), F.lit(WORD_PATTERN), 0)
    return split_names(g)


def title_keyword_counts(
    titles: DataFrame,
    stop_words: DataFrame,
    types: Sequence[str] | None = ("movie", "short"),
    group: str | None = None,
    group_expr: Column | None = None,
) -> DataFrame:
    """Word occurrence counts of titles, optionally per group.

    ``types`` filters ``title_type`` exactly (``None`` keeps every type).
    ``group_expr`` is an array of group names per title (e.g. genres); each
    word occurrence counts once per listed group.  Without it, ``group`` may
    name a plain column to group by.
    """
    if types is not None:
        titles = titles.filter(F.col("title_type").isin(list(types)))
    keep = []
    if group_expr is not None:
        titles = titles.select("primary_title", group_expr.alias("_groups"))
        keep = ["_groups"]
    elif group is not None:
        keep = [group]
    words = word_occurrences(titles, "primary_title", keep)
    words = remove_stop_words(words, stop_words)
    if group_expr is not None:
        words = words.select(F.explode("_groups").alias(group), "word")
    return count_words(words, [group] if group else [])
