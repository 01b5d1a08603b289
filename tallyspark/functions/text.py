"""Text column expressions: word extraction, summary cleaning and n-gram terms.

Everything here builds JVM-side ``Column`` expressions (regular expressions and
higher-order array functions), so it runs inside Spark's generated code with no
Python in the data path.  Regular expressions use Java syntax; Unicode classes
are spelled out because ``\\w`` is ASCII-only in Java.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters, Unicode digits, underscores and
# apostrophes (so "l'été" is one word and "2" is a word).
WORD_PATTERN = r"[\p{L}\p{N}_']+"

# The white-space characters of Python's str.split()/str.strip(): Unicode
# space separators, tab through carriage return, U+001C..U+001F and U+0085.
WHITESPACE_CLASS = r"\p{Z}\t-\r\x{1c}-\x{1f}\x{85}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Higher-order functions re-evaluate captured expressions for every element;
    wrapping the value in a one-element array and transforming it evaluates it
    a single time per row.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_chars(text: Column) -> Column:
    """Lower-case each character on its own (simple case mapping).

    Spark's ``lower`` follows context rules for two letters: a capital sigma
    at a word end becomes final sigma, and dotted capital I becomes two
    characters.  Mapping those two first gives the per-character result.
    """
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """All maximal runs of ``pattern`` in ``text``, in order, lower-cased.

    The text is lower-cased per character first and the words extracted
    after, which gives the same words as lower-casing each extracted word
    (case mapping keeps letters letters and other characters non-letters, and
    ``lower_chars`` keeps one character per character) without a lambda per
    word.  Over all code points the only difference is U+A7CB and U+A7DC,
    capitals new in Unicode 16 that the regular-expression engine does not yet
    class as letters but whose lower-case forms it does.  A null text gives
    null, which ``explode`` turns into no rows.
    """
    return F.regexp_extract_all(lower_chars(_col(text)), F.lit(pattern), 0)


def split_names(text: Column | str, sep: str = ",") -> Column:
    """Split a delimited list such as ``Crime,Drama``; empty pieces are skipped."""
    return F.filter(F.split(_col(text), sep), lambda g: g != "")


def clean_tokens(text: Column | str, stop_words: Iterable[str] = ()) -> Column:
    """Tokens of a free text after cleaning, in order.

    Steps: null becomes empty text; lower-case; strip white space at both ends;
    each hyphen-minus becomes a space; every character that is not a letter,
    digit, underscore or white space is deleted (``and/or`` → ``andor``); the
    text is split on runs of white space; tokens equal to a stop word are
    dropped.  Stripping needs no pass of its own: white space at either end
    only yields empty pieces at the split, and empty pieces are dropped.
    Stop words are a bounded list held in the expression; the optimizer turns
    the membership test into a hash-set lookup.
    """
    ws = WHITESPACE_CLASS
    s = lower_chars(F.coalesce(_col(text), F.lit("")))
    s = F.translate(s, "-", " ")
    s = F.regexp_replace(s, rf"[^\p{{L}}\p{{N}}_{ws}]", "")
    tokens = F.filter(F.split(s, rf"[{ws}]+"), lambda t: t != "")
    stops = sorted(set(stop_words))
    if stops:
        tokens = F.filter(tokens, lambda t: ~t.isin(*stops))
    return tokens


def min_length(tokens: Column | str, n: int = 2) -> Column:
    """Keep tokens of at least ``n`` characters (code points)."""
    return F.filter(_col(tokens), lambda t: F.length(t) >= n)


def unigrams_and_bigrams(tokens: Column | str) -> Column:
    """Every token, then every pair of adjacent tokens joined by one space."""

    def build(t: Column) -> Column:
        m = F.greatest(F.size(t) - 1, F.lit(0))
        pairs = F.zip_with(
            F.slice(t, 1, m), F.slice(t, 2, m), lambda a, b: F.concat(a, F.lit(" "), b)
        )
        return F.concat(t, pairs)

    return bind(_col(tokens), build)


def term_counts(terms: Column | str) -> Column:
    """Raw counts of the distinct terms of an array, as ``array<struct<term, tf>>``.

    Counted inside the row (sort, then run lengths), so a bag of words needs no
    shuffle.  Terms come out in ascending order.
    """

    def with_sorted(s: Column) -> Column:
        n = F.size(s)
        starts = F.filter(
            F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>")),
            lambda i: (i == 1) | (F.element_at(s, i) != F.element_at(s, i - 1)),
        )

        def with_starts(st: Column) -> Column:
            # A run ends where the next one starts, or after the last term.
            return F.transform(
                st,
                lambda a, idx: F.struct(
                    F.element_at(s, a).alias("term"),
                    (F.coalesce(F.try_element_at(st, idx + 2), n + 1) - a).cast("bigint").alias("tf"),
                ),
            )

        return bind(starts, with_starts)

    return bind(F.sort_array(_col(terms)), with_sorted)


def squared_norm(counts: Column | str) -> Column:
    """Sum of squared counts of an ``array<struct<term, tf>>``."""
    return F.aggregate(_col(counts), F.lit(0).cast("bigint"), lambda acc, x: acc + x["tf"] * x["tf"])


def json_string(c: Column | str) -> Column:
    """A string value written as a JSON string literal, with quotes and escapes."""
    return F.regexp_replace(F.to_json(F.array(_col(c))), r"^\[|\]$", "")
