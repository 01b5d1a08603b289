"""Suffix stripping of English words (Porter, 1980, "An algorithm for suffix
stripping"), applied through Arrow-batched pandas UDFs.

Stemming is the one text step Spark has no built-in for.  ``stem`` stems one
word per row (used on a distinct vocabulary); ``stem_tokens`` stems token
arrays in place, so a corpus is stemmed where it lies with no shuffle, and a
per-worker cache makes the rule chain run about once per distinct word.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.types import ArrayType, StringType
from pyspark.sql import functions as F

# Ship this module's code with the UDF, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOWELS = frozenset("aeiou")


def _is_consonant(w: str, i: int) -> bool:
    # In a run of y's the class alternates, starting opposite to what stands before it.
    start = i
    while w[start] == "y" and start > 0:
        start -= 1
    return (w[start] not in _VOWELS) == ((i - start) % 2 == 0)


def _consonants(w: str) -> list[bool]:
    """Whether each letter is a consonant, in one pass."""
    found: list[bool] = []
    for c in w:
        found.append(c not in _VOWELS and (c != "y" or not found or not found[-1]))
    return found


def _measure(stem: str) -> int:
    """Number of vowel-consonant sequences [C](VC)^m[V] in ``stem``."""
    m, prev_vowel = 0, False
    for cons in _consonants(stem):
        if cons and prev_vowel:
            m += 1
        prev_vowel = not cons
    return m


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _double_consonant(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _is_consonant(w, len(w) - 1)


def _cvc(w: str, extended: bool) -> bool:
    """Ends consonant-vowel-consonant, the last not w, x or y.  In the extended
    mode a two-letter vowel-consonant word also counts as such a short syllable."""
    if len(w) >= 3:
        return (
            _is_consonant(w, len(w) - 3)
            and not _is_consonant(w, len(w) - 2)
            and _is_consonant(w, len(w) - 1)
            and w[-1] not in "wxy"
        )
    return extended and len(w) == 2 and not _is_consonant(w, 0) and _is_consonant(w, 1)


def _first_rule(w: str, rules, cond) -> str:
    """Apply the first rule whose suffix ``w`` ends with, if ``cond`` holds for
    the remaining stem; later rules are not tried once a suffix matches."""
    for suffix, repl in rules:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            return stem + repl if cond(stem) else w
    return w


def _positive_measure(stem: str) -> bool:
    return _measure(stem) > 0


# Step 2 and step 3 suffix replacements, as (suffix, replacement), tried in order.
_STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
_STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]
# Step 4 suffixes removed when the remaining stem has measure above 1.
_STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]
# Irregular forms of the extended mode: word, stem.
_IRREGULAR = {
    "skies": "sky", "sky": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "news": "news", "innings": "inning", "inning": "inning", "outings": "outing",
    "outing": "outing", "cannings": "canning", "canning": "canning", "howe": "howe",
    "proceed": "proceed", "exceed": "exceed", "succeed": "succeed",
}


def _step2(w: str, extended: bool) -> str:
    if not extended:
        return _first_rule(w, _STEP2, _positive_measure)
    if w.endswith("alli") and _positive_measure(w[:-4]):
        return _step2(w[:-4] + "al", extended)
    rules = [("bli", "ble") if r == ("abli", "able") else r for r in _STEP2]
    rules += [("fulli", "ful")]
    for suffix, repl in rules:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            return stem + repl if _positive_measure(stem) else w
    if w.endswith("logi") and _positive_measure(w[:-3]):
        return w[:-1]
    return w


def porter_stem(word: str, extended: bool = True) -> str:
    """Stem one lower-case word.

    ``extended=False`` follows the 1980 paper.  The extended mode (default)
    adds the common departures: words of one or two letters and a few
    irregular forms are looked up or kept, four-letter ``-ies``/``-ied`` words
    end in ``-ie``, ``y`` becomes ``i`` only after a consonant that is not the
    first letter, step 2 uses ``bli``, ``fulli`` and ``logi`` and re-runs after
    ``alli``, and a two-letter vowel-consonant stem is a short syllable.
    """
    w = word
    if extended:
        if w in _IRREGULAR:
            return _IRREGULAR[w]
        if len(w) <= 2:
            return w
    # Step 1a: plurals.
    if extended and len(w) == 4 and w.endswith("ies"):
        w = w[:-3] + "ie"
    elif w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("s") and not w.endswith("ss"):
        w = w[:-1]
    # Step 1b: -ied (extended), -eed, -ed, -ing.
    if extended and w.endswith("ied"):
        w = w[:-3] + ("ie" if len(w) == 4 else "i")
    elif w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    else:
        tidy = False
        if w.endswith("ed") and _has_vowel(w[:-2]):
            w, tidy = w[:-2], True
        elif w.endswith("ing") and _has_vowel(w[:-3]):
            w, tidy = w[:-3], True
        if tidy:
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif _double_consonant(w):
                if w[-1] not in "lsz":
                    w = w[:-1]
            elif _measure(w) == 1 and _cvc(w, extended):
                w += "e"
    # Step 1c: terminal y.
    if w.endswith("y"):
        stem = w[:-1]
        if (len(stem) > 1 and _is_consonant(stem, len(stem) - 1)) if extended else _has_vowel(stem):
            w = stem + "i"
    w = _step2(w, extended)
    w = _first_rule(w, _STEP3, _positive_measure)
    # Step 4: drop a suffix when the stem has measure above 1.
    for suffix in _STEP4:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            if _measure(stem) > 1 and (suffix != "ion" or stem.endswith(("s", "t"))):
                w = stem
            break
    # Step 5a: final e.
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem, extended)):
            w = stem
    # Step 5b: -ll to -l when the measure is above 1.
    if w.endswith("ll") and _measure(w[:-1]) > 1:
        w = w[:-1]
    return w


@F.pandas_udf(StringType())
def _stem_series(words: pd.Series) -> pd.Series:
    cache: dict[str, str] = {}
    out = []
    for w in words:
        if w is None:
            out.append(None)
            continue
        s = cache.get(w)
        if s is None:
            s = cache[w] = porter_stem(w)
        out.append(s)
    return pd.Series(out, dtype=object)


def stem(word: Column | str) -> Column:
    """Column expression stemming each value (Arrow-batched pandas UDF)."""
    return _stem_series(F.col(word) if isinstance(word, str) else word)


# Stems already computed in this Python worker.  Workers are reused across
# tasks, so a corpus's vocabulary is stemmed about once per worker; the cache
# stops growing at this many words (longer tails are stemmed each time).
_CACHE: dict[str, str] = {}
MAX_CACHED_STEMS = 1 << 20


def _cached_stem(w: str) -> str:
    s = _CACHE.get(w)
    if s is None:
        s = porter_stem(w)
        if len(_CACHE) < MAX_CACHED_STEMS:
            _CACHE[w] = s
    return s


@F.pandas_udf(ArrayType(StringType()))
def _stem_array_series(arrays: pd.Series) -> pd.Series:
    return pd.Series(
        [None if a is None else [_cached_stem(w) for w in a] for a in arrays], dtype=object
    )


def stem_tokens(tokens: Column | str) -> Column:
    """Column expression stemming every word of an array in place, order kept.

    Works inside each row, so a tokenized corpus is stemmed where it lies,
    without a shuffle; repeated words hit the worker's stem cache.
    """
    return _stem_array_series(F.col(tokens) if isinstance(tokens, str) else tokens)
