"""Quality rules: counts of words, symbols and repeats, and the n-gram perplexity of a text in its language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.ngrams import count_grams, find, grams_of, slices
from tallyspark.session import materialize

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
WINDOW = 8

#: A language gets a model of its own from this share of all text on.
LEAST_SHARE = 1 / 64

#: No byte counts as less likely than this log10 probability, so that one random string in a text does not fail it.
LEAST_LOG = -4.0

#: A language has a band of its own from this many different texts on, and
#: the band reaches at least this factor to either side of the median.
LEAST_TEXTS = 20
LEAST_REACH = 1.07


def text_counts(data: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated 8-word windows."""
    words = data.split()
    letters = np.frombuffer(data.translate(None, SPACES), np.int8)
    lines = [x for x in data.split(b"\n") if x.strip()]
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), int((letters > -65).sum()), symbols, len(lines) - len(set(lines)), repeated_words(words)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of 8 words that the text has more than once."""
    if len(words) <= WINDOW:
        return 0
    codes, size = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 1
    while size < WINDOW:
        codes = codes[:-size] * np.uint64(0x9E3779B97F4A7C15) + (codes[size:] ^ codes[size:] >> np.uint64(29))
        size *= 2
    ranked = np.sort(codes)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(codes, twice))
    covered[starts] += 1
    covered[starts + WINDOW] -= 1
    return int((np.cumsum(covered) > 0).sum())


def kneser_ney(keys: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Interpolated modified Kneser-Ney probability of each n-gram's last byte after the others.

    ``keys`` are sorted.  Discounts follow from how many n-grams occur once to
    four times; shorter n-grams count the different bytes seen before them.
    """
    if not order:
        return np.full(len(keys), 1 / 256)
    n = [max(int((counts == i).sum()), 1) for i in range(1, 5)]
    share = n[0] / (n[0] + 2 * n[1])
    cut = np.array([0, *(np.clip(i - (i + 1) * share * n[i] / n[i - 1], 0.1, i - 0.1) for i in (1, 2, 3))])
    less = cut[np.minimum(counts, 3)]
    _, context = np.unique(keys >> 8, return_inverse=True)
    total = np.bincount(context, counts)
    spare = np.bincount(context, less) / total
    shorter, where, before = np.unique(keys & ((1 << 8 * (order - 1)) - 1), return_inverse=True, return_counts=True)
    lower = kneser_ney(shorter, before, order - 1)[where]
    return (counts - less) / total[context] + spare[context] * lower


def language_models(docs: DataFrame, text: Column, lang: Column, order: int) -> dict[str, tuple]:
    """Per language: sorted n-grams, their log10 probabilities, and the mean over its text.

    The key "" holds the model of all text; it serves languages with little text.
    Every n-gram counts.  Their number depends on the alphabets, not on how much
    text there is: UTF-8 has under seven million strings of three bytes, and one
    language uses few of them.  Models are therefore fetched one by one.
    """
    counts = materialize(count_grams(docs, text, lang, order))
    total = counts.agg(F.sum("n")).first()[0] or 0
    large = counts.groupBy("group").agg(F.sum("n").alias("n")).where(F.col("n") >= total * LEAST_SHARE)
    names = [x.group for x in large.collect()]
    models = {}
    for name in ["", *(x for x in names if x)]:
        own = counts.where(F.col("group") == name) if name else counts.groupBy("gram").agg(F.sum("n").alias("n"))
        part = own.select("gram", "n").toArrow().sort_by("gram")
        if not part.num_rows:
            continue
        keys, n = part["gram"].to_numpy(), part["n"].to_numpy()
        logs = np.log10(kneser_ney(keys, n, order))
        # What occurs once is known from the very text that is to be judged.
        again = n > 1
        usual = np.where(again, np.maximum(logs, LEAST_LOG), LEAST_LOG) @ n / n.sum()
        models[name] = keys[again].astype(np.uint32), logs[again].astype(np.float32), float(usual)
    return models


def usual_bands(scored: DataFrame) -> dict[str, tuple[float, float]]:
    """Per language of ``(lang, perplexity)`` rows: the lowest and highest perplexity that is no outlier.

    The bounds lie one and a half times the distance of the quartiles outside
    them, on a log scale.  Copies count once, so that a much copied text does
    not narrow the band.
    """
    low, mid, high = (F.col("at")[i] for i in range(3))
    reach = F.pow(high / low, F.lit(1.5))
    bands = (
        scored.select("lang", F.round("perplexity", 9).alias("perplexity"))
        .distinct()
        .groupBy("lang")
        .agg(F.percentile_approx("perplexity", [0.25, 0.5, 0.75]).alias("at"), F.count("*").alias("texts"))
        .where(F.col("texts") >= LEAST_TEXTS)
        .select("lang", F.least(low / reach, mid / LEAST_REACH), F.greatest(high * reach, mid * LEAST_REACH))
    )
    return {lang: (least, most) for lang, least, most in bands.collect()}


def quality_rules(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 3,
    band: tuple[float, float] = (0.5, 8.0),
) -> DataFrame:
    """Adds a struct ``quality`` with counts, ``perplexity`` and the verdict ``kept`` to each row.

    A text fails if it has under 20 words, if over 30 % of its words lie in
    repeated 8-word windows, or if its perplexity per byte is an outlier among
    the texts of its language.  In languages with few texts it fails if its
    perplexity, divided by that of all text in the language, is outside
    ``band``.  The n-gram model is counted over all rows.  N-grams new to the language count at a tenth of their
    probability in all text, so that a foreign quotation does not fail a text.
    A null text is an empty one, which fails; a text of null language is held
    against all text.  Rows and columns stay as they are, but for a column named
    ``quality``, which is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(""))
    models = docs.sparkSession.sparkContext.broadcast(language_models(docs, F.col(text_col), lang, order))
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"

    def means_of(texts: pd.Series, langs: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Mean log10 probabilities per byte: each text's own and its language's."""
        mean, usual = np.zeros(len(texts)), np.zeros(len(texts))
        for name, part in pd.Series(range(len(texts))).groupby(langs.where(langs.isin(models.value), "").to_numpy()):
            if name in models.value:
                mean[part] = log_means(texts.iloc[part], models.value[name], models.value[""], order)
                usual[part] = models.value[name][2]
        return mean, usual

    @F.pandas_udf("double")
    def relative(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, langs in batches:
            mean, usual = means_of(texts, langs)
            yield pd.Series(10 ** (usual - mean))

    bands = usual_bands(docs.select(lang.alias("lang"), relative(text, lang).alias("perplexity")))

    @F.pandas_udf(", ".join(f"{x} long" for x in names) + ", perplexity double, relative_perplexity double, usual boolean")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, langs in batches:
            found = pd.DataFrame([text_counts(x) for x in texts], columns=names, dtype="int64")
            mean, usual = means_of(texts, langs)
            ratio = 10 ** (usual - mean)
            least, most = np.array([bands.get(x, band) for x in langs]).reshape(-1, 2).T
            yield found.assign(perplexity=10**-mean, relative_perplexity=ratio, usual=(least <= ratio) & (ratio <= most))

    found = F.col("quality")
    failed = (found.n_words < 20) | (100 * found.n_repeat_words > 30 * found.n_words)
    return (
        docs.withColumn("quality", judge(text, lang))
        .withColumn("quality", found.withField("base_failed", failed))
        .withColumn("quality", found.withField("kept", ~failed & found.usual).dropFields("usual"))
    )


def log_means(texts: pd.Series, model: tuple, every: tuple, order: int) -> np.ndarray:
    """Each text's mean log10 probability per byte."""
    means = []
    for part in slices(texts):
        grams, starts = grams_of(part, order)
        at, known = find(model[0], grams)
        each = np.full(len(grams), LEAST_LOG)
        each[known] = model[1][at[known]]
        at, found = find(every[0], grams[~known])
        each[np.flatnonzero(~known)[found]] = every[1][at[found]] - 1
        means.append(np.add.reduceat(np.maximum(each, LEAST_LOG), starts) / np.diff(np.r_[starts, len(grams)]))
    return np.concatenate(means)
