"""Language-model scores of texts by prediction by partial matching, beside a word-frequency baseline."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.ngrams import finder, grams_of, least_frequent, partial_counts, slices
from tallyspark.session import materialize

#: So many byte sequences, and as many words, are looked up within the scoring tasks (64 MB each): the most frequent
#: ones.  Others are joined.
MOST_SHARED = 1 << 22


def gram_logs(grams: DataFrame, order: int) -> DataFrame:
    """log10 probability of the last byte of each n-gram after the others: ``(gram, log)``.

    ``grams`` has every n-gram of ``order`` bytes once, with ``n``, how often it
    occurs in the texts learned from, which may be 0.

    Those counts are the leaves of a trie of contexts.  Each turn of the loop
    takes one depth of it, the longest contexts first, as two tables: what
    follows a context, and the sums of each context.  Escapes follow method C:
    a context that has had t different bytes in n places gives a new one
    t / (n + t).  Bytes already ruled out by a longer context are excluded from
    the shorter one.  Only n-grams not found yet go on to shorter contexts.
    """
    seen = grams.where("n > 0").select("gram", "n")
    open_ = grams.select("gram", *(F.lit(0).cast(t).alias(c) for c, t in (("log", "double"), ("out_n", "long"), ("out_kinds", "long"))))
    found = []
    for length in range(order, 0, -1):
        tail = F.col("gram").bitwiseAND(F.lit((1 << 8 * (length - 1)) - 1))
        shorter = materialize(seen.groupBy(tail.alias("gram")).agg(F.sum("n").alias("n")))
        follows = seen.select(tail.alias("tail"), F.shiftright("gram", 8).alias("context"), "n")
        contexts = follows.join(shorter.select(F.col("gram").alias("tail"), F.col("n").alias("lower")), "tail")
        contexts = contexts.groupBy("context").agg(
            F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum("lower").alias("lower")
        )

        part = F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1))
        here = open_.withColumn("part", part).withColumn("context", F.shiftright(part, 8))
        here = here.join(seen.select(F.col("gram").alias("part"), "n"), "part", "left").join(contexts, "context", "left")
        kinds = F.col("kinds") - F.col("out_kinds")
        chance = F.coalesce("n", kinds) / (F.col("total") - F.col("out_n") + kinds)
        step = materialize(
            here.select(
                "gram",
                (F.col("log") + F.when(kinds > 0, F.log10(chance)).otherwise(0.0)).alias("log"),
                F.coalesce("lower", F.lit(0)).alias("out_n"),
                F.coalesce("kinds", F.lit(0)).alias("out_kinds"),
                F.col("n").isNotNull().alias("found"),
            )
        )
        found.append(step.where("found").select("gram", "log"))
        open_, seen = step.where("not found").drop("found"), shorter
    new = open_.select("gram", F.col("log") - F.log10(256 - F.col("out_kinds")))
    return reduce(DataFrame.union, found, new.toDF("gram", "log"))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's words, A-Z lower-cased, and of the empty word that ends it."""
    words = [*text.lower().split(), b""]
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def count_words(docs: DataFrame, text: Column) -> DataFrame:
    """How often each word occurs: ``(word, n)``, words by their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(x.as_py() for x in batch.column(0)):
                words, n = np.unique(np.concatenate([word_hashes(x) for x in part]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    texts = docs.select(F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _sorted(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The two columns of a table of bounded size, sorted by the first."""
    keys, n = (x.to_numpy() for x in counts.toArrow().columns)
    order = np.argsort(keys)
    return keys[order], n[order]


def _look_up(
    find: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], values: np.ndarray, wanted: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For each text, whose entries begin at ``starts``: the sum of the values found, how many, and what was not found."""
    at, known = find(wanted)
    each = np.zeros(len(wanted))
    each[known] = values[at[known]]
    missing = np.split(wanted[~known], np.cumsum(~known)[starts[1:] - 1])
    return np.add.reduceat(each, starts), np.add.reduceat(known, starts, dtype=np.int64), missing


def score_texts(docs: DataFrame, held_out: Column, text_col: str = "text", order: int = 6) -> DataFrame:
    """Adds ``lm`` to each row: log10 probabilities of its text by models of the texts not held out.

    ``score`` is the code length of the text's bytes and its end in a trie of
    contexts of up to ``order - 1`` bytes.  ``base_score`` multiplies word
    frequencies (plus one) instead; ``n_known`` of the ``n_tokens`` words, one
    end of text among them, occur in the ``train_tokens`` learned from.

    Null texts count as empty: just an end.  Without any text to learn from,
    every byte has probability 1/256.  Rows stay; ``text_col`` and a column
    named ``lm`` go.  Words are told apart by 64-bit hashes.  ``order`` is at
    most 7.

    Both models keep all they have counted.  Their frequent entries go to all
    tasks, and what a task doesn't find there is joined with the rest.
    """
    text = F.col(text_col)
    learned = F.when(F.col("group") == "false", F.col("n")).otherwise(0)
    grams = partial_counts(docs, text, held_out, order).groupBy("gram")
    grams = materialize(grams.agg(F.sum(learned).alias("n"), F.sum("n").alias("times")))
    chances = materialize(gram_logs(grams, order).join(grams.select("gram", "times"), "gram"))
    usual = F.col("times") >= least_frequent(chances, "times", MOST_SHARED)
    words = materialize(count_words(docs.where(~held_out), text))
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = F.col("n") >= least_frequent(words, "n", MOST_SHARED)
    models = docs.sparkSession.sparkContext.broadcast(
        (*_sorted(chances.where(usual).select("gram", "log")), *_sorted(words.where(frequent)))
    )

    empty = pd.DataFrame(columns=["score", "n_tokens", "n_known", "logs", "rare_words", "rare_grams"])

    @F.pandas_udf("score double, n_tokens long, n_known long, logs double, rare_words array<long>, rare_grams array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known_grams, logs, common, counts = models.value
        find_grams, find_words, word_logs = finder(known_grams), finder(common), np.log10(counts + 1.0)
        for texts in batches:
            parts = []
            for part in slices(texts):
                grams, starts = grams_of(part, order)
                words = [word_hashes(x).view(np.int64) for x in part]
                sizes = np.fromiter(map(len, words), np.int64, len(words))
                total, _, rare_grams = _look_up(find_grams, logs, grams.astype(np.int64), starts)
                base, n_known, rare_words = _look_up(find_words, word_logs, np.concatenate(words), np.cumsum(sizes) - sizes)
                columns = total, sizes, n_known, base, rare_words, rare_grams
                parts.append(pd.DataFrame(dict(zip(empty.columns, columns, strict=True))))
            yield pd.concat(parts, ignore_index=True) if parts else empty

    data = F.coalesce(text, F.lit("")).cast("binary")
    others = [c for c in docs.columns if c not in (text_col, "lm")]
    scored = docs.select(F.struct(*others).alias("row"), score(data).alias("lm"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    scored = materialize(scored.withColumn("id", F.monotonically_increasing_id()))
    rare_words = scored.select("id", F.explode("lm.rare_words").alias("word")).join(words.where(~frequent), "word")
    rare_grams = scored.select("id", F.explode("lm.rare_grams").alias("gram")).join(chances.where(~usual), "gram")
    rare = rare_words.select("id", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("logs"), F.lit(0.0).alias("score"))
    rare = rare.union(rare_grams.select("id", F.lit(0), F.lit(0.0), "log")).groupBy("id")
    rare = rare.agg(*(F.sum(c).alias(f"more_{c}") for c in ("known", "logs", "score")))

    def whole(name: str, more: str) -> Column:
        return F.col("lm")[name] + F.coalesce(more, F.lit(0))

    found = F.col("lm")
    lm = F.struct(
        "held_out",
        found.n_tokens.alias("n_tokens"),
        whole("n_known", "more_known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (whole("logs", "more_logs") - found.n_tokens * F.log10(F.lit(float(tokens + kinds + 1)))).alias("base_score"),
        whole("score", "more_score").alias("score"),
    )
    return scored.join(rare, "id", "left").select("row.*", lm.alias("lm"))
