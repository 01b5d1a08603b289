import random
from collections import Counter

import numpy as np

from pyspark.sql import functions as F

from tallyspark.llm import quality
from tallyspark.llm.ngrams import count_grams, grams_of
from tallyspark.llm.quality import kneser_ney, quality_rules, text_counts


def plain_counts(text):
    words = text.replace("\r", " ").split()
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if x.split()]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_a_plain_version():
    rnd = random.Random(4)
    texts = ["", " \n\n ", "a", "a b c d e f g h", "a " * 40, "é|<x>\nline\nline\n line"]
    for _ in range(40):
        part = [rnd.choice(["the", "été", "#x", "*", "w\n", "\n\n"]) + str(rnd.randrange(9)) for _ in range(30)]
        texts.append(" ".join(part + part[rnd.randrange(25) :] + part[:12]))
    for text in texts:
        assert text_counts(text.encode()) == plain_counts(text)


def test_probabilities_after_a_context_sum_to_one_at_most():
    keys, counts = np.unique(grams_of([b"the thin thing there", b"then they thank them"], 3)[0], return_counts=True)
    chances = kneser_ney(keys.astype(np.int64), counts, 3)
    assert (chances > 0).all()
    assert (np.bincount(np.unique(keys >> 8, return_inverse=True)[1], chances) <= 1 + 1e-9).all()


def test_grams_are_counted_within_texts(spark):
    docs = spark.createDataFrame([("ab", "x"), ("b", None), (None, "x")], "text string, lang string")
    found = {(r.group, r.gram): r.n for r in count_grams(docs, docs.text, docs.lang, 2).collect()}
    gram = lambda a, b: a << 8 | b
    end, a, b = 255, ord("a"), ord("b")
    assert found == {
        ("x", gram(end, a)): 1, ("x", gram(a, b)): 1, ("x", gram(b, end)): 1, ("x", gram(end, end)): 1,
        ("", gram(end, b)): 1, ("", gram(b, end)): 1,
    }


def test_random_strings_and_repeats_fail_while_sentences_stay(spark):
    rnd = random.Random(1)
    sentence = lambda: " ".join(rnd.choice(["the", "cat", "sees", "a", "small", "house", "and", "sleeps"]) for _ in range(60))
    garbage = " ".join("".join(chr(rnd.randrange(0x4E00, 0x9F00)) for _ in range(6)) for _ in range(40))
    rows = [(i, sentence(), "en", 1) for i in range(200)]
    rows += [(900, garbage, "en", 1), (901, "the cat " * 50, "en", 1), (902, "too short", None, 1), (903, None, "en", 1), (904, sentence(), None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, perplexity long")
    found = quality_rules(docs)
    assert found.columns == ["doc_id", "text", "lang", "perplexity", "quality"]
    assert {r.doc_id for r in found.where("not quality.kept").collect()} == {900, 901, 902, 903}
    assert {r.doc_id for r in found.where("quality.base_failed").collect()} == {901, 902, 903}


def test_texts_full_of_symbols_fail_in_every_language(spark):
    """All texts are made up for the test."""
    rnd = random.Random(3)
    words = {"en": "the cat sees a small house and sleeps", "de": "der Hund sucht einen alten Schuh und bellt"}
    rows = []
    for i in range(400):
        lang = "en" if i % 4 else "de"
        text = [rnd.choice(words[lang].split()) for _ in range(rnd.randrange(80, 200))]
        if i % 20 < 2:
            text = [x + rnd.choice([" #", " $ %", " |", " & *"]) for x in text]
        rows.append((i, " ".join(text), lang))
    rows += [(1000 + i, rows[5][1], "en") for i in range(1000)]
    found = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    kept = {r.doc_id for r in found.where("quality.kept").select("doc_id").collect()}
    clean = {i for i, *_ in rows if i >= 1000 or i % 20 >= 2}
    assert not kept - clean
    assert len(kept & clean) >= 0.97 * len(clean)


def test_models_know_every_ngram_of_a_large_alphabet(spark, monkeypatch):
    size = 4_500_000
    counts = spark.range(size).select(F.lit("").alias("group"), F.col("id").alias("gram"), F.when(F.col("id") % 5 == 0, 2).otherwise(1).alias("n"))
    monkeypatch.setattr(quality, "count_grams", lambda *_: counts)
    grams, _, usual = quality.language_models(counts, F.lit(""), F.lit(""), 3)[""]
    n = np.where(np.arange(size) % 5, 1, 2)
    logs = np.log10(kneser_ney(np.arange(size), n, 3))
    assert len(grams) == size // 5
    assert np.isclose(usual, np.where(n > 1, np.maximum(logs, quality.LEAST_LOG), quality.LEAST_LOG) @ n / n.sum())


def test_no_documents(spark):
    assert quality_rules(spark.createDataFrame([], "text string, lang string")).count() == 0
