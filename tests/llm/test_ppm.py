import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm.ngrams import find, finder, grams_of
from tallyspark.llm import ppm
from tallyspark.llm.ppm import gram_logs, score_texts


def plain_chance(texts, context, byte):
    """Escape method C with exclusion, straight from counts of what follows each context."""
    chance, out = 1.0, set()
    for start in range(len(context) + 1):
        tail = context[start:]
        padded = [b"\xff" * len(context) + t + b"\xff" for t in texts]
        follows = Counter(
            t[i + len(tail)] for t in padded for i in range(len(context) - len(tail), len(t) - len(tail)) if t[i : i + len(tail)] == tail
        )
        new = {b: n for b, n in follows.items() if b not in out}
        if byte in new:
            return chance * new[byte] / (sum(new.values()) + len(new))
        if new:
            chance *= len(new) / (sum(new.values()) + len(new))
        out |= set(follows)
    return chance / (256 - len(out))


def test_chances_match_a_plain_version_and_sum_to_one(spark):
    texts = [b"abracadabra", b"banana bandana", b"cab"]
    contexts = (b"ab", b"an", b"zz", b"\xff\xff", b"ra", b"zb")
    counts = Counter(grams_of(texts, 3)[0].tolist())
    wanted = {c[0] << 16 | c[1] << 8 | b: (c, b) for c in contexts for b in range(256)}
    grams = spark.createDataFrame([(g, counts[g]) for g in {*counts, *wanted}], "gram long, n long")
    rows = gram_logs(grams, 3).collect()
    found = {r.gram: 10**r.log for r in rows}
    assert len(rows) == len(found) == grams.count()
    for context in contexts:
        assert sum(found[g] for g, (c, _) in wanted.items() if c == context) == pytest.approx(1)
    assert [found[g] for g in wanted] == pytest.approx([plain_chance(texts, c, b) for c, b in wanted.values()])


def test_scores_of_texts(spark):
    rnd = random.Random(6)
    text = lambda: " ".join(rnd.choice(["The", "cat", "sees", "été", "a", "dog"]) for _ in range(rnd.randrange(40)))
    texts = [text() for _ in range(60)] + [None, "", "unseen words", "The  CAT\n", "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = score_texts(docs, F.col("doc_id") % 7 == 2)
    assert found.columns == ["doc_id", "score", "lm"]
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, x in words.items() if i % 7 != 2 for w in x)
    total = sum(counts.values())
    for row in found.collect():
        tokens, lm = words[row.doc_id], row.lm
        assert (lm.held_out, lm.n_tokens, lm.train_tokens) == (row.doc_id % 7 == 2, len(tokens), total)
        assert lm.n_known == sum(counts[w] > 0 for w in tokens)
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert lm.base_score == pytest.approx(expected)
        assert lm.score < 0


def test_text_like_that_learned_from_scores_higher(spark):
    rows = [(i, "the cat sees the dog and the dog sees the cat " * 3) for i in range(20)]
    rows += [(100, "the dog sees the cat"), (101, "hte odg esse het act")]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100)
    score = {r.doc_id: r.lm.score for r in found.collect()}
    assert score[100] > score[101] + 5


def test_entries_joined_or_looked_up_give_the_same_scores(spark, monkeypatch):
    rnd = random.Random(2)
    rows = [(i, " ".join(rnd.choice(["one", "two", "three", f"w{i % 9}"]) for _ in range(30))) for i in range(40)]
    docs = spark.createDataFrame([*rows, (41, "z" * 5000), (41, None)], "doc_id long, text string")

    def scores(most_shared):
        monkeypatch.setattr(ppm, "MOST_SHARED", most_shared)
        found = score_texts(docs, F.col("doc_id") % 7 == 2).select("doc_id", "lm.*")
        return [x for r in sorted(found.collect()) for x in r]

    looked_up = scores(1 << 22)
    assert scores(20) == pytest.approx(looked_up)
    assert scores(0) == pytest.approx(looked_up)


def test_held_out_texts_score_higher_than_by_word_frequencies(spark):
    """The texts are made up for the test; each word goes with the one before it."""
    rnd = random.Random(5)
    after = {w: rnd.sample("the cat sees a small house and sleeps in old shoes".split(), 3) for w in "the cat sees a small house and sleeps in old shoes".split()}

    def text():
        words = ["the"]
        while len(words) < 60:
            words.append(rnd.choice(after[words[-1]]))
        return " ".join(words)

    docs = spark.createDataFrame([(i, text()) for i in range(300)], "doc_id long, text string")
    lm = score_texts(docs, F.col("doc_id") % 7 == 2).where("lm.held_out")
    model, base = lm.agg(F.sum("lm.score"), F.sum("lm.base_score")).first()
    assert model > 0.8 * base


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert score_texts(docs, F.lit(True)).first().lm.score == pytest.approx(-4 * math.log10(256))
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_lookup_by_slots_equals_binary_search():
    numbers = np.random.default_rng(3).integers(-(1 << 62), 1 << 62, 5000)
    for size in (0, 1, 2, 3000):
        keys = np.unique(numbers[:size])
        (at, known), (expected, has) = finder(keys)(numbers), find(keys, numbers)
        assert (known == has).all() and (at[known] == expected[has]).all()
