import random

import pytest

from tallyspark.llm.mixture import fit_rates, mixing_rates

WORDS = {"en": ["the", "house", "and", "of"], "de": ["das", "haus", "und", "von"], "fr": ["la", "maison", "et", "de"]}


def texts(rnd, lang, n):
    return [(" ".join(rnd.choice(WORDS[lang]) for _ in range(rnd.randrange(5, 60))), lang) for _ in range(n)]


def test_expected_tokens_meet_the_targets(spark):
    rnd = random.Random(1)
    rows = texts(rnd, "en", 300) + texts(rnd, "de", 60) + texts(rnd, "fr", 20)
    mixed = " ".join(WORDS["en"] + WORDS["de"]) + " "
    rows += [(mixed * 4, None), (None, "en"), ("", "de"), ("la maison", "xx"), rows[0]]
    docs = spark.createDataFrame([(i, *r, 1.0) for i, r in enumerate(rows)], "doc_id long, text string, domain string, rate double")
    targets = {"en": 0.5, "fr": 0.2, "de": 0.3}
    found = mixing_rates(docs, docs, targets)
    assert found.columns == ["doc_id", "domain", "rate", "mix"]
    found = found.collect()
    assert len(found) == len(rows) and all(r.mix.rate >= 0 for r in found)
    total = sum(r.mix.n_tokens for r in found)
    for i, share in enumerate(targets.values()):
        tokens = sum(r.mix.rate * r.mix.n_tokens * r.mix.posterior[i] for r in found)
        assert tokens == pytest.approx(share * total, rel=1e-3)


def test_rates_meet_targets_that_take_many_steps(spark):
    rows = spark.createDataFrame([(100, [0.65, 0.35]), (100, [0.35, 0.65])], "n_tokens long, posterior array<double>")
    first, second = (r.rate for r in fit_rates(rows, [0.55, 0.45], 1e-4).collect())
    # 0.65 a + 0.35 b = 1.1 and 0.35 a + 0.65 b = 0.9
    assert (first, second) == pytest.approx((4 / 3, 2 / 3), abs=1e-3)


def test_rates_come_as_near_as_they_can(spark):
    """Both rows are half of each domain, so no rates give one domain more."""
    rows = spark.createDataFrame([(100, [0.5, 0.5]), (50, [0.5, 0.5])], "n_tokens long, posterior array<double>")
    assert [r.rate for r in fit_rates(rows, [0.9, 0.1], 1e-4).collect()] == pytest.approx([1, 1])


def test_domains_are_told_by_their_words(spark):
    rnd = random.Random(2)
    labelled = spark.createDataFrame(texts(rnd, "en", 50) + texts(rnd, "de", 50), "text string, domain string")
    rows = texts(rnd, "en", 30) + texts(rnd, "de", 30)
    found = mixing_rates(spark.createDataFrame(rows, "text string, lang string"), labelled, {"de": 1, "en": 1, "es": 1})
    assert all(r.mix.posterior[["de", "en"].index(r.lang)] > 0.9 and r.mix.posterior[2] == 0 for r in found.collect())


def test_without_labels_or_documents_rates_stay_one(spark):
    none = spark.createDataFrame([], "text string, domain string")
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    assert {r.mix.rate for r in mixing_rates(docs, none, {"en": 1.0}).collect()} == {1.0}
    assert mixing_rates(none, none, {"en": 1.0}).count() == 0
