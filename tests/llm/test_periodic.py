import random

from pyspark.sql import functions as F

from tallyspark.llm.periodic import find_runs, strongest


def plain_runs(words, least, times):
    """Runs by comparing the words with themselves shifted by every period."""
    found = {}
    for q in range(1, len(words) // times + 1):
        equal = [i for i in range(len(words) - q) if words[i] == words[i + q]]
        for i in equal:
            if i - 1 not in equal:
                end = next(j for j in range(i, len(words)) if j not in equal)
                if end - i + q >= max(least, times * q):
                    found.setdefault((i, end - i + q), q)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def search(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, periodic string")
    found = find_runs(docs, **options).select("doc_id", "text", "periodic.*", strongest(F.col("periodic.runs")).alias("best"))
    return {r.doc_id: r for r in found.collect()}


def test_runs_match_all_shifts(spark):
    rnd = random.Random(8)
    texts = []
    for _ in range(400):
        words = [f"w{rnd.randrange(rnd.choice([1, 2, 3, 9]))}" for _ in range(rnd.randrange(45))]
        if words and rnd.random() < 0.6:
            at, period = rnd.randrange(len(words)), rnd.randrange(1, 9)
            words[at:] = [words[min(at + i % period, len(words) - 1)] for i in range(len(words) - at)]
        texts.append(" ".join(words))
    for least, times in ((6, 4), (2, 2), (9, 3)):
        found = search(spark, texts, least=least, times=times)
        assert {i: [tuple(x) for x in r.runs] for i, r in found.items()} == {
            i: plain_runs(t.split(), least, times) for i, t in enumerate(texts)
        }


def test_one_period_of_each_run_is_left(spark):
    texts = [None, "", " \n", "a b a b a b a b c", "x x x x x x y z z z z z z z", "no break here", "a  b\tc", "a a a a a"]
    found = search(spark, texts)
    assert [found[i].collapsed for i in range(8)] == ["", "", "", "a b c", "x y z", "no break here", "a b c", "a a a a a"]
    assert [found[i].best for i in range(3)] == [None] * 3
    assert tuple(found[4].best) == (7, 7, 1)
    assert found[3].text == texts[3]


def test_very_long_texts(spark):
    words = [f"w{i}" for i in range(3000)]
    found = search(spark, [" ".join(words * 5), "la " * 30000])
    assert [tuple(x) for x in found[0].runs] == [(0, 15000, 3000)]
    assert [tuple(x) for x in found[1].runs] == [(0, 30000, 1)]
    assert found[0].collapsed == " ".join(words)


def test_no_documents(spark):
    assert search(spark, []) == {}
