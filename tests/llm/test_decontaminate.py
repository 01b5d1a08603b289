import random
import re

from tallyspark.llm import decontaminate
from tallyspark.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, content in items:
        tokens = words(content)
        size = min(window, len(tokens))
        parts = {tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)} if tokens else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i : i + size]) in parts:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(doc), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(doc)


def test_hits_match_a_plain_search(spark):
    rnd = random.Random(3)
    text = lambda n: " ".join(rnd.choice(["the", "The", "of,", "É", "x1", "-", "rare%d" % rnd.randrange(40)]) for _ in range(n))
    items = [(i, text(rnd.randrange(3, 30))) for i in range(12)] + [(50, None), (51, "..."), (52, "unheard of words"), (53, "the")]
    items.append(items[2])
    docs = [(1, None), (2, ""), (3, "!?"), (None, items[3][1]), (4, "the " * 3000)]
    for i in range(10, 60):
        item = rnd.choice(items)[1] or ""
        docs.append((i, f"{text(rnd.randrange(60))} {item[rnd.randrange(9):]}; {text(rnd.randrange(200))} {item}"))
    docs.append(docs[9])
    table = spark.createDataFrame([(*d, 1, "mine") for d in docs], "doc_id long, text string, n_hit int, items string")
    found = contamination(table, spark.createDataFrame(items, "item_id long, text string"), window=5)
    assert found.columns == ["doc_id", "text", "n_hit", "items", "benchmark"]
    got = [(r.doc_id, r.text, tuple(r.benchmark)) for r in found.collect()]
    expected = [(i, t, plain(t, items, 5)) for i, t in docs]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert 5 < sum(e[2][3] for e in expected)


def test_passages_too_large_to_share_give_the_same(spark, monkeypatch):
    rows = [(i, f"w{i} w{i % 7} start of a passage w{i % 5} end") for i in range(60)] + [(3, None), (4, "w4")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, benchmark string")
    items = spark.createDataFrame([(1, "of a passage w2 end"), (2, "W4"), (3, "passage w9")], "item_id long, text string")

    def found():
        return sorted(map(repr, contamination(docs, items, window=4).collect()))

    shared = found()
    monkeypatch.setattr(decontaminate, "bounded_broadcast", lambda df: df)
    assert found() == shared and sum("contaminated=True" in x for x in shared) > 12


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert tuple(contamination(docs, none).first().benchmark) == (2, 0, [], False)
    assert contamination(docs.limit(0), spark.createDataFrame([(1, "a text")], "item_id long, text string")).count() == 0
