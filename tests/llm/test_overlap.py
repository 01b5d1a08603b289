import random

import numpy as np
import pytest

from tallyspark.llm.overlap import NgramHasher, PrefixTree, near_texts


def plain_set(text, size=5):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def groups_of(size, links):
    """The smallest text that each text reaches."""
    group = list(range(size))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def near(a, b, percent):
    return bool(a) and bool(b) and 100 * len(a & b) >= percent * len(a | b)


def check(spark, texts, percent=80, **options):
    """Compares groups with those of all pairs."""
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, set int")
    found = {r.doc_id: (r.n_ngrams, r.component_id) for r in near_texts(docs, percent=percent, **options).collect()}
    sets = [plain_set(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if near(sets[i], sets[j], percent)]
    groups = groups_of(len(texts), links)
    assert found == {i: (len(sets[i]), groups[i]) for i in range(len(texts))}
    return groups


def test_equal_ngrams_have_equal_hashes():
    hasher = NgramHasher(3)
    assert len(hasher.of(b"a b c a b c")) == 3
    assert set(hasher.of(b"x  A b\tc")) >= set(hasher.of(b"a B c"))
    long = b" ".join(b"%d" % (i % 150001) for i in range(300000))
    assert len(hasher.of(long)) == 150001


def test_ngrams_hash_alike_wherever_they_stand():
    """Texts are hashed in pieces, which end between words, also after a very long one."""
    hasher = NgramHasher(3)
    ngram = hasher.of(b"one two three")
    for before in (b"x" * 100000, b"w " * 16380, b"w " * 16383, b"w " * 20000):
        assert ngram[0] in hasher.of(before + b" one two three")


def test_tree_finds_what_comparing_all_sets_finds():
    rnd = random.Random(4)
    lists = [sorted(rnd.sample(range(40), rnd.randrange(1, 12))) for _ in range(150)]
    lists += [sorted({*x} ^ {rnd.randrange(40)}) or [1] for x in lists]
    arrays = [np.array(x) for x in lists]
    tree, member = PrefixTree(arrays), np.zeros(40, bool)
    for x in arrays:
        member[x] = True
        found = sorted(tree.near(x, member, 60))
        assert found == [j for j, y in enumerate(lists) if near({*x.tolist()}, {*y}, 60)]
        member[x] = False


@pytest.mark.parametrize("percent", [60, 80])
def test_groups_match_comparing_all_texts(spark, percent):
    """Made-up texts: families of versions, some of which are linked over others only, and a passage in all of them."""
    rnd = random.Random(percent)
    passage = [f"p{i}" for i in range(30)]
    texts = [None, "", "  ", "One", "one", "one two three four", "a b c d e f g h", "a b c d e f g h i", "a b c d e f g h i j"]
    for _ in range(9):
        words = [f"w{rnd.randrange(3000)}" for _ in range(rnd.choice([8, 40, 150]))]
        for _ in range(12):
            texts.append(" ".join(words if rnd.random() < 0.5 else [*passage, *words]))
            words[rnd.randrange(len(words))] = f"w{rnd.randrange(3000)}"
    groups = check(spark, [*texts, *texts[:30]], percent)
    assert 12 < len(set(groups)) < len(texts) - 30


def test_many_versions_of_one_text(spark):
    """One center with many small trees; some versions are near to none but a version in another tree."""
    rnd = random.Random(1)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(120):
        words = list(base)
        for at in rnd.sample(range(200), rnd.choice([1, 3, 6])):
            words[at] = f"new{i}-{at}"
        texts.append(" ".join(words))
    assert len(set(check(spark, texts, block=2000))) < 60


def test_no_texts(spark):
    check(spark, [])
    check(spark, [None, ""])
