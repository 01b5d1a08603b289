import random

import pytest
import xxhash

from tallyspark.llm.graph import components, roots
from tallyspark.llm.simhash import near_duplicates, near_links


def groups_of(nodes, links):
    """The smallest node that each node reaches, by joining groups link by link."""
    root = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    return root


def near_pairs(prints, most):
    return [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= most]


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_of_a_random_graph(spark):
    rnd = random.Random(5)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(190)] + [(i, i + 1) for i in range(400, 460)]
    table = spark.createDataFrame([*links, (7, None), (None, None)], "a long, b long")
    expected = groups_of({n for x in links for n in x}, links)
    found = {r.node: r.root for r in components(table).collect()}
    assert found == {n: r for n, r in expected.items() if any(n in x and x[0] != x[1] for x in links)}


def test_roots_of_deep_and_flat_trees(spark):
    parents = [(i, i - 1) for i in range(1, 70)] + [(100 + i, 99) for i in range(30)] + [(200, 129)]
    found = {r.node: r.root for r in roots(spark.createDataFrame(parents, "message long, answers long")).collect()}
    assert found == {n: 0 if n < 99 else 99 for n, _ in parents}


@pytest.mark.parametrize("most", [1, 2, 3, 5])
def test_links_connect_what_all_pairs_connect(spark, most):
    rnd = random.Random(most)
    prints = {0, -1}
    for _ in range(12):
        center = rnd.getrandbits(64) - (1 << 63)
        prints |= {center ^ sum(1 << rnd.randrange(63) for _ in range(rnd.randrange(5))) for _ in range(25)}
    table = spark.createDataFrame([(x,) for x in prints], "fp long")
    found = [(r.a, r.b) for r in near_links(table, most).collect()]
    pairs = near_pairs(prints, most)
    assert {tuple(sorted(x)) for x in found} <= set(pairs)
    assert groups_of(prints, found) == groups_of(prints, pairs)


def test_groups_match_comparing_all_texts(spark):
    rnd = random.Random(2)
    texts = [None, "", "  \n", "one", "One", "one two", "ÉTÉ été", "one two"]
    for _ in range(8):
        words = [f"w{rnd.randrange(400)}" for _ in range(90)]
        for _ in range(6):
            texts.append(" ".join(words))
            words[rnd.randrange(90)] = "Changed"
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, *texts[:9]])], "doc_id long, text string, fingerprint string")
    prints = {i: plain_fingerprint(t) for i, t in enumerate([*texts, *texts[:9]])}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 3]
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    expected = groups_of(prints, links)
    assert found == {i: (prints[i], expected[i]) for i in prints}
    assert len(set(expected.values())) < len(texts) - 5


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
