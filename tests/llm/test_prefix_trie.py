import hashlib
import random

import numpy as np
import pytest

from tallyspark.llm.prefix_trie import Parentheses, conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def plain_trie(conversations):
    """Every node from a dictionary of prefixes."""
    paths = [(i, tuple((r or "", t or "") for r, t in turns or [])) for i, turns in conversations]
    members = {}
    for i, path in paths:
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(i)
    named = {p: min((i for i in ids if i is not None), default=None) for p, ids in members.items()}
    rows, inner = [], {p[:-1] for p in members if p}
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(map(str, sorted(i for i, p in paths if p == prefix and i is not None)))
        rows.append((
            named[prefix], len(prefix), named[prefix[:-1]] if prefix else None, len(ids),
            sum(len(p) == len(prefix) + 1 for p in below), sum(p not in inner for p in below), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


def nodes(spark, conversations, **options):
    table = spark.createDataFrame([(i, t, "mine") for i, t in conversations], SCHEMA)
    return sorted((tuple(r[c] for c in COLUMNS) for r in conversation_trie(table, **options).collect()), key=repr)


def test_every_open_parenthesis_finds_its_close():
    rnd = random.Random(3)
    for _ in range(50):
        opens, depth = [True], 1
        while depth:
            opens.append(depth < 9 and len(opens) < 300 and rnd.random() < 0.55)
            depth += 1 if opens[-1] else -1
        stack, close = [], {}
        for at, is_open in enumerate(opens):
            if is_open:
                stack.append(at)
            else:
                close[stack.pop()] = at
        places = np.flatnonzero(opens)
        assert Parentheses(np.array(opens)).find_close(places).tolist() == [close[p] for p in places.tolist()]


@pytest.mark.parametrize("shard", [1, 40, 1 << 20])
def test_nodes_match_a_dictionary_of_prefixes(spark, shard):
    """Turns made up for the test; many conversations begin alike or are equal."""
    rnd = random.Random(shard)
    start = [("user", "Hello é")]
    conversations = [(i, start + [(rnd.choice("ua"), rnd.choice(["x", "yy"])) for _ in range(rnd.randrange(5))]) for i in range(120)]
    conversations += [(1000 + i, start * 3) for i in range(60)]
    conversations += [(200, []), (201, None), (202, [(None, None)]), (203, [("", "")]), (None, start), (7, start), (7, start)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    try:
        assert nodes(spark, conversations, shard=shard) == plain_trie(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_very_long_conversation(spark):
    """A chain of made-up turns, begun by a second conversation too."""
    long = [("user", str(i % 7)) for i in range(3000)]
    found = nodes(spark, [(1, long), (2, long[:1500])])
    assert len(found) == 3001
    assert {r[3] for r in found if r[1] <= 1500} == {2}
    assert next(r for r in found if r[1] == 0)[4:7] == (1, 1, 1500)


def test_no_conversations(spark):
    assert nodes(spark, []) == []
    assert nodes(spark, [(5, None)]) == plain_trie([(5, None)])
