import random
from collections import Counter

import numpy as np
import pytest

from tallyspark.llm import repeats


def plain(texts, least):
    data = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + least] for t in data for i in range(len(t) - least + 1))
    for text in data:
        covered = bytearray(len(text))
        for i in range(len(text) - least + 1):
            if starts[text[i : i + least]] > 1:
                covered[i : i + least] = b"\1" * least
        runs = sum(1 for i, c in enumerate(covered) if c and not (i and covered[i - 1]))
        yield len(text), sum(covered), runs, bytes(b for b, c in zip(text, covered, strict=True) if not c)


@pytest.mark.parametrize("chunk", [repeats.CHUNK, 1500])
def test_removed_bytes_match_a_plain_search(spark, monkeypatch, chunk):
    """A small chunk spreads marks over several suffix arrays."""
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    rnd = random.Random(1)
    text = lambda n: " ".join(rnd.choice(["ab", "the", "of", "longer", "é"]) + str(rnd.randrange(50)) for _ in range(n))
    shared = [text(60) for _ in range(5)]
    texts = [None, "", "a" * 3000, "ab" * 900, "a" * 99]
    texts += [text(rnd.randrange(80)) + rnd.choice(shared)[rnd.randrange(90) :] + text(rnd.randrange(120)) for _ in range(60)]
    texts += texts[10:14]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, mark int")
    found = repeats.remove_repeats(docs.repartition(3), least=100)
    assert found.columns == ["doc_id", "mark", "repeats"]
    got = {r.doc_id: (*r.repeats[:3], bytes(r.repeats.kept)) for r in found.collect()}
    assert got == dict(enumerate(plain(texts, 100)))


def test_groups_hold_all_occurrences_of_a_repeat():
    core = bytes(range(65, 105))
    pieces = [b"xx" + core + b"yy", b"z" + core + b"q", b"ww" + core + b"yy"]
    (piece, place, length), _ = repeats.repeats_in(pieces, np.array([5, 5, 5]), 40)
    found = sorted(zip(piece.tolist(), place.tolist(), length.tolist(), strict=True))
    assert found == [(0, 2, 42), (1, 1, 40), (2, 2, 42)]


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_overlapping_repeats_are_one_run():
    found = repeats.runs(np.array([1, 0, 0, 1]), np.array([0, 5, 3, 20]), np.array([9, 4, 4, 2]))
    assert [x.tolist() for x in found] == [[0, 1, 1], [3, 0, 20], [9, 9, 22]]
    none = np.array([], np.int64)
    assert [len(x) for x in repeats.runs(none, none, none)] == [0, 0, 0]


@pytest.mark.parametrize("least", [512, 513, 1500])
def test_long_strings_that_begin_at_different_places(spark, least):
    rnd = random.Random(least)
    text = lambda n: "".join(rnd.choice("abcd ") for _ in range(n))
    shared, close = text(least + 40), text(least - 1)
    texts = [text(700) + shared + text(90), text(31) + shared[3:] + text(900), close + text(50), text(9) + close]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.repeats for r in repeats.remove_repeats(docs, least=least).collect()}
    assert [(found[i].n_removed, found[i].n_spans) for i in range(4)] == [plain_counts(t, texts, least) for t in texts]
    assert found[0].n_removed > least and not found[2].n_removed


def plain_counts(text, texts, least):
    starts = Counter(t[i : i + least] for t in texts for i in range(len(t) - least + 1))
    covered = {j for i in range(len(text) - least + 1) if starts[text[i : i + least]] > 1 for j in range(i, i + least)}
    return len(covered), sum(j - 1 not in covered for j in covered)


def test_copies_that_part_after_over_512_bytes():
    rng = random.Random(11)
    # Texts made up for the test: two share 700 bytes, a third between them only the first 520.
    shared = "".join(rng.choices("abcdefghij", k=700))
    pieces = [f"{x}".encode() for x in (shared + "x", shared[:520] + "z" * 181, shared + "y")]
    found, _ = repeats.repeats_in(pieces, np.full(3, 301), 400)
    piece, start, stop = repeats.runs(*found)
    assert list(zip(piece.tolist(), start.tolist(), stop.tolist(), strict=True)) == [(0, 0, 700), (1, 0, 520), (2, 0, 700)]
