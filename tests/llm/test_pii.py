import random
import re

from tallyspark.llm.pii import sanitise

# All addresses and numbers here are made up for the tests.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(x) <= 255 for x in value.split(".")),
        "card": lambda: 12 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def plain(text):
    found = [
        (m.start(), rank, kind, m.end())
        for rank, (kind, pattern) in enumerate(KINDS.items())
        for m in re.finditer(pattern, text or "")
        if is_valid(kind, m[0])
    ]
    return [f"{kind}:{start}:{stop}" for start, _, kind, stop in sorted(found)]


def spans_of(row):
    return [f"{x.kind}:{x.start}:{x.stop}" for x in row.private if x.kind != "term"]


def test_finds_match_the_plain_patterns(spark):
    rnd = random.Random(8)
    parts = [
        "a.b@c.de", "x@y", "@z.com", "_d@e.f", "a@b.c_d@e.f", "1.2.3.4.5", "300.1.1.1", "010.0.0.255", "4111 1111 1111 1111",
        "4111-1111 1111-1112", "+1 (555) 010-9999", "+49", "7", " ", "-", ".", "é", "ß\n", "😀", "word", "12345", "+",
    ]
    texts = [None, "", *parts, "1 " * 30000, "x" * 50000, "9" * 50000, "a.b" * 20000 + "@c.d"]
    texts += ["".join(rnd.choice(parts) for _ in range(rnd.randrange(2, 25))) for _ in range(300)]
    docs = spark.createDataFrame([(i % 290 or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = sanitise(docs.union(docs.limit(5)))
    assert found.columns == ["doc_id", "text", "spans", "private"]
    got = sorted((str(r.doc_id), spans_of(r)) for r in found.collect())
    expected = [(str(i % 290 or None), plain(t)) for i, t in enumerate(texts)]
    assert got == sorted(expected + expected[:5])


def test_personal_data_is_replaced_and_the_rest_stays(spark):
    text = "é Mail jo@ex.org, call +1 (555) 010-9999 from 10.0.0.1!"
    docs = spark.createDataFrame([(1, text), (2, "nothing"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert found == {1: "é Mail <EMAIL>, call <PHONE> from <IP>!", 2: "nothing", 3: None}


def test_terms_that_occur_only_with_one_person_are_removed(spark):
    rnd = random.Random(2)
    common = lambda: " ".join(rnd.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(3))
    rows = [(i, f"{common()} Zanzibari {common()} zed@ex.org, {common()} end") for i in range(8)]
    rows += [(i, f"{common()} {common()} u{i}@ex.org {common()}") for i in range(10, 60)]
    found = {r.doc_id: r for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Zanzibari" not in found[i].text and "<EMAIL>" in found[i].text for i in range(8))
    assert {x.kind for i in range(10, 60) for x in found[i].private} == {"email"}


def test_terms_of_values_seen_twice_are_judged(spark):
    rows = [(1, "Then Zanzibari wrote to zed@ex.org again"), (2, "Ask zed@ex.org, says Zanzibari there")]
    rows += [(i, f"Then ask u{i}@ex.org again, says someone there who wrote") for i in range(10, 60)]
    found = {r.doc_id: r.text for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == "Then <NAME> wrote to <EMAIL> again"
    assert found[2] == "Ask <EMAIL>, says <NAME> there"


def test_disclosing_terms_are_replaced_wherever_they_occur(spark):
    rnd = random.Random(5)
    common = lambda n: " ".join(rnd.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(n))
    rows = [(i, f"Zanzibari {common(60)} zed@ex.org {common(60)}") for i in range(6)]
    rows += [(6, f"{common(9)} Zanzibari")] + [(i, f"{common(60)} u{i}@ex.org {common(60)}") for i in range(10, 90)]
    found = {r.doc_id: r.text for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].startswith("<NAME> ") for i in range(6))
    assert found[6] == rows[6][1].replace("Zanzibari", "<NAME>")
    assert all("alpha" in found[i] for i in range(10, 90))


def test_words_of_copies_are_no_evidence(spark):
    rows = [(i, "Zanzibari people write to zed@ex.org every day") for i in range(20)]
    found = sanitise(spark.createDataFrame(rows, "doc_id long, text string")).first()
    assert found.text == "Zanzibari people write to <EMAIL> every day"


def test_versions_of_texts_keep_their_words(spark):
    """Texts in six versions each, a fifth of the words changed; one name goes with an address in several of them."""
    rnd = random.Random(9)
    vocabulary = ["".join(rnd.choice(["ta", "ri", "mo", "ku", "shen", "del"]) for _ in range(rnd.choice([2, 3, 4, 5]))) for _ in range(3000)]
    draw = lambda n: [vocabulary[int(3000 * rnd.random() ** 3)] for _ in range(n)]
    rows = []
    for family in range(60):
        words = draw(80)
        for _ in range(6):
            version = [w if rnd.random() < 0.8 else draw(1)[0] for w in words]
            if family < 3:
                version[10:10] = ["Zanzibari"]
                version[40:40] = ["zed@ex.org"]
            elif family < 12:
                version[40:40] = [f"u{family}@ex.org"]
            rows.append((len(rows), " ".join(version)))
    found = {r.doc_id: r.text for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Zanzibari" not in found[i] for i in range(18))
    clean = range(72, 360)
    assert sum(found[i] == rows[i][1] for i in clean) >= 0.95 * len(clean)
    words = [w for i in range(18, 72) for w in found[i].split()]
    assert words.count("<EMAIL>") == 54
    assert words.count("<WORD>") < 0.02 * len(words)


def test_no_documents(spark):
    assert sanitise(spark.createDataFrame([], "doc_id long, text string")).count() == 0
