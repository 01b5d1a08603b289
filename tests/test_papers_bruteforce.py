"""Paper jobs on the sf0.01 tables against a brute-force Python version."""

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from tallyspark.plans import papers as jobs

WS = r"[\p{Z}\t-\r\x1c-\x1f\x85]"


def _terms(text, stops):
    s = (text or "").lower()
    s = regex.sub(rf"^{WS}+|{WS}+$", "", s).replace("-", " ")
    s = regex.sub(rf"[^\p{{L}}\p{{N}}_{WS[1:-1]}]", "", s)
    toks = [t for t in regex.split(rf"{WS}+", s) if t and t not in stops]
    toks = [t for t in toks if len(t) >= 2]
    return Counter(toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])])


@pytest.fixture(scope="module")
def tables(data_root):
    d = os.path.join(data_root, "sf0.01")
    papers = pq.read_table(f"{d}/papers.parquet", columns=["id", "summary"]).to_pylist()
    queries = pq.read_table(f"{d}/paper_queries.parquet").to_pylist()
    stops = {r["word"] for r in pq.read_table(f"{d}/stop_words.parquet").to_pylist() if r["lang"] == "en"}
    return d, papers, queries, stops


def _lower_ok(text):
    # Per-character lowering differs from str.lower() only on capital sigma.
    return "Σ" not in (text or "")


def test_paper_terms_and_norms(spark, tables):
    d, papers, _, stops = tables
    want = Counter()
    norms = Counter()
    for p in papers:
        if not _lower_ok(p["summary"]):
            continue
        c = _terms(p["summary"], stops)
        for t, n in c.items():
            want[(p["id"], t, n)] += 1
        norms[(p["id"], sum(n * n for n in c.values()))] += 1
    skip = {p["id"] for p in papers if not _lower_ok(p["summary"])}
    got = Counter((r.id, r.term, r.tf) for r in jobs.paper_terms(spark, d).collect() if r.id not in skip)
    assert got == want
    got_norms = Counter((r.id, r.norm_sq) for r in jobs.paper_vector_norms(spark, d).collect() if r.id not in skip)
    assert got_norms == norms


def test_similar_papers_per_query(spark, tables):
    d, papers, queries, stops = tables
    got = {}
    for r in jobs.similar_papers_per_query_unstemmed(spark, d).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    vecs = [(p["id"], _terms(p["summary"], stops)) for p in papers]
    for q in queries:
        qv = _terms(q["query_text"], stops)
        qn = math.sqrt(sum(v * v for v in qv.values()))
        scored = []
        for pid, pv in vecs:
            pn = math.sqrt(sum(v * v for v in pv.values()))
            dot = sum(n * qv.get(t, 0) for t, n in pv.items())
            scored.append((-(round(dot / (pn * qn), 12) if pn and qn else -1.0), pid))
        scored.sort()
        mine = sorted(got[q["query_id"]])
        assert [r[0] for r in mine] == list(range(1, 11))
        assert [(round(-s, 9), pid) for s, pid in scored[:10]] == [(round(sc, 9), pid) for _, pid, sc in mine]
