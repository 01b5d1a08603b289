import random
from itertools import combinations

from pyspark.sql import functions as F

from tallyspark.llm.queries import LEAST_LABELLED
from tallyspark.llm.url_rules import judge_urls, labelled_urls, mine_rules

RULES = [("allow", "org", "/"), ("block", "a.org", "/x/"), ("allow", "a.org", "/x/ok"), ("block", "net", "/de/")]


def labelled(spark):
    rows = [(f"http://h{i}.com/casino/win/{i}", True) for i in range(20)] + [(f"http://h{i}.com/news/win/{i}", False) for i in range(60)]
    return spark.createDataFrame([*rows, (None, True), ("http://h.com/casino", None)], "url string, blocked boolean")


def judged(spark, urls):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = judge_urls(pages, RULES, labelled(spark), least_support=0.05)
    assert found.columns == ["page_id", "url", "host", "judged"]
    return [tuple(r.judged) for r in found.orderBy("page_id").collect()]


def test_longest_rule_wins_and_hosts_match_whole_labels(spark):
    urls = ["http://A.org/x/1?q", "http://b.a.org/x/ok#t", "https://aorg/x/", "http://ba.org/x/", "http://a.org", "http://n.net/de/", None, "a.org/x/"]
    assert judged(spark, urls) == [
        ("a.org", "/x/1", "a.org/x/", "block"),
        ("b.a.org", "/x/ok", "a.org/x/ok", "allow"),
        ("aorg", "/x/", None, "allow"),
        ("ba.org", "/x/", "org/", "allow"),
        ("a.org", "", None, "allow"),
        ("n.net", "/de/", "net/de/", "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]


def test_learned_words_block_other_hosts(spark):
    urls = ["http://new.io/casino/7", "http://new.io/win/7", "http://new.io/news", "http://new.io/casino/7"]
    assert [x[3] for x in judged(spark, urls)] == ["block", "allow", "allow", "block"]


def test_without_labels_or_pages(spark):
    pages = spark.createDataFrame([("http://new.io/casino",)], "url string")
    none = labelled(spark).limit(0)
    assert judge_urls(pages, RULES, none).first().judged.verdict == "allow"
    assert judge_urls(pages.where(F.lit(False)), RULES, labelled(spark)).count() == 0


def plain_rules(rows, least_support, least_confidence):
    """Every set of words that is frequent with the label and predicts it, unless a part of it does as well."""
    sets = {c for words, _ in rows for n in range(1, len(words) + 1) for c in combinations(sorted(words), n)}
    found = {}
    for words in sets:
        labels = [blocked for other, blocked in rows if other.issuperset(words)]
        if sum(labels) >= least_support * len(rows) and sum(labels) / len(labels) >= least_confidence:
            found[words] = sum(labels) / len(labels)
    return {w: c for w, c in found.items() if not any(set(v) < set(w) and d >= c for v, d in found.items())}


def test_mined_sets_match_a_plain_version(spark):
    rnd = random.Random(8)
    rows = []
    for _ in range(80):
        words = set(rnd.sample(["casino", "free", "win", "news", "de", "shop", "bets"], rnd.randrange(1, 5)))
        rows.append((words, "casino" in words or {"free", "bets"} <= words or rnd.random() < 0.1))
    urls = spark.createDataFrame([("http://" + "/".join(w), b) for w, b in rows], "url string, blocked boolean")
    found = {tuple(r.words): r.confidence for r in mine_rules(urls, 0.05, 0.8).collect()}
    assert found == plain_rules(rows, 0.05, 0.8)
    assert ("casino",) in found and ("bets", "free") in found


def test_listed_urls_teach_words_but_no_places(spark):
    """The URLs are made up for the test."""
    bad = ["http://m.casino-x.net/en/7.html", "https://www.free-bets.io/de/?page=2", "http://blog.adult-x.net/fr/1", "http://ads-track.io/es/3"]
    good = [f"http://{h}.net/{x}/1.html?utm_source=feed&ref=x#top" for h in ("www.free", "m.track", "blog.win") for x in ("de", "en", "es", "fr")]
    pages = spark.createDataFrame([(u,) for u in bad + good], "url string")
    found = judge_urls(pages, [], labelled_urls(spark), least_support=LEAST_LABELLED)
    assert {r.url for r in found.where("judged.verdict = 'block'").collect()} == set(bad)
