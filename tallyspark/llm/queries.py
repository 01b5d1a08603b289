"""Jobs over the corpus tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontaminate, html_text, mixture, overlap, periodic, pii, ppm, quality, repeats, simhash, url_rules

#: Pages that are allowed or blocked whatever their words: (verdict, host, path).
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Words that block pages stand together in this share of the labelled URLs at least, which is two of them.
LEAST_LABELLED = 0.02

#: The share of tokens that each language is to have in the mixed corpus.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document; texts within 3 bits of 64 are linked."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def overlapping_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document; texts that share 80 % of their five-word n-grams are linked."""
    found = overlap.near_texts(_table(spark, folder, "documents"), size=5, percent=80)
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with the terms that disclose it, as digests and span lists."""
    found = pii.sanitise(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.stop)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("private", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    base, counts = F.filter("private", lambda x: x.kind != "term"), map(number, pii.KINDS)
    return found.select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("private")).alias("spans")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in 13-word passages of benchmark items, and the items found."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    result = F.col("benchmark")
    return found.select(
        "doc_id",
        result.n_words.alias("n_words"),
        result.n_hit.alias("n_hit"),
        F.size(result["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(result["items"], ","), 256).alias("items_sha256"),
        result.contaminated.alias("contaminated"),
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repeat counts of every document, its perplexity, and whether it is kept."""
    found = quality.quality_rules(_table(spark, folder, "documents"))
    return found.select("doc_id", "quality.*")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked by its URL: by the given rules, else by words that labelled URLs teach.

    The given rules are not learned from: they judge places, whatever words stand there.
    """
    pages, labelled = _table(spark, folder, "pages").select("page_id", "url"), url_rules.labelled_urls(spark)
    found = url_rules.judge_urls(pages, PAGE_RULES, labelled, least_support=LEAST_LABELLED)
    return found.select("page_id", "judged.*")


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to sample each document for the languages to have their shares of all tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labelled = _table(spark, folder, "documents").select("text", F.col("lang").alias("domain"))
    return mixture.mixing_rates(docs, labelled, LANGUAGE_SHARES).select("doc_id", "mix.*")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    tree = html_text.train_block_tree(spark)
    pages = _table(spark, folder, "pages").select("page_id", "url", html_text.main_text(F.col("html"), tree).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document; a seventh of them, by a hash of the id, is not learned from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return ppm.score_texts(docs, held_out).select("doc_id", "lm.*")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    found = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), least=400)
    result = F.col("repeats")
    counts = (result[c].alias(c) for c in ("n_bytes", "n_removed", "n_spans"))
    return found.select("doc_id", *counts, F.sha2(result.kept, 256).alias("kept_sha256"))


def periodic_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of every text that repeat themselves four times or more, the strongest of them, and digests."""
    found = periodic.find_runs(docs.select("doc_id", "text"), least=6, times=4)
    runs = F.col("periodic.runs")
    best = periodic.strongest(runs)
    found = found.select("doc_id", runs.alias("runs"), best.alias("best"), F.col("periodic.collapsed").alias("collapsed"))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x.start, x.length, x.period), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
