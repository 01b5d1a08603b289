"""Turns the documents table into a training corpus, stage by stage.

Each stage takes (spark, docs, folder), where docs are the documents that the
stage before it kept, and returns those it keeps.  run() writes every stage's
result to the shared checkpoint folder and reads it again for the next.

Null and empty texts fail the quality rules and go; nulls in other columns do
no harm.  An empty table gives an empty corpus.  Columns that documents have
besides their usual ones are kept by all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.decontaminate import contamination
from tallyspark.llm.mixture import mixing_rates
from tallyspark.llm.pii import sanitise
from tallyspark.llm.quality import quality_rules
from tallyspark.llm.queries import LANGUAGE_SHARES
from tallyspark.llm.simhash import near_duplicates
from tallyspark.operators.joins import bounded_broadcast
from tallyspark.operators.similarity import with_row_identity
from tallyspark.session import materialize, work_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality_rules(docs).where("quality.kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates.

    Rows go by their place in the files for this, as ids may be missing or repeated.
    """
    placed = with_row_identity(docs)
    groups = near_duplicates(placed, id_col="_row", shingle=3, max_distance=3)
    copies = materialize(groups.where("_row != component_id").select("_row"))
    return placed.join(bounded_broadcast(copies), "_row", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination(docs, items).where("not benchmark.contaminated").select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts."""
    clean = sanitise(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return clean.select(docs.columns)


def set_sampling_rates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds ``rate``: how often to sample each document for languages to have their shares."""
    labelled = docs.select("text", F.col("lang").alias("domain"))
    mixed = mixing_rates(docs, labelled, LANGUAGE_SHARES, keep_text=True)
    return mixed.select(*docs.columns, "mix.n_tokens", "mix.rate")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", remove_personal_data),
    ("mixing to target weights", set_sampling_rates),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus made of ``documents`` in ``folder``, with a sampling rate for each text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    made = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{made}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
