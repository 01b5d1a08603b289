import random

import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_the_columns(spark, tmp_path):
    """All texts are made up for the test."""
    parts = ["sto", "ver", "mal", "ten", "dor", "hin", "bel", "ras", "qui", "non"]
    words = [a + b + c for a in parts for b in parts for c in ("e", "a", "in")]

    def text(number):
        return " ".join(random.Random(number).sample(words, 60))

    rows = [(i, text(i), "en", "s", 0) for i in range(5)]
    rows += [(20, rows[1][1], "en", "s", 0), (21, "too short", "en", "s", 0), (22, None, None, None, None)]
    passage = " ".join(f"answer{i}" for i in range(20))
    rows += [(23, f"{text(9)} {passage}", "en", "s", 0), (24, f"{text(12)} write to jo@ex.org", "en", "s", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) in ({0, 1, 2, 3, 4, 24}, {0, 20, 2, 3, 4, 24})
    assert found[24].text.endswith("write to <EMAIL>") and found[24].n_chars == len(found[24].text)
    assert all(r.rate > 0 for r in found.values())


def test_an_empty_table_gives_an_empty_corpus(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, extra string"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.count() == 0 and "extra" in found.columns
