"""Streaming jobs: results equal the batch jobs across batches and restarts."""

import os

from pyspark.sql import functions as F

from tallyspark.operators import keywords as kw
from tallyspark.operators import sales
from tallyspark.sources.sales_files import write_sales_jsonl
from tallyspark.sources.tables import read_table
from tallyspark.streaming import keywords as kw_stream
from tallyspark.streaming import sales as sales_stream


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_title_keywords_stream_resumes_without_double_counting(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    titles = read_table(spark, d, "titles")
    stops = kw.stop_word_union(read_table(spark, d, "stop_words"))
    src, counts, ckpt = (os.path.join(scratch, n) for n in ("src", "counts", "ckpt"))
    first, second = titles.filter(F.col("tconst") < "tt00000100"), titles.filter(F.col("tconst") >= "tt00000100")
    for part in (first, second, None):
        if part is not None:
            part.repartition(3).write.mode("append").parquet(src)
        _run(kw_stream.start_title_keyword_counts(spark, src, stops, counts, ckpt, max_files_per_trigger=1))
    got = [tuple(r) for r in kw_stream.top_keywords_from_counts(spark, counts).collect()]
    want = [tuple(r) for r in kw.top_keywords(kw.title_keyword_counts(titles, stops)).collect()]
    assert got == want


def test_sales_streams_equal_batch(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, d, "retail_lines")
    src, table, totals, c1, c2 = (os.path.join(scratch, n) for n in ("src", "table", "totals", "c1", "c2"))
    mid = lines.select(F.expr("percentile_approx(unix_micros(cast(loaded_at as timestamp)), 0.5)")).first()[0]
    t = F.expr("unix_micros(cast(loaded_at as timestamp))")
    for part in (lines.filter(t < mid), lines.filter(t >= mid)):
        write_sales_jsonl(part, src, mode="append")
        _run(sales_stream.start_ingest(spark, src, table, c1, max_files_per_trigger=1))
        _run(sales_stream.start_customer_totals(spark, src, totals, c2, max_files_per_trigger=1))
    ingested = sales_stream.read_ingested(spark, table)
    batch = sales.typed_lines(sales.check_lines(lines))
    assert ingested.exceptAll(batch).count() == 0 and batch.exceptAll(ingested).count() == 0
    got = sorted(tuple(r) for r in sales_stream.top_buyers_from_totals(spark, totals).collect())
    want = sorted(tuple(r) for r in sales.top_buyers(sales.customer_lines(sales.check_lines(lines))).collect())
    assert got == want


def test_delivered_lines_take_less_room_than_their_text(spark, scratch):
    # Made-up sales lines.
    columns = ", ".join(f"{c} string" for c in ("invoice", "stock_code", "description", "quantity", "price", "customer_id", "country", "period"))
    rows = [(str(i), "A1", "RED BOX" if i % 2 else "", "2", "1.50", None, "France", "2031-32") for i in range(2000)]
    times = [F.lit("2031-12-01 00:07:00").cast("timestamp_ntz").alias(c) for c in ("invoice_date", "loaded_at")]
    lines = spark.createDataFrame(rows, columns).select("*", *times).coalesce(1)
    write_sales_jsonl(lines, f"{scratch}/lines")
    written = sum(os.path.getsize(f"{scratch}/lines/{f}") for f in os.listdir(f"{scratch}/lines") if f.startswith("part-"))
    assert written < sum(len("".join(filter(None, r))) for r in rows)
    read = sales_stream.read_sales_stream(spark, f"{scratch}/lines").writeStream.format("memory").queryName("delivered_lines").trigger(availableNow=True).start()
    read.awaitTermination()
    assert sorted(spark.table("delivered_lines").select("invoice", "description").collect()) == sorted((r[0], r[2]) for r in rows)
