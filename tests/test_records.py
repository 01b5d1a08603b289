"""Large files are read by many tasks and give what reading them whole gives."""

import csv
import json
import random

import pytest
from pyspark.sql import functions as F

from tallyspark.sources.papers_json import read_json_arrays
from tallyspark.sources.records import read_records
from tallyspark.sources.sales_files import SALES_CSV_SCHEMA, read_sales_csv

SMALL = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


@pytest.fixture(params=[True, False])
def tiny_splits(spark, request):
    for key, value in SMALL.items() if request.param else ():
        spark.conf.set(key, value)
    yield request.param
    for key in SMALL:
        spark.conf.unset(key)


def field(rnd):
    parts = ["TRAY", ", RED", '"', "\n", "\r\n", "é", "", " ", '",\n"', "\\", "{", "}"]
    return "".join(rnd.choice(parts) for _ in range(rnd.randrange(7)))


def test_csv_records_are_those_of_the_whole_file(spark, scratch, tiny_splits):
    rnd = random.Random(6)
    names = [c.split()[0] for c in SALES_CSV_SCHEMA.split(", ")]
    expected = []
    for number, ending in enumerate(["\n", "\r\n", "\n"]):
        rows = [[field(rnd) if n not in ("invoice_date", "loaded_at") else "2032-01-05T10:00:00" for n in names] for _ in range(80)]
        rows[40][2] = "long, with many lines\n" * 60
        expected += rows
        with open(f"{scratch}/{number}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=ending).writerows([names, *rows])
    if tiny_splits:
        assert spark.read.text(scratch).rdd.getNumPartitions() > 15
    found = [[str(x).replace(" ", "T") if n in ("invoice_date", "loaded_at") else x or "" for n, x in zip(names, r, strict=True)]
             for r in read_sales_csv(spark, scratch).collect()]
    assert sorted(found) == sorted(expected)


@pytest.mark.parametrize("indent", [None, 1])
def test_json_objects_are_those_of_the_whole_file(spark, scratch, tiny_splits, indent):
    rnd = random.Random(7)
    schema = "id int, text string, meta struct<a: string, b: struct<c: string>>, list array<struct<d: string>>"
    expected = []
    for number in range(2):
        rows = [
            {"id": i + 1000 * number, "text": field(rnd), "meta": {"a": '\\"}' * rnd.randrange(3), "b": {"c": field(rnd)}},
             "list": [{"d": field(rnd)} for _ in range(rnd.randrange(3))]}
            for i in range(60)
        ]
        rows[30]["text"] = '} "{' * 300
        expected += rows
        with open(f"{scratch}/{number}.json", "w", encoding="utf-8") as file:
            json.dump(rows, file, indent=indent, ensure_ascii=number == 0)
    with open(f"{scratch}/none.json", "w", encoding="utf-8") as file:
        file.write("[]\n")
    found = [r.asDict(recursive=True) for r in read_json_arrays(spark, scratch, schema).collect()]
    assert sorted(found, key=lambda r: r["id"]) == expected


def test_unfinished_record_is_not_lost(spark, scratch):
    with open(f"{scratch}/a.csv", "w", encoding="utf-8") as file:
        file.write('x,y\n1,"open\n2,3')
    assert [r.record for r in read_records(spark, scratch).orderBy(F.desc("record")).collect()] == ["x,y\n", '1,"open\n2,3\n']
    with open(f"{scratch}/a.csv", "w", encoding="utf-8") as file:
        file.write('[{"id": 1}, {"id": 2')
    with pytest.raises(ValueError, match="ends before"):
        read_json_arrays(spark, scratch, "id int")
