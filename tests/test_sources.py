import datetime as dt
import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from incidata.schema import FEED_SCHEMA
from incidata.session import scratch_dir
from incidata.sources.json_arrays import in_even_parts, read_json_arrays, write_json_arrays

from .conftest import rows


def test_json_array_round_trip(spark):
    # Invented feed records, including nulls, quotes and a non-ASCII name.
    data = [
        ("2024-01-07T00:00:00.000", "05", "NÓRTE", None, 'EL "X"', "URBAN", None, "BLADE", "A, B", None, "1",
         dt.datetime(2024, 1, 8, 10, 0, 0, 123456)),
        (None, None, None, None, None, None, None, None, None, None, None, dt.datetime(2024, 1, 9)),
    ] * 3
    df = spark.createDataFrame(data, FEED_SCHEMA)
    path = scratch_dir(spark, "test-json")
    write_json_arrays(df, path, file_key=F.dayofmonth("fetched_at"), order_by=[F.col("fetched_at")])
    back = read_json_arrays(spark, path, FEED_SCHEMA)
    assert sorted(map(str, rows(back))) == sorted(map(str, data))
    texts = [r.value for r in spark.read.text(path, wholetext=True).collect()]
    assert len(texts) == 2
    assert all(t.startswith("[") and t.rstrip().endswith("]") for t in texts)


def test_json_reader_rejects_non_array(spark):
    path = scratch_dir(spark, "test-json-bad")
    spark.createDataFrame([('{"event_date": "2024-01-01"}',)], "value string").coalesce(1).write.text(path)
    with pytest.raises(Exception, match="not an array"):
        read_json_arrays(spark, path, FEED_SCHEMA).collect()


@pytest.fixture
def tiny_splits(spark):
    """Files are cut every 60 bytes, as large ones are every 128 MB."""
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "60")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def land(spark, *texts):
    """A folder with one file for each text, byte for byte."""
    path = scratch_dir(spark, "test-json-land")
    folder = Path(path.removeprefix("file:"))
    folder.mkdir(parents=True)
    for i, text in enumerate(texts):
        (folder / f"{i}.json").write_text(text, encoding="utf-8")
    return path


# Made-up texts with the characters that JSON and the reader treat specially.
ODD_TEXTS = ["", "plain", "a } b", "},{", '"}', "\\", 'x\\"}{', "[", "]", "Ñ\n}", '{"id": 7}', "}]"]


@pytest.mark.parametrize("indent", [None, 2])
def test_one_array_is_read_by_many_tasks(spark, tiny_splits, indent):
    records = [{"id": i, "note": f"note {i}, ] and ["} for i in range(200)]
    df = read_json_arrays(spark, land(spark, json.dumps(records, indent=indent)), "id int, note string")
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 3 and max(sizes) < 100
    assert sorted(rows(df)) == [(r["id"], r["note"]) for r in records]


@pytest.mark.parametrize("indent", [None, 1])
def test_braces_in_texts_and_nested_objects(spark, tiny_splits, indent):
    records = [
        {"id": i, "note": ODD_TEXTS[i % 12] + ODD_TEXTS[i // 12], "inner": {"k": ODD_TEXTS[-1 - i % 12], "more": [{"n": i}, {}]}}
        for i in range(144)
    ]
    flat = [{"id": 1000 + i} for i in range(9)]
    path = land(spark, json.dumps(records, indent=indent), json.dumps(flat), "[]", " [ ]\n", json.dumps([{}]))
    df = read_json_arrays(spark, path, "id int, note string, inner struct<k: string, more: array<struct<n: int>>>")
    got = {r.id: r for r in df.collect()}
    assert df.count() == len(records) + len(flat) + 1
    assert got.keys() == {*range(144), *range(1000, 1009), None}
    for r in records:
        assert got[r["id"]].note == r["note"] and got[r["id"]].inner.k == r["inner"]["k"]
        assert [m.n for m in got[r["id"]].inner.more] == [r["id"], None]


@pytest.mark.parametrize(
    "text", [" \n", '{"id": 1}', '[{"id": 1}', '[{"id": 1},', '[{"id": 1}, 5]', "[5]", '[5, {"id": 1}]', '[{"id": 1}, {"id": 2]', '[{"id": 1}[{"id": 2}]'])
def test_damaged_arrays_are_refused(spark, text):
    with pytest.raises(Exception):
        read_json_arrays(spark, land(spark, '[{"id": 0}]', text), "id int").collect()


def test_json_arrays_keyed_by_column(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 1, None)], "report string, position int, v string")
    path = scratch_dir(spark, "test-json-keyed")
    write_json_arrays(df, path, file_key="report", order_by=[F.col("position")])
    texts = {r.value for r in spark.read.text(path, wholetext=True).collect()}
    assert texts == {'[{"position":1,"v":"y"}\n,{"position":2,"v":"x"}]\n', '[{"position":1}]\n'}


def test_blank_json_file_fails_the_load(spark):
    path = scratch_dir(spark, "test-json-blank")
    # Made-up landed files: one blank, one with a two-record array.
    spark.createDataFrame([("  \n",), ('[{"zone": "URBAN"}, {"zone": null}]',)], "value string").repartition(2).write.text(path)
    with pytest.raises(Exception, match="not an array"):
        read_json_arrays(spark, path, FEED_SCHEMA).collect()


def test_given_tasks_share_the_files_of_json_arrays(spark, tmp_path):
    rows = spark.range(4_000).selectExpr("id % 40 AS page", "cast(id AS string) AS event_date")
    write_json_arrays(rows, str(tmp_path / "pages"), file_key="page", tasks=20)
    writers = {f.name.split("-")[1] for f in (tmp_path / "pages").glob("_file=*/part-*")}
    assert len(writers) > 8
    found = read_json_arrays(spark, str(tmp_path / "pages"), FEED_SCHEMA)
    assert sorted(int(r.event_date) for r in found.select("event_date").collect()) == list(range(4_000))


def test_rows_of_a_compressed_table_are_dealt_in_even_parts(spark, tmp_path):
    # One repeated text compresses to almost nothing, so that its file is a single small task.
    rows = spark.range(0, 40_000, 1, 1).selectExpr("id", "repeat('x', 1000) AS text")
    rows.write.parquet(str(tmp_path / "rows"))
    table = spark.read.parquet(str(tmp_path / "rows"))
    parts = in_even_parts(table, 1_000_000)
    held = [r.n for r in parts.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert table.rdd.getNumPartitions() == 1 and sum(held) == 40_000 and max(held) <= 10_000
