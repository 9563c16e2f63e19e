"""Long fields, odd line ends, interrupted builds and layouts that must not matter."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from incidata.functions.parsing import cast_quantity
from incidata.operators import ordering, timeseries
from incidata.plans import warehouse
from incidata.schema import INCIDENT_FIELDS
from incidata.session import scratch_dir


def test_quantity_is_rounded_once(spark):
    texts = ["0.4999999999999999999", "0.5", "-0.5", "2.50000000000000000001"]
    got = spark.createDataFrame([(t,) for t in texts], "q string").select(cast_quantity(F.col("q"))).collect()
    assert [r[0] for r in got] == [0, 1, -1, 3]


def test_numbering_is_dense_with_extra_columns_and_no_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(200_000).select(F.xxhash64("id").alias("k"), F.rand(1).alias("x"), F.uuid().alias("y"))
        path = scratch_dir(spark, "test-numbering")
        ordering.number_rows(df, [F.col("k")], "n").write.parquet(path)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    stats = spark.read.parquet(path).agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(stats) == (200_000, 1, 200_000)


def test_split_of_an_empty_feature_table_fails(spark):
    with pytest.raises(ValueError, match="need more than 24"):
        timeseries.temporal_split(spark.createDataFrame([], "period int, total long"))


def _staged(spark, year):
    row = (dt.date(year, 5, 1), "05", "A", "05001", "B", "URBAN", "MALE", "KNIFE", "NO DATA", "HOMICIDE", 1)
    return spark.createDataFrame([row], ", ".join(f"{c} {t}" for c, t in zip(INCIDENT_FIELDS, ["date"] + ["string"] * 9 + ["int"])))


def test_interrupted_rebuild_is_not_taken_for_complete(spark, monkeypatch):
    database = "test_interrupted_rebuild"
    location = scratch_dir(spark, "test-warehouse")
    warehouse.warehouse_load(spark, lambda: _staged(spark, 2015), database, location)
    assert warehouse.warehouse_exists(spark, database)

    def stop(*_):
        raise RuntimeError("stopped before the fact")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse.star, "build_fact", stop)
        with pytest.raises(RuntimeError):
            warehouse.warehouse_load(spark, lambda: _staged(spark, 2004), database, location, force=True)
    assert not warehouse.warehouse_exists(spark, database)
    warehouse.warehouse_load(spark, lambda: _staged(spark, 2004), database, location)
    built = warehouse.load_star(spark, database)
    assert [r["year"] for r in built.fact.join(built.dim_time, "time_id").collect()] == [2004]


def test_exponents_count_digits_of_any_length(spark):
    texts = [("0.00000000000000000123e20",), ("1.49999999999999999999999",), ("12e0",), ("0.5",)]
    got = spark.createDataFrame(texts, "t string").select(cast_quantity(F.col("t")))
    assert [r[0] for r in got.collect()] == [123, 1, 12, 1]
