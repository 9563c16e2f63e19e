import os

from pyspark.sql import functions as F

from incidata.operators import cleaning
from incidata.session import scratch_dir
from incidata.streaming import feed

from .conftest import rows


def _land(feed_rows, landing, part, cut):
    half = feed_rows.where(F.col("fetched_at") <= cut) if part == 0 else feed_rows.where(F.col("fetched_at") > cut)
    half.repartition(3).write.mode("append").options(timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", timeZone="UTC").json(landing)


def test_clean_sink_survives_restarts(spark, sf_small):
    feed_rows = spark.read.parquet(os.path.join(sf_small, "incident_feed.parquet"))
    cut = feed_rows.agg(F.percentile_approx("fetched_at", 0.5)).scalar()
    run = scratch_dir(spark, "test-stream")
    landing, sink, ckpt = f"{run}/landing", f"{run}/clean", f"{run}/checkpoint"
    _land(feed_rows, landing, 0, cut)
    feed.start_clean_sink(spark, landing, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(sink).count()
    # Restart with nothing new: no record is written twice.
    feed.start_clean_sink(spark, landing, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    assert spark.read.parquet(sink).count() == first
    _land(feed_rows, landing, 1, cut)
    feed.start_clean_sink(spark, landing, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    got = spark.read.parquet(sink)
    expected = cleaning.clean_incidents(feed_rows, extra=("fetched_at",))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_monthly_totals_count_late_records(spark, sf_small):
    feed_rows = spark.read.parquet(os.path.join(sf_small, "incident_feed.parquet"))
    cut = feed_rows.agg(F.percentile_approx("fetched_at", 0.5)).scalar()
    run = scratch_dir(spark, "test-stream-totals")
    landing, table, ckpt = f"{run}/landing", f"{run}/totals", f"{run}/checkpoint"
    for part in (0, 1):
        _land(feed_rows, landing, part, cut)
        feed.start_totals(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    expected = feed.monthly_totals(cleaning.clean_incidents(feed_rows, extra=("fetched_at",)))
    got = spark.read.parquet(table)
    assert sorted(rows(got)) == sorted(rows(expected))


def test_clean_sink_stopped_mid_stream_then_restarted(spark, sf_small):
    import time

    feed_rows = spark.read.parquet(os.path.join(sf_small, "incident_feed.parquet"))
    run = scratch_dir(spark, "test-stream-stop")
    landing, sink, ckpt = f"{run}/landing", f"{run}/clean", f"{run}/checkpoint"
    feed_rows.repartition(6).write.options(timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", timeZone="UTC").json(landing)
    running = feed.start_clean_sink(
        spark, landing, sink, ckpt, max_files_per_trigger=1, available_now=False, interval="100 milliseconds"
    )
    deadline = time.time() + 60
    while time.time() < deadline and (running.lastProgress is None or running.lastProgress["batchId"] < 1):
        time.sleep(0.1)
    running.stop()
    feed.start_clean_sink(spark, landing, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    got = spark.read.parquet(sink)
    expected = cleaning.clean_incidents(feed_rows, extra=("fetched_at",))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_every_line_is_either_clean_or_rejected_with_a_reason(spark):
    run = scratch_dir(spark, "test-stream-rejects")
    lines = [  # made-up lines, some damaged
        '{"event_date": "2024-01-01", "quantity": "2", "fetched_at": "2024-01-02T00:00:00Z"}',
        '{"event_date": "2024-01-02", "fetched_at": "no time"}',
        '{"event_date": "2024-01-03", "quan',
        "not json",
        '{"event_date": "2013-02-30", "region": "X"}',
        '{"region": "Y"}',
    ]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{run}/landing")
    for start, name in ((feed.start_clean_sink, "clean"), (feed.start_rejects_sink, "rejects")):
        start(spark, f"{run}/landing", f"{run}/{name}", f"{run}/{name}-checkpoint").awaitTermination()
    kept = sorted(str(r.event_date) for r in spark.read.parquet(f"{run}/clean").collect())
    assert kept == ["2024-01-01", "2024-01-02"]
    rejects = sorted((r.reason, r.line) for r in spark.read.parquet(f"{run}/rejects").collect())
    assert rejects == [
        ("invalid date", '{"event_date":"2013-02-30","region":"X"}'),
        ("malformed line", lines[3]),
        ("malformed line", lines[2]),
        ("missing date", '{"region":"Y"}'),
    ]
