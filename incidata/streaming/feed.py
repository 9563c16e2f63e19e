"""Continuous cleaning and totals of the record feed.

Feed records land as files of JSON objects (one per line).  A file-source
stream reads them with the fixed feed schema, cleans each record with the
same rules as the batch loads, and either appends the clean rows to a
Parquet table or keeps running totals.

Exactly-once: the Parquet sink records every committed batch in its own
metadata log next to the stream's checkpoint of source offsets, so a stream
stopped at any point and restarted from its checkpoint neither loses nor
repeats a record.  Totals are streaming aggregations whose state lives in
the checkpoint; no watermark is set because a record fetched years after
its event must still count in its event month.  The state holds one row per
(month) or (region, year), which the calendar bounds.  Each batch writes the
complete, current totals, so re-running a batch after a failure rewrites the
same table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from incidata.functions.parsing import parse_event_date
from incidata.operators import cleaning
from incidata.schema import FEED_SCHEMA

MALFORMED = "_malformed_line"


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed records (eleven texts and fetched_at) from JSON files under `landing`.

    A line that is not such a record keeps its text in the column `_malformed_line`.
    """
    schema = T.StructType([*FEED_SCHEMA.fields, T.StructField(MALFORMED, T.StringType())])
    reader = spark.readStream.schema(schema).options(
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX", columnNameOfCorruptRecord=MALFORMED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(landing)


def clean_feed(raw: DataFrame) -> DataFrame:
    """Clean feed records; undated ones are dropped, late ones kept."""
    return cleaning.clean_incidents(raw, extra=("fetched_at",))


def rejected_feed(raw: DataFrame) -> DataFrame:
    """The lines that `clean_feed` drops, each with the reason; both together hold every line once."""
    date = parse_event_date(F.col("event_date"))
    reason = F.when(date.isNull() & F.col(MALFORMED).isNotNull(), "malformed line").otherwise(
        cleaning.reject_reason(F.col("event_date"), date))
    line = F.coalesce(MALFORMED, F.to_json(F.struct(*FEED_SCHEMA.names)))
    return raw.select(line.alias("line"), reason.alias("reason")).where(F.col("reason").isNotNull())


def trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "30 seconds")


def start_clean_sink(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append clean feed records to the Parquet table at `sink`."""
    return _append(clean_feed, spark, landing, sink, checkpoint, max_files_per_trigger, available_now, interval)


def start_rejects_sink(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the feed lines that the clean table lacks, with the reason, to the Parquet table at `sink`."""
    return _append(rejected_feed, spark, landing, sink, checkpoint, max_files_per_trigger, available_now, interval)


def _append(
    part, spark: SparkSession, landing: str, sink: str, checkpoint: str, max_files: int | None, available_now: bool, interval: str | None
) -> StreamingQuery:
    rows = part(feed_stream(spark, landing, max_files))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return trigger(writer, available_now, interval).start(sink)


def monthly_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.year("event_date").alias("year"), F.month("event_date").alias("month")).agg(
        F.sum(F.col("quantity").cast("long")).alias("total")
    )


def region_year_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy("region", F.year("event_date").alias("year")).agg(
        F.sum(F.col("quantity").cast("long")).alias("total")
    )


def start_totals(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    totals=monthly_totals,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep `totals(clean feed)` current in the Parquet table at `table`.

    The aggregation runs in complete mode; each batch replaces the table with
    the current totals (a small table: one row per group).  `table` belongs
    to this stream: it is rewritten on every batch, so point it at a folder
    used for nothing else.
    """
    agg = totals(clean_feed(feed_stream(spark, landing, max_files_per_trigger)))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return trigger(writer, available_now, interval).start()
