"""Alerts on clusters of victims in the record feed.

A case is a locality and a day.  Its victims add up in the stream's keyed
state, however long after the day the records arrive, so the state keeps one
number per case for good; use the RocksDB state store for long feeds.  The
cases of a month share a few states, so that Python is called a few times per
month and not per case.  The alert sink commits each batch once, so a stop at any point
neither loses nor repeats an alert.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from incidata.streaming.feed import clean_feed, feed_stream, trigger

ALERT = "locality_code string, event_date date, alerted_at timestamp"
#: States that share the localities of one month.
BLOCKS = 16
#: Stands for a missing fetch time, so that such records come last.
NEVER = 2**63 - 1


def cluster_alerts(clean: DataFrame, victims: int = 4) -> DataFrame:
    """One row per case, as soon as its records hold `victims` victims: locality_code, event_date, alerted_at.

    `alerted_at` is the fetch time of the record that completes the number.
    """

    def add_up(group: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        localities, days, counts = state.get if state.exists else ((), (), ())
        sums = dict(zip(zip(localities, days), counts))
        records, alerts = [], []
        for part in parts:
            records += zip(*(part[name].tolist() for name in ("fetched", "locality_code", "day", "quantity")))
        for fetched, locality, day, quantity in sorted(records):
            before = sums.get((locality, day), 0)
            if before < victims:
                sums[locality, day] = before + quantity
                if before + quantity >= victims:
                    alerts.append((locality, group[0].replace(day=day), fetched))
        state.update((*map(list, zip(*sums)), list(sums.values())))
        if alerts:
            yield pd.DataFrame(alerts, columns=["locality_code", "event_date", "fetched"])

    counted = clean.where("locality_code IS NOT NULL AND quantity > 0").select(
        F.trunc("event_date", "month").alias("month"), F.pmod(F.xxhash64("locality_code"), F.lit(BLOCKS)).alias("block"),
        F.day("event_date").alias("day"), "locality_code", "quantity",
        F.coalesce(F.unix_micros("fetched_at"), F.lit(NEVER)).alias("fetched"))
    alerts = counted.groupBy("month", "block").applyInPandasWithState(
        add_up, "locality_code string, event_date date, fetched long", "localities array<string>, days array<int>, victims array<long>",
        "append", GroupStateTimeout.NoTimeout)
    return alerts.select("locality_code", "event_date", F.timestamp_micros(F.nullif("fetched", F.lit(NEVER))).alias("alerted_at"))


def start_alerts(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    victims: int = 4,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append alerts on the feed files under `landing` to the Parquet table at `sink`; files must land in order of fetch time."""
    alerts = cluster_alerts(clean_feed(feed_stream(spark, landing, max_files_per_trigger)), victims)
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return trigger(writer, available_now, interval).start(sink)
