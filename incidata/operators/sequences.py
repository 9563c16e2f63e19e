"""Which circumstances follow which in the same locality.

Incidents first shrink to one row per locality, day and circumstance.  These
meet in blocks of a few years of one locality, as tables of days by
circumstances: running sums tell which circumstances have an incident in the
days around each day, and a matrix product counts all pairs at once.  Rows near
the end of a block are in the next one too; no pairs of incidents are listed.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidata.operators.cleaning import CLEAN_INCIDENTS_SQL
from incidata.session import scratch_dir

#: Days of one locality that are counted together.
BLOCK_DAYS = 1_500


def _pairs_in_block(days: int):
    """Counts the pairs of one block's rows (day, modality, n); n is 0 where a day is not counted itself."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        kind, names = pd.factorize(rows["modality"])
        at = (rows["day"] - rows["day"].min()).to_numpy()
        span = at.max() + 1
        counts, seen = np.zeros((span, len(names))), np.zeros((span + 1, len(names)), np.int32)
        counts[at, kind] = rows["n"]
        seen[at + 1, kind] = 1
        seen = seen.cumsum(axis=0)
        day = np.arange(span)
        later = seen[np.minimum(day + 1 + days, span)] > seen[day + 1]
        earlier = seen[day] > seen[np.maximum(day - days, 0)]
        after, before = counts.T @ later.astype(float), counts.T @ earlier.astype(float)
        first, second = np.nonzero(after + before)
        return pd.DataFrame({"first_modality": names[first], "second_modality": names[second],
                             "after": after[first, second].astype(np.int64), "before": before[first, second].astype(np.int64)})

    return count


def circumstance_sequences(clean: DataFrame, days: int = 14, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Per ordered pair of circumstances: incidents of the first with one of the second up to `days` days later, and earlier.

    Incidents within `days` of the first or last date are not counted
    themselves, since what surrounds them is not all known.  A ratio of after
    to before above 1 says that the second tends to follow the first.
    """
    known = clean.where("locality_code IS NOT NULL AND modality IS NOT NULL")
    path = scratch_dir(clean.sparkSession, "circumstance-days")
    known.groupBy("locality_code", F.unix_date("event_date").alias("day"), "modality").agg(F.count("*").alias("n")).write.parquet(path)
    daily = clean.sparkSession.read.parquet(path)
    # Both ends of the dates, as one subquery.
    ends = daily.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    counted = F.col("day").between(ends["first"] + days, ends["last"] - days)
    own = F.floor(F.col("day") / block_days)
    blocks = F.sequence(F.floor((F.col("day") - days) / block_days), F.floor((F.col("day") + days) / block_days))
    rows = daily.select("locality_code", F.explode(blocks).alias("block"), "day", "modality", F.when(counted, F.col("n")).otherwise(0).alias("n"))
    rows = rows.withColumn("n", F.when(F.col("block") == own, F.col("n")).otherwise(0))
    found = rows.groupBy("locality_code", "block").applyInPandas(_pairs_in_block(days), "first_modality string, second_modality string, after long, before long")
    pairs = found.groupBy("first_modality", "second_modality").agg(F.sum("after").alias("after"), F.sum("before").alias("before"))
    totals = daily.where(counted).groupBy(F.col("modality").alias("first_modality")).agg(F.sum("n").alias("incidents"))
    return pairs.join(totals, "first_modality").select(
        "first_modality", "second_modality", "incidents", "after", "before", F.try_divide("after", "before").alias("ratio"))


# Reference SQL (DuckDB dialect).
CIRCUMSTANCE_SEQUENCES_SQL = f"""
WITH clean AS ({CLEAN_INCIDENTS_SQL}),
k AS (SELECT locality_code AS l, modality AS m, event_date AS d FROM clean WHERE locality_code IS NOT NULL AND modality IS NOT NULL),
days AS (SELECT DISTINCT l, m, d FROM k),
ends AS (SELECT min(d) + 14 AS a, max(d) - 14 AS b FROM k),
idx AS (SELECT l, m, d, count(*) AS n FROM k, ends WHERE d BETWEEN a AND b GROUP BY ALL),
near AS (
  SELECT idx.l, idx.m AS first_modality, idx.d, n, days.m AS second_modality, bool_or(days.d > idx.d) AS later, bool_or(days.d < idx.d) AS earlier
  FROM idx JOIN days ON days.l = idx.l AND days.d BETWEEN idx.d - 14 AND idx.d + 14 AND days.d <> idx.d GROUP BY ALL)
SELECT first_modality, second_modality, (SELECT sum(n) FROM idx WHERE m = first_modality)::BIGINT AS incidents,
       coalesce(sum(n) FILTER (later), 0)::BIGINT AS "after", coalesce(sum(n) FILTER (earlier), 0)::BIGINT AS "before",
       coalesce(sum(n) FILTER (later), 0) / nullif(sum(n) FILTER (earlier), 0)::DOUBLE AS ratio
FROM near GROUP BY first_modality, second_modality
"""
