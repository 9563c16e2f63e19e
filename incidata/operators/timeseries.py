"""Monthly series and supervised features for forecasting.

A series is one total per observed month (optionally per key, such as a
region).  Monthly aggregation shrinks any volume of incidents to at most a
few hundred rows per series, bounded by the calendar, so the window
functions below (partitioned by the series key) handle tiny partitions
whatever the input size.

Lags count rows, not calendar months, on the observed series: a missing
month shifts them.  `gap_filled_series` inserts zero months first for keyed
series, where gaps are common.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidata.operators.reports import sum_by
from incidata.session import reliable_checkpoint

LAGS = (1, 2, 3, 6, 12)
FEATURES = ("lag_1", "lag_2", "lag_3", "lag_6", "lag_12", "month_sin", "month_cos", "trend")


def period_of(year: Column, month: Column) -> Column:
    """The period index 100 * year + month."""
    return (year * 100 + month).cast("int")


def period_label(period: Column) -> Column:
    """'yyyy-MM' of a period index."""
    return F.format_string("%04d-%02d", (period / 100).cast("int"), (period % 100).cast("int"))


def add_months_to_period(period: Column, n) -> Column:
    """The period n months after `period`, rolling over years."""
    start = F.make_date((period / 100).cast("int"), (period % 100).cast("int"), F.lit(1))
    moved = F.add_months(start, n)
    return period_of(F.year(moved), F.month(moved))


def monthly_series(clean: DataFrame, keys=()) -> DataFrame:
    """(keys..., period, year, month, total) for every observed month."""
    totals = sum_by(clean, [*keys, F.year("event_date").alias("year"), F.month("event_date").alias("month")])
    return totals.select(*keys, period_of(F.col("year"), F.col("month")).alias("period"), "year", "month", "total")


def gap_filled_series(clean: DataFrame, keys) -> DataFrame:
    """Keyed monthly totals with zero months from each key's first month to the latest month of any row.

    Rows with a null key are left out.  The calendar is generated per key with
    `sequence` + `explode` (bounded by the number of months) and the observed
    totals are joined on (key, period).
    """
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    by_month = reliable_checkpoint(monthly_series(clean, keys))
    observed = by_month.where(has_keys)
    month_start = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    latest = by_month.agg(F.max(month_start)).scalar()
    firsts = observed.groupBy(*keys).agg(F.min(month_start).alias("_first"))
    months = F.explode(F.sequence(F.col("_first"), latest, F.expr("INTERVAL 1 MONTH"))).alias("_m")
    calendar = firsts.select(*keys, months).select(
        *keys,
        period_of(F.year("_m"), F.month("_m")).alias("period"),
        F.year("_m").alias("year"),
        F.month("_m").alias("month"),
    )
    filled = calendar.join(observed.select(*keys, "period", "total"), [*keys, "period"], "left")
    return filled.select(*keys, "period", "year", "month", F.coalesce("total", F.lit(0)).cast("long").alias("total"))


def seasonal_terms(month: Column) -> tuple[Column, Column]:
    """sin and cos of 2*pi*month/12, with -0.0 written as 0.0."""
    angle = F.lit(2 * math.pi) * month / F.lit(12)
    return F.sin(angle) + F.lit(0.0), F.cos(angle) + F.lit(0.0)


def trend_of(period: Column, first_period: Column) -> Column:
    """(period - first period) / 100: +0.01 a month and +0.89 each January."""
    return (period - first_period) / F.lit(100.0)


def lag_features(series: DataFrame, keys=(), lags=LAGS) -> DataFrame:
    """Lags of the total, seasonal terms and trend; warm-up rows dropped.

    The first period (trend origin) is taken before any row is dropped.
    """
    w = Window.partitionBy(*keys).orderBy("period")
    first = F.min("period").over(Window.partitionBy(*keys))
    sin_m, cos_m = seasonal_terms(F.col("month"))
    feats = series.select(
        *keys,
        "period",
        "year",
        "month",
        F.col("total").cast("double").alias("total"),
        *[F.lag(F.col("total").cast("double"), n).over(w).alias(f"lag_{n}") for n in lags],
        sin_m.alias("month_sin"),
        cos_m.alias("month_cos"),
        trend_of(F.col("period"), first).alias("trend"),
    )
    return feats.dropna(subset=[f"lag_{n}" for n in lags])


def temporal_split(features: DataFrame, test_size: int = 24, keys=()) -> DataFrame:
    """Tag each row 'test' (the last `test_size` periods of its series) or 'train'.

    A series with no train row fails the job with a clear error; use
    `keep_trainable` first to leave such keyed series out.
    """
    features = reliable_checkpoint(features)
    shortest = features.groupBy(*keys).count().agg(F.min("count")).first()[0]
    if (shortest or 0) <= test_size:
        raise ValueError(f"need more than {test_size} feature rows for a train split, found {shortest or 0}")
    newest_first = Window.partitionBy(*keys).orderBy(F.col("period").desc())
    split = (
        F.when(F.row_number().over(newest_first) <= test_size, F.lit("test"))
        .otherwise(F.lit("train"))
    )
    return features.withColumn("split", split.cast("string"))


def keep_trainable(features: DataFrame, keys, test_size: int = 24) -> DataFrame:
    """Keyed series with more than `test_size` rows (at least one train row)."""
    size = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return features.withColumn("_size", size).where(F.col("_size") > test_size).drop("_size")


def most_recent(features: DataFrame, n: int, keys=()) -> DataFrame:
    """The n latest periods of each series."""
    newest_first = Window.partitionBy(*keys).orderBy(F.col("period").desc())
    return features.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= n).drop("_rank")


def history_rows(features: DataFrame, keys=()) -> DataFrame:
    """History for charts: 'yyyy-MM' label and the integer total."""
    return features.select(*keys, "period", period_label(F.col("period")).alias("period_label"), F.col("total").cast("long").alias("total"))


def _with_clean(body: str) -> str:
    from incidata.operators.cleaning import CLEAN_INCIDENTS_SQL

    return f"WITH clean AS ({CLEAN_INCIDENTS_SQL}),\n{body}"


# Reference SQL (DuckDB dialect): the monthly series and its lag features.
_FEATURES_CTE = """
series AS (
  SELECT CAST(year(event_date) * 100 + month(event_date) AS INTEGER) AS period,
         CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
         CAST(sum(quantity) AS BIGINT) AS total
  FROM clean GROUP BY 1, 2, 3
),
lagged AS (
  SELECT period, year, month, CAST(total AS DOUBLE) AS total,
         CAST(lag(total, 1) OVER w AS DOUBLE) AS lag_1, CAST(lag(total, 2) OVER w AS DOUBLE) AS lag_2,
         CAST(lag(total, 3) OVER w AS DOUBLE) AS lag_3, CAST(lag(total, 6) OVER w AS DOUBLE) AS lag_6,
         CAST(lag(total, 12) OVER w AS DOUBLE) AS lag_12,
         sin(2 * pi() * month / 12) + 0.0 AS month_sin, cos(2 * pi() * month / 12) + 0.0 AS month_cos,
         (period - min(period) OVER ()) / 100.0 AS trend
  FROM series WINDOW w AS (ORDER BY period)
),
features AS (
  SELECT * FROM lagged
  WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND lag_6 IS NOT NULL AND lag_12 IS NOT NULL
),
split AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY period DESC) <= 24 THEN 'test' ELSE 'train' END AS split
  FROM features
)
"""

LAG_FEATURES_SQL = _with_clean(_FEATURES_CTE + "SELECT * FROM features ORDER BY period")
TEMPORAL_SPLIT_SQL = _with_clean(_FEATURES_CTE + "SELECT period, total, split FROM split ORDER BY period")
RECENT_HISTORY_SQL = _with_clean(
    _FEATURES_CTE
    + "SELECT printf('%04d-%02d', year, month) AS period_label, CAST(total AS BIGINT) AS total FROM features "
    "ORDER BY period DESC LIMIT 36"
)

_LINEAR_FORECAST_CTE = """,
buf AS (SELECT list(CAST(total AS DOUBLE) ORDER BY period) AS b, max(period) AS last FROM series),
s1 AS (SELECT *, greatest(0.5 * b[-1] + 0.25 * b[-2] + 0.25 * b[-12], 0) AS p1 FROM buf),
s2 AS (SELECT *, greatest(0.5 * p1 + 0.25 * b[-1] + 0.25 * b[-11], 0) AS p2 FROM s1),
s3 AS (SELECT *, greatest(0.5 * p2 + 0.25 * p1 + 0.25 * b[-10], 0) AS p3 FROM s2),
fc AS (
  SELECT strftime(make_date(last // 100, last % 100, 1) + to_months(s.k), '%Y-%m') AS period_label,
         CAST(round_even(CASE s.k WHEN 1 THEN p1 WHEN 2 THEN p2 ELSE p3 END, 0) AS BIGINT) AS total
  FROM s3, (SELECT unnest([1, 2, 3]) AS k) s
)
"""
RECURSIVE_FORECAST_LINEAR_SQL = _with_clean(_FEATURES_CTE + _LINEAR_FORECAST_CTE + "SELECT * FROM fc ORDER BY 1")
HISTORY_WITH_FORECAST_LINEAR_SQL = _with_clean(
    _FEATURES_CTE
    + _LINEAR_FORECAST_CTE
    + "SELECT printf('%04d-%02d', year, month) AS period_label, CAST(total AS BIGINT) AS total, 'history' AS kind "
    "FROM features UNION ALL SELECT period_label, total, 'forecast' FROM fc ORDER BY 1"
)

_REGION_CTE = """
rm AS (
  SELECT region_code, make_date(year(event_date), month(event_date), 1) AS m, sum(quantity) AS total
  FROM clean WHERE region_code IS NOT NULL GROUP BY 1, 2
),
bounds AS (SELECT region_code, min(m) AS first_m FROM rm GROUP BY 1),
cal AS (
  SELECT region_code, unnest(generate_series(first_m, (SELECT max(date_trunc('month', event_date)) FROM clean),
                                             INTERVAL 1 MONTH)) AS m FROM bounds
),
filled AS (
  SELECT c.region_code, CAST(year(c.m) * 100 + month(c.m) AS INTEGER) AS period, CAST(year(c.m) AS INTEGER) AS year,
         CAST(month(c.m) AS INTEGER) AS month, CAST(coalesce(r.total, 0) AS BIGINT) AS total
  FROM cal c LEFT JOIN rm r ON c.region_code = r.region_code AND CAST(c.m AS DATE) = r.m
)
"""
REGION_MONTH_TOTALS_SQL = _with_clean(_REGION_CTE + "SELECT * FROM filled")
LAG_FEATURES_BY_REGION_SQL = _with_clean(
    _REGION_CTE
    + """,
lagged AS (
  SELECT region_code, period, year, month, CAST(total AS DOUBLE) AS total,
         CAST(lag(total, 1) OVER w AS DOUBLE) AS lag_1, CAST(lag(total, 2) OVER w AS DOUBLE) AS lag_2,
         CAST(lag(total, 3) OVER w AS DOUBLE) AS lag_3, CAST(lag(total, 6) OVER w AS DOUBLE) AS lag_6,
         CAST(lag(total, 12) OVER w AS DOUBLE) AS lag_12,
         sin(2 * pi() * month / 12) + 0.0 AS month_sin, cos(2 * pi() * month / 12) + 0.0 AS month_cos,
         (period - min(period) OVER (PARTITION BY region_code)) / 100.0 AS trend
  FROM filled WINDOW w AS (PARTITION BY region_code ORDER BY period)
)
SELECT * FROM lagged WHERE lag_12 IS NOT NULL
"""
)
