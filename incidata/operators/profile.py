"""Profiles and filtered headline figures of incident tables.

All profiles are single-pass aggregates: counts are combined map-side before
any shuffle, so a hot value (one locality holding a third of the rows) only
ever contributes one partial row per task.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidata.functions.parsing import is_blank
from incidata.session import reliable_checkpoint


def value_distribution(raw: DataFrame, columns=("region", "weapon", "sex", "event_date")) -> DataFrame:
    """Rows holding each exact value (null included) of each profiled column."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = raw.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, value)"))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def null_profile(raw: DataFrame) -> DataFrame:
    """Per column: all rows, null values and blank (whitespace-only) values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(raw.columns):
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNull()).alias(f"_n{i}"))
        text = col.cast("string") if dict(raw.dtypes)[c] != "string" else col
        aggs.append(F.count_if(is_blank(text)).alias(f"_b{i}"))
    one_row = raw.agg(*aggs)
    entries = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', _n{i}, _b{i}" for i, c in enumerate(raw.columns))
    return one_row.select(
        F.expr(f"stack({len(raw.columns)}, {entries}) AS (column_name, nulls, blanks)"), F.col("_rows").alias("rows")
    ).select("column_name", "rows", "nulls", "blanks")


def location_code_conflicts(clean: DataFrame) -> DataFrame:
    """Locality codes carried with more than one (region, locality) spelling.

    These are the codes that make a join on codes alone fan out.
    """
    per_spelling = (
        clean.where(F.col("locality_code").isNotNull())
        .groupBy("locality_code", "region", "locality")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("quantity").cast("long")).alias("total"))
    )
    per_code = per_spelling.groupBy("locality_code").agg(
        F.count(F.lit(1)).cast("int").alias("spellings"),
        F.sum("records").cast("long").alias("records"),
        F.sum("total").cast("long").alias("total"),
    )
    return per_code.where(F.col("spellings") > 1)


def incident_filter(
    first: date | str | None = None,
    last: date | str | None = None,
    region_codes=None,
    sexes=None,
    zones=None,
):
    """A boolean Column keeping rows that pass every given filter.

    Dates are inclusive; a set never matches null; absent filters keep all.
    """
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("event_date") >= F.lit(first).cast("date"))
    if last is not None:
        cond = cond & (F.col("event_date") <= F.lit(last).cast("date"))
    for name, values in (("region_code", region_codes), ("sex", sexes), ("zone", zones)):
        if values is not None:
            cond = cond & F.coalesce(F.col(name).isin(list(values)), F.lit(False))
    return cond


def filtered_kpis(clean: DataFrame, **filters) -> DataFrame:
    """Kept records, their total and their share of the overall total (one row)."""
    keep = incident_filter(**filters)
    q = F.col("quantity").cast("long")
    agg = clean.agg(
        F.count_if(keep).alias("records"),
        F.coalesce(F.sum(F.when(keep, q)), F.lit(0)).alias("total"),
        F.sum(q).alias("_all"),
    )
    share = F.when(F.col("_all") != 0, F.col("total") / F.col("_all"))
    return agg.select(F.col("records").cast("long"), F.col("total").cast("long"), share.cast("double").alias("share"))


BREAKDOWN_DIMENSIONS = ("region", "year", "month", "sex", "zone", "weapon")


def filtered_breakdown(clean: DataFrame, **filters) -> DataFrame:
    """Records, total and share of each value of place, time and demographic keys.

    Kept rows are first reduced to one row per combination of all keys, then
    unpivoted, so the unpivot works on combinations, not on raw rows.
    """
    kept = clean.where(incident_filter(**filters)).select(
        "region", F.year("event_date").alias("year"), F.month("event_date").alias("month"), "sex", "zone", "weapon",
        F.col("quantity").cast("long").alias("quantity"),
    )
    combos = kept.groupBy(*BREAKDOWN_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("records"), F.sum("quantity").alias("total")
    )
    pairs = ", ".join(f"'{d}', CAST({d} AS STRING)" for d in BREAKDOWN_DIMENSIONS)
    long = combos.select(F.expr(f"stack({len(BREAKDOWN_DIMENSIONS)}, {pairs}) AS (dimension, value)"), "records", "total")
    per_value = long.groupBy("dimension", "value").agg(
        F.sum("records").cast("long").alias("records"), F.sum("total").cast("long").alias("total")
    )
    all_kept = F.sum("total").over(Window.partitionBy("dimension"))
    return per_value.withColumn("share", F.when(all_kept != 0, F.col("total") / all_kept).cast("double"))


# Reference SQL (DuckDB dialect) of the raw-extract profiles.
VALUE_DISTRIBUTION_SQL = """
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'region' AS column_name, region AS value FROM incident_extract
  UNION ALL SELECT 'weapon', weapon FROM incident_extract
  UNION ALL SELECT 'sex', sex FROM incident_extract
  UNION ALL SELECT 'event_date', event_date FROM incident_extract
) GROUP BY 1, 2
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND length(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) = 0) AS blanks "
    "FROM incident_extract"
    for c in ("event_date", "region_code", "region", "locality_code", "locality", "zone", "sex", "weapon",
              "modality", "category", "quantity")
)


def _with_clean(body: str) -> str:
    from incidata.operators.cleaning import CLEAN_INCIDENTS_SQL

    return f"WITH clean AS ({CLEAN_INCIDENTS_SQL})\n{body}"


LOCATION_CODE_CONFLICTS_SQL = _with_clean("""
SELECT locality_code, CAST(count(*) AS INTEGER) AS spellings, CAST(sum(records) AS BIGINT) AS records,
       CAST(sum(total) AS BIGINT) AS total
FROM (SELECT locality_code, region, locality, count(*) AS records, sum(quantity) AS total
      FROM clean WHERE locality_code IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY 1 HAVING count(*) > 1
""")

FILTERED_KPIS_SQL = _with_clean("""
SELECT CAST(count(*) AS BIGINT) AS records, CAST(sum(quantity) AS BIGINT) AS total,
       CASE WHEN sum(quantity) <> 0 THEN sum(quantity) / sum(quantity) END AS share
FROM clean
""")

FILTERED_BREAKDOWN_SQL = _with_clean("""
, long AS (
  SELECT 'region' AS dimension, region AS value, quantity FROM clean
  UNION ALL SELECT 'year', CAST(year(event_date) AS VARCHAR), quantity FROM clean
  UNION ALL SELECT 'month', CAST(month(event_date) AS VARCHAR), quantity FROM clean
  UNION ALL SELECT 'sex', sex, quantity FROM clean
  UNION ALL SELECT 'zone', zone, quantity FROM clean
  UNION ALL SELECT 'weapon', weapon, quantity FROM clean
)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS records, CAST(sum(quantity) AS BIGINT) AS total,
       CAST(sum(quantity) AS DOUBLE) / sum(sum(quantity)) OVER (PARTITION BY dimension) AS share
FROM long GROUP BY 1, 2
""")


def fetch_delay_profile(clean_feed: DataFrame, late_days: int = 30) -> DataFrame:
    """How late feed records arrive, per fetch month.

    delay = days from the event date to the (UTC) fetch date.  Per fetch
    month: records, records later than `late_days`, exact median and 95th
    percentile (smallest delay with at least that share of records at or
    below it) and the longest delay.  This sizes how long streaming state
    must be kept: no watermark shorter than the longest delay is safe.
    """
    fetched = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("fetched_at").cast("timestamp_ntz")))
    rows = clean_feed.select(
        F.year(fetched).alias("fetch_year"),
        F.month(fetched).alias("fetch_month"),
        F.datediff(fetched, F.col("event_date")).alias("delay_days"),
    )
    month = ("fetch_year", "fetch_month")
    # Every column follows from the records per month and delay, so the feed is read once.
    counts = rows.groupBy(*month, "delay_days").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*month)
    upto = whole.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.withColumns({"reached": F.sum("n").over(upto), "all": F.sum("n").over(whole)})

    def delay_of(share: float) -> Column:
        return F.min(F.when(F.col("reached") >= F.lit(share) * F.col("all"), F.col("delay_days"))).cast("double")

    return running.groupBy(*month).agg(
        F.sum("n").alias("records"),
        F.sum(F.when(F.col("delay_days") > late_days, F.col("n")).otherwise(0)).alias("late_records"),
        delay_of(0.5).alias("median_days"),
        delay_of(0.95).alias("p95_days"),
        F.max("delay_days").alias("max_days"),
    )


def repeated_records(raw: DataFrame) -> DataFrame:
    """How many groups of identical raw rows occur exactly k times (k = copies).

    rows = groups x copies, so rows sum to the input row count.  Copies above
    one are repeats: deliberate resends and chance coincidences alike.
    """
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.groupBy(F.col("copies").cast("int").alias("copies")).agg(
        F.count(F.lit(1)).alias("groups"), F.sum("copies").cast("long").alias("rows")
    )


def weekday_zone_profile(clean: DataFrame) -> DataFrame:
    """Victims by day of week (Sunday 0 .. Saturday 6) and zone, with each day's share of the zone."""
    per_day = clean.groupBy((F.dayofweek("event_date") - 1).alias("day_of_week"), "zone").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("quantity").cast("long")).alias("total")
    )
    zone_total = F.sum("total").over(Window.partitionBy("zone"))
    return per_day.withColumn("share", F.when(zone_total != 0, F.col("total") / zone_total).cast("double"))


def _with_feed_clean(body: str) -> str:
    from incidata.operators.cleaning import CLEAN_INCIDENTS_SQL

    feed_clean = CLEAN_INCIDENTS_SQL.replace("FROM incident_extract", "FROM incident_feed").replace(
        "SELECT d_val AS event_date,", "SELECT d_val AS event_date, fetched_at,"
    )
    return f"WITH clean AS ({feed_clean})\n{body}"


# Reference SQL (DuckDB dialect) of the three added profiles.
FETCH_DELAY_PROFILE_SQL = _with_feed_clean("""
, d AS (
  SELECT CAST(year(CAST(timezone('UTC', fetched_at) AS DATE)) AS INTEGER) AS fetch_year,
         CAST(month(CAST(timezone('UTC', fetched_at) AS DATE)) AS INTEGER) AS fetch_month,
         CAST(CAST(timezone('UTC', fetched_at) AS DATE) - event_date AS INTEGER) AS delay_days
  FROM clean
),
vc AS (SELECT fetch_year, fetch_month, delay_days AS v, count(*) AS c FROM d GROUP BY 1, 2, 3),
cum AS (SELECT *, sum(c) OVER (PARTITION BY fetch_year, fetch_month ORDER BY v) AS cum,
               sum(c) OVER (PARTITION BY fetch_year, fetch_month) AS n FROM vc)
SELECT fetch_year, fetch_month, CAST(max(n) AS BIGINT) AS records,
       CAST(coalesce(sum(c) FILTER (WHERE v > 30), 0) AS BIGINT) AS late_records,
       CAST(min(v) FILTER (WHERE cum >= 0.5 * n) AS DOUBLE) AS median_days,
       CAST(min(v) FILTER (WHERE cum >= 0.95 * n) AS DOUBLE) AS p95_days,
       CAST(max(v) AS INTEGER) AS max_days
FROM cum GROUP BY 1, 2
""")

REPEATED_RECORDS_SQL = """
SELECT CAST(copies AS INTEGER) AS copies, count(*) AS groups, CAST(sum(copies) AS BIGINT) AS rows
FROM (SELECT count(*) AS copies FROM incident_extract
      GROUP BY event_date, region_code, region, locality_code, locality, zone, sex, weapon, modality, category, quantity)
GROUP BY 1
"""

WEEKDAY_ZONE_PROFILE_SQL = _with_clean("""
SELECT CAST(dayofweek(event_date) AS INTEGER) AS day_of_week, zone, count(*) AS records,
       CAST(sum(quantity) AS BIGINT) AS total,
       CAST(sum(quantity) AS DOUBLE) / sum(sum(quantity)) OVER (PARTITION BY zone) AS share
FROM clean GROUP BY 1, 2
""")


def region_weapon_trend(clean: DataFrame) -> DataFrame:
    """Victims per region name, weapon and year, with the change from the region-weapon's previous year.

    previous_total is the total of the calendar year before (0 when that year
    has no records for the pair, null for the pair's first year); change is
    total - previous_total.  The window is partitioned by (region, weapon),
    so each window partition holds one row per year.
    """
    yearly = sum_by_year(clean, ["region", "weapon"])
    w = Window.partitionBy("region", "weapon").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_total = F.lag("total").over(w)
    previous = (
        F.when(prev_year.isNull(), F.lit(None).cast("long"))
        .when(prev_year == F.col("year") - 1, prev_total)
        .otherwise(F.lit(0).cast("long"))
    )
    return yearly.withColumn("previous_total", previous).withColumn("change", F.col("total") - F.col("previous_total"))


def sum_by_year(clean: DataFrame, keys) -> DataFrame:
    return clean.groupBy(*keys, F.year("event_date").alias("year")).agg(
        F.sum(F.col("quantity").cast("long")).alias("total")
    )


def locality_concentration(clean: DataFrame, top: int = 5) -> DataFrame:
    """Per region code: victims, and the shares held by its top locality and its top `top` localities.

    Localities are grouped by code (spellings together); ties in the ranking
    do not change the shares.  Rows with a null region code are left out.
    """
    per_locality = clean.where(F.col("region_code").isNotNull()).groupBy("region_code", "locality_code").agg(
        F.sum(F.col("quantity").cast("long")).alias("total")
    )
    by_size = Window.partitionBy("region_code").orderBy(F.col("total").desc(), F.col("locality_code").asc_nulls_last())
    ranked = per_locality.withColumn("_rank", F.row_number().over(by_size))
    per_region = ranked.groupBy("region_code").agg(
        F.sum("total").alias("total"),
        F.count(F.lit(1)).alias("localities"),
        F.sum(F.when(F.col("_rank") == 1, F.col("total")).otherwise(0)).alias("_top1"),
        F.sum(F.when(F.col("_rank") <= top, F.col("total")).otherwise(0)).alias("_topn"),
    )
    def share(c: str) -> Column:
        return F.when(F.col("total") != 0, F.col(c) / F.col("total")).cast("double")

    return per_region.select(
        "region_code", F.col("total").cast("long"), F.col("localities").cast("long"),
        share("_top1").alias("top1_share"), share("_topn").alias(f"top{top}_share"),
    )


REGION_WEAPON_TREND_SQL = _with_clean("""
, y AS (
  SELECT region, weapon, CAST(year(event_date) AS INTEGER) AS year, CAST(sum(quantity) AS BIGINT) AS total
  FROM clean GROUP BY 1, 2, 3
),
l AS (
  SELECT *, lag(year) OVER w AS py, lag(total) OVER w AS pt FROM y WINDOW w AS (PARTITION BY region, weapon ORDER BY year)
)
SELECT region, weapon, year, total,
       CAST(CASE WHEN py IS NULL THEN NULL WHEN py = year - 1 THEN pt ELSE 0 END AS BIGINT) AS previous_total,
       total - CAST(CASE WHEN py IS NULL THEN NULL WHEN py = year - 1 THEN pt ELSE 0 END AS BIGINT) AS change
FROM l
""")

LOCALITY_CONCENTRATION_SQL = _with_clean("""
, pl AS (
  SELECT region_code, locality_code, sum(quantity) AS total FROM clean WHERE region_code IS NOT NULL GROUP BY 1, 2
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY total DESC, locality_code ASC NULLS LAST) AS rk FROM pl
)
SELECT region_code, CAST(sum(total) AS BIGINT) AS total, count(*) AS localities,
       CASE WHEN sum(total) <> 0 THEN sum(total) FILTER (WHERE rk = 1) / sum(total) END AS top1_share,
       CASE WHEN sum(total) <> 0 THEN sum(total) FILTER (WHERE rk <= 5) / sum(total) END AS top5_share
FROM r GROUP BY 1
""")


def region_zone_share_trend(clean: DataFrame) -> DataFrame:
    """Per region name and year: victims, rural victims and the rural share.

    Rows with no zone count in the total but not as rural; the share is null
    when the year's total is 0.
    """
    q = F.col("quantity").cast("long")
    yearly = clean.groupBy("region", F.year("event_date").alias("year")).agg(
        F.sum(q).alias("total"), F.coalesce(F.sum(F.when(F.col("zone") == "RURAL", q)), F.lit(0)).alias("rural")
    )
    return yearly.withColumn("rural_share", F.when(F.col("total") != 0, F.col("rural") / F.col("total")).cast("double"))


REGION_ZONE_SHARE_TREND_SQL = _with_clean("""
SELECT region, CAST(year(event_date) AS INTEGER) AS year, CAST(sum(quantity) AS BIGINT) AS total,
       CAST(coalesce(sum(quantity) FILTER (WHERE zone = 'RURAL'), 0) AS BIGINT) AS rural,
       CASE WHEN sum(quantity) <> 0
            THEN coalesce(sum(quantity) FILTER (WHERE zone = 'RURAL'), 0) / sum(quantity) END AS rural_share
FROM clean GROUP BY 1, 2
""")


def locality_surge(clean: DataFrame, recent_months: int = 12, usual_years: int = 5) -> DataFrame:
    """Victims of each locality code in the latest full months against its yearly average before.

    The month of the latest event may be partial and is left out.  Years
    without records count as zero; rows without a locality code only help to
    find the latest month.
    """
    by_month = reliable_checkpoint(
        clean.groupBy("locality_code", F.trunc("event_date", "month").alias("month")).agg(F.sum(F.col("quantity").cast("long")).alias("total")))
    latest = by_month.agg(F.max("month")).scalar()
    aged = by_month.select("locality_code", "total", F.months_between(latest, F.col("month")).cast("int").alias("age"))
    is_recent = F.col("age") <= recent_months
    summed = (
        aged.where(F.col("locality_code").isNotNull() & F.col("age").between(1, recent_months + 12 * usual_years))
        .groupBy("locality_code")
        .agg(
            F.sum(F.when(is_recent, F.col("total")).otherwise(0)).alias("recent"),
            (F.sum(F.when(is_recent, 0).otherwise(F.col("total"))) / usual_years).alias("usual"),
        )
    )
    return summed.withColumn("surge", F.col("recent") - F.col("usual"))


LOCALITY_SURGE_SQL = _with_clean("""
, latest AS (SELECT date_trunc('month', max(event_date)) AS m FROM clean),
aged AS (
  SELECT locality_code, quantity, event_date >= m - INTERVAL 12 MONTH AS is_recent FROM clean, latest
  WHERE locality_code IS NOT NULL AND event_date < m AND event_date >= m - INTERVAL 72 MONTH
)
SELECT locality_code, CAST(coalesce(sum(quantity) FILTER (WHERE is_recent), 0) AS BIGINT) AS recent,
       coalesce(sum(quantity) FILTER (WHERE NOT is_recent), 0) / 5 AS usual,
       coalesce(sum(quantity) FILTER (WHERE is_recent), 0) - coalesce(sum(quantity) FILTER (WHERE NOT is_recent), 0) / 5 AS surge
FROM aged GROUP BY 1
""")


def source_reconciliation(**sources: DataFrame) -> DataFrame:
    """Clean records and victims of several deliveries by month and region code, side by side.

    `agree` tells whether all deliveries hold equally many records and
    victims.  Null is a region code of its own; a delivery without records
    for a group counts 0.
    """
    rows = None
    for name, clean in sources.items():
        part = clean.select(
            F.year("event_date").alias("year"), F.month("event_date").alias("month"), "region_code",
            F.lit(name).alias("source"), F.col("quantity").cast("long").alias("quantity"))
        rows = part if rows is None else rows.union(part)
    records = {name: F.count_if(F.col("source") == name).alias(f"{name}_records") for name in sources}
    totals = {name: F.sum(F.when(F.col("source") == name, F.col("quantity")).otherwise(0)).alias(f"{name}_total") for name in sources}
    compared = rows.groupBy("year", "month", "region_code").agg(*records.values(), *totals.values())
    agree = F.lit(True)
    for kind in ("records", "total"):
        figures = [F.col(f"{name}_{kind}") for name in sources]
        agree = agree & (F.least(*figures) == F.greatest(*figures))
    return compared.withColumn("agree", agree)


def category_by_circumstance(staged: DataFrame) -> DataFrame:
    """Per year and presumed circumstance, each characterisation's victims and share of them."""
    totals = staged.groupBy(F.year("event_date").alias("year"), "modality", "category").agg(F.sum(F.col("quantity").cast("long")).alias("total"))
    whole = F.sum("total").over(Window.partitionBy("year", "modality"))
    return totals.withColumn("share", F.try_divide(F.col("total").cast("double"), whole))


def incident_cube(staged: DataFrame) -> DataFrame:
    """Records and victims for every combination of year, region, characterisation and sex, with all subtotals.

    `summed_over` tells a subtotal from a null value: 8 for year, 4 for
    region, 2 for category and 1 for sex, added up.
    """
    rows = staged.select(F.year("event_date").alias("year"), "region", "category", "sex", F.col("quantity").cast("long").alias("quantity"))
    cube = rows.cube("year", "region", "category", "sex").agg(
        F.grouping_id().cast("int").alias("summed_over"), F.count(F.lit(1)).alias("records"), F.sum("quantity").alias("total"))
    return cube.select("summed_over", "year", "region", "category", "sex", "records", "total")
