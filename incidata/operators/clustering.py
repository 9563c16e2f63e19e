"""Clustering of region-year victim profiles.

The profile (one row per region and year) is an aggregate whose size is
bounded by regions x years, so k-means restarts run on a small, cached
table.  Silhouettes use squared Euclidean distance, for which the mean
distance from a point to a cluster follows from the cluster's count, vector
sum and sum of squared norms:  mean_y |x - y|^2 = |x|^2 - 2 x.S/n + Q/n.
That gives every row's silhouette in O(rows x k) with the k cluster
summaries passed as one scalar array, instead of the quadratic pairwise form.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidata.operators.evaluation import exact_quantiles
from incidata.operators.reports import sum_by
from incidata.session import reliable_checkpoint

POINT = ("z_year", "z_total")


def _zscore(col: str, df: DataFrame) -> Column:
    stats = df.agg(F.avg(col).alias("m"), F.stddev_samp(col).alias("s"))
    mean = stats.select("m").scalar()
    sd = stats.select("s").scalar()
    return F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.col(col) - mean) / sd)


def region_year_profile(clean: DataFrame) -> DataFrame:
    """(region, year, total) with standardised year and total (sample deviation)."""
    totals = reliable_checkpoint(sum_by(clean.where(F.col("region").isNotNull()), ["region", F.year("event_date").alias("year")]))
    return totals.select(
        "region", "year", "total", _zscore("year", totals).alias("z_year"), _zscore("total", totals).alias("z_total")
    )


def _vectors(points: DataFrame, cols=POINT) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(points)


def best_kmeans(
    points: DataFrame, k: int, restarts: int = 10, max_iter: int = 300, seed: int = 0, cols=POINT, parallelism: int = 8
):
    """Fit k-means `restarts` times (seeds seed..seed+restarts-1), keep the lowest cost.

    Returns (model, cost); a restart that fills all k clusters beats one
    that leaves a cluster empty, then the lower cost wins, then the smaller
    seed.  The points (one row
    per region and year, bounded by the calendar and the region list) are
    brought to one partition and cached once for all restarts, so every
    restart sees the same data layout; up to `parallelism` restarts run as
    concurrent Spark jobs (each fit is a chain of small jobs, so running them
    side by side keeps the executors busy).
    """
    data = _vectors(points, cols).select("features").repartition(1).cache()

    def fit(s: int):
        model = KMeans(k=k, maxIter=max_iter, seed=s, featuresCol="features").fit(data)
        summary = model.summary
        empty = sum(1 for size in summary.clusterSizes if size == 0) + (k - summary.k)
        return empty, summary.trainingCost, s, model

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fits = list(pool.map(fit, range(seed, seed + restarts)))
        _, cost, _, model = min(fits, key=lambda f: (f[0], f[1], f[2]))
        return model, cost
    finally:
        data.unpersist()


def assign(points: DataFrame, model, cols=POINT) -> DataFrame:
    """The points with their `cluster` (int) under a fitted k-means model."""
    scored = model.transform(_vectors(points, cols)).withColumnRenamed(model.getPredictionCol(), "cluster")
    return scored.drop("features").withColumn("cluster", F.col("cluster").cast("int"))


def row_silhouette(assigned: DataFrame, cols=POINT) -> DataFrame:
    """Silhouette of each row under its `cluster`, squared Euclidean distance.

    A row alone in its cluster (or in the only cluster) scores 0; (b - a) /
    max(a, b) is 0 when both are 0.
    """
    sq = sum(F.col(c) * F.col(c) for c in cols)
    summaries = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(f"s_{c}") for c in cols],
        F.sum(sq).alias("q"),
    )
    summary_list = summaries.agg(F.collect_list(F.struct("cluster", "n", *[f"s_{c}" for c in cols], "q"))).scalar()
    # A subquery cannot appear inside a higher-order function, so the k
    # summaries are first attached as a column.
    with_summaries = assigned.withColumn("_clusters", summary_list)
    clusters = F.col("_clusters")
    norm = sq

    def dot(s) -> Column:
        total = None
        for c in cols:
            term = F.col(c) * s[f"s_{c}"]
            total = term if total is None else total + term
        return total

    own = F.filter(clusters, lambda s: s["cluster"] == F.col("cluster"))[0]
    others = F.filter(clusters, lambda s: s["cluster"] != F.col("cluster"))
    a = (own["n"] * norm - 2 * dot(own) + own["q"]) / (own["n"] - 1)
    mean_to = F.transform(others, lambda s: norm - 2 * dot(s) / s["n"] + s["q"] / s["n"])
    b = F.array_min(mean_to)
    a_safe = F.greatest(a, F.lit(0.0))
    b_safe = F.greatest(b, F.lit(0.0))
    sil = (
        F.when((own["n"] <= 1) | (F.size(others) == 0), F.lit(0.0))
        .when((a_safe == 0) & (b_safe == 0), F.lit(0.0))
        .otherwise((b_safe - a_safe) / F.greatest(a_safe, b_safe))
    )
    return with_summaries.withColumn("silhouette", sil.cast("double")).drop("_clusters")


def box_stats(rows: DataFrame, measures=("year", "total", "silhouette"), by="cluster") -> DataFrame:
    """min, q1, median, q3, max of each measure per group (exact lower quantiles)."""
    pairs = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in measures)
    long = rows.select(by, F.expr(f"stack({len(measures)}, {pairs}) AS (measure, value)"))
    quarts = exact_quantiles(long, "value", (0.25, 0.5, 0.75), keys=(by, "measure"))
    bounds = long.groupBy(by, "measure").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    return bounds.join(quarts, [by, "measure"]).select(
        by, "measure", "min", F.col("q25").alias("q1"), F.col("q50").alias("median"), F.col("q75").alias("q3"), "max"
    )


def fit_each_k(points: DataFrame, ks=range(3, 9), restarts: int = 10, max_iter: int = 300, cols=POINT):
    """The best k-means fit for each k, scored by mean silhouette.

    Returns (scores, model): a table (k, score, chosen) and the chosen k's
    model; ties go to the smaller k.
    """
    spark = points.sparkSession
    cached = points.select(*cols).cache()
    try:
        fits = []
        for k in ks:
            model, _ = best_kmeans(cached, k, restarts, max_iter, cols=cols)
            assigned = assign(cached, model, cols)
            fits.append((k, float(row_silhouette(assigned, cols).agg(F.avg("silhouette")).first()[0]), model))
    finally:
        cached.unpersist()
    best, _, chosen = max(fits, key=lambda fit: (fit[1], -fit[0]))
    return spark.createDataFrame([(k, score, k == best) for k, score, _ in fits], "k int, score double, chosen boolean"), chosen


def select_k(points: DataFrame, ks=range(3, 9), restarts: int = 10, max_iter: int = 300, cols=POINT) -> DataFrame:
    """Mean silhouette of the best k-means fit for each k, and which k is chosen."""
    return fit_each_k(points, ks, restarts, max_iter, cols)[0]


def period_assignment(profile: DataFrame, origin: int = 2004, width: int = 5) -> DataFrame:
    """A fixed assignment: cluster = (year - origin) integer-divided by `width`."""
    return profile.withColumn("cluster", F.floor((F.col("year") - origin) / width).cast("int"))


def _with_clean(body: str) -> str:
    from incidata.operators.cleaning import CLEAN_INCIDENTS_SQL

    return f"WITH clean AS ({CLEAN_INCIDENTS_SQL}),\n{body}"


# Reference SQL (DuckDB dialect): the profile, and silhouettes and box
# statistics of the five-year assignment, with silhouettes in the direct
# pairwise form.
_PROFILE_CTE = """
t AS (
  SELECT region, CAST(year(event_date) AS INTEGER) AS year, CAST(sum(quantity) AS BIGINT) AS total
  FROM clean WHERE region IS NOT NULL GROUP BY 1, 2
),
profile AS (
  SELECT region, year, total,
         coalesce(CASE WHEN stddev_samp(year) OVER () = 0 THEN 0.0
                       ELSE (year - avg(year) OVER ()) / stddev_samp(year) OVER () END, 0.0) AS z_year,
         coalesce(CASE WHEN stddev_samp(total) OVER () = 0 THEN 0.0
                       ELSE (total - avg(total) OVER ()) / stddev_samp(total) OVER () END, 0.0) AS z_total
  FROM t
),
pa AS (SELECT *, CAST(floor((year - 2004) / 5) AS INTEGER) AS cluster FROM profile),
pair AS (
  SELECT x.region, x.year, x.cluster, y.cluster AS other,
         sum((x.z_year - y.z_year) ^ 2 + (x.z_total - y.z_total) ^ 2) AS d, count(*) AS n
  FROM pa x JOIN pa y ON NOT (x.region = y.region AND x.year = y.year)
  GROUP BY 1, 2, 3, 4
),
sizes AS (SELECT cluster, count(*) AS n FROM pa GROUP BY 1),
ab AS (
  SELECT pa.region, pa.year, pa.cluster,
         (SELECT d / n FROM pair WHERE pair.region = pa.region AND pair.year = pa.year AND pair.other = pa.cluster) AS a,
         (SELECT min(d / n) FROM pair WHERE pair.region = pa.region AND pair.year = pa.year
                                        AND pair.other <> pa.cluster) AS b,
         (SELECT n FROM sizes WHERE sizes.cluster = pa.cluster) AS size
  FROM pa
),
sil AS (
  SELECT region, year, cluster,
         CASE WHEN size <= 1 OR b IS NULL THEN 0.0
              WHEN coalesce(a, 0) = 0 AND b = 0 THEN 0.0
              ELSE (b - coalesce(a, 0)) / greatest(coalesce(a, 0), b) END AS silhouette
  FROM ab
)
"""

CLUSTER_PROFILE_SQL = _with_clean(_PROFILE_CTE + "SELECT region, year, total, z_year, z_total FROM profile")
ROW_SILHOUETTE_SQL = _with_clean(_PROFILE_CTE + "SELECT * FROM sil")
CLUSTER_BOX_STATS_SQL = _with_clean(
    _PROFILE_CTE
    + """,
rowsx AS (
  SELECT pa.cluster, pa.year, pa.total, sil.silhouette FROM pa JOIN sil USING (region, year)
),
long AS (
  SELECT cluster, 'year' AS measure, CAST(year AS DOUBLE) AS v FROM rowsx
  UNION ALL SELECT cluster, 'total', CAST(total AS DOUBLE) FROM rowsx
  UNION ALL SELECT cluster, 'silhouette', silhouette FROM rowsx
),
vc AS (SELECT cluster, measure, v, count(*) AS c FROM long GROUP BY 1, 2, 3),
cum AS (
  SELECT *, sum(c) OVER (PARTITION BY cluster, measure ORDER BY v) AS cum,
         sum(c) OVER (PARTITION BY cluster, measure) AS n FROM vc
)
SELECT cluster, measure, min(v) AS min,
       min(v) FILTER (WHERE cum >= 0.25 * n) AS q1, min(v) FILTER (WHERE cum >= 0.5 * n) AS median,
       min(v) FILTER (WHERE cum >= 0.75 * n) AS q3, max(v) AS max
FROM cum GROUP BY 1, 2
"""
)
