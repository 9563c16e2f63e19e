"""Evaluation of monthly predictions: error metrics, tertile bands, confusion.

Inputs are prediction tables with an actual and a predicted column; every
function is a single aggregate or a small window over a bounded series.
Thresholds are scalar subqueries, so banding needs no join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BANDS = ("low", "medium", "high")


def regression_metrics(preds: DataFrame, actual: str = "total", predicted: str = "prediction", keys=()) -> DataFrame:
    """RMSE and MAE (1 decimal), MAPE (2 decimals, actual floored at 1), accuracy.

    Rounding is half away from zero; accuracy = max(0, 100 - rounded MAPE).
    """
    e = F.col(actual) - F.col(predicted)
    agg = preds.groupBy(*keys).agg(
        F.sqrt(F.avg(e * e)).alias("_rmse"),
        F.avg(F.abs(e)).alias("_mae"),
        F.avg(F.lit(100.0) * F.abs(e) / F.greatest(F.col(actual), F.lit(1.0))).alias("_mape"),
        F.count(F.lit(1)).cast("int").alias("n_test"),
    )
    mape = F.round("_mape", 2)
    return agg.select(
        *keys,
        F.round("_rmse", 1).alias("rmse"),
        F.round("_mae", 1).alias("mae"),
        mape.alias("mape"),
        F.greatest(F.lit(0.0), F.lit(100.0) - mape).alias("accuracy"),
        "n_test",
    )


def exact_quantiles(values: DataFrame, column: str, probs=(0.33, 0.66), keys=()) -> DataFrame:
    """Per group, for each p the smallest value t with at least p*n values <= t.

    Values are first counted per (group, distinct value), so the ordered
    running sum of each group works on distinct values only.  Columns are
    named q<percent> (q33, q50, ...).
    """
    counts = values.groupBy(*keys, F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(*keys, "v", F.sum("c").over(running).alias("cum"), F.sum("c").over(Window.partitionBy(*keys)).alias("n"))
    return cum.groupBy(*keys).agg(
        *[F.min(F.when(F.col("cum") >= F.lit(p) * F.col("n"), F.col("v"))).cast("double").alias(_qname(p)) for p in probs]
    )


def exact_thresholds(values: DataFrame, column: str, probs=(0.33, 0.66)) -> DataFrame:
    """Exact tertile thresholds of one series (one row)."""
    return exact_quantiles(values, column, probs)


def approx_thresholds(values: DataFrame, column: str, probs=(0.33, 0.66), accuracy: int = 100) -> DataFrame:
    """Approximate quantiles with relative rank error 1/accuracy (one row)."""
    q = F.percentile_approx(F.col(column), list(probs), accuracy)
    return values.agg(q.alias("_q")).select(*[F.col("_q")[i].cast("double").alias(_qname(p)) for i, p in enumerate(probs)])


def _qname(p: float) -> str:
    return f"q{int(round(p * 100)):02d}"


def band(value: Column, q33: Column, q66: Column) -> Column:
    """'low' if v <= q33, 'medium' if q33 < v <= q66, 'high' if v > q66 (right-closed)."""
    return F.when(value <= q33, "low").when(value <= q66, "medium").when(value > q66, "high")


def band_grid(spark: SparkSession, labels=BANDS) -> DataFrame:
    """Every (actual_band, predicted_band) pair of the fixed labels."""
    return spark.createDataFrame([(a, p) for a in labels for p in labels], "actual_band string, predicted_band string")


def banded_confusion(
    preds: DataFrame, thresholds: DataFrame, actual: str = "total", predicted: str = "prediction"
) -> DataFrame:
    """3x3 matrix of actual versus predicted bands; absent pairs count 0."""
    q33 = thresholds.select("q33").scalar()
    q66 = thresholds.select("q66").scalar()
    banded = preds.select(
        band(F.col(actual), q33, q66).alias("actual_band"), band(F.col(predicted), q33, q66).alias("predicted_band")
    )
    counts = banded.groupBy("actual_band", "predicted_band").agg(F.count(F.lit(1)).alias("n"))
    grid = band_grid(preds.sparkSession)
    return grid.join(counts, ["actual_band", "predicted_band"], "left").select(
        "actual_band", "predicted_band", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def _with_features(body: str) -> str:
    from incidata.operators.timeseries import _FEATURES_CTE, _with_clean

    return _with_clean(_FEATURES_CTE + body)


# Reference SQL (DuckDB dialect) of the naive-predictor metrics, the exact
# tertile thresholds and the previous-month banded confusion matrix.
BASELINE_HOLDOUT_METRICS_SQL = _with_features(""",
p AS (
  SELECT 'lag_1' AS predictor, total, lag_1 AS prediction FROM split WHERE split = 'test'
  UNION ALL SELECT 'lag_12', total, lag_12 FROM split WHERE split = 'test'
),
m AS (
  SELECT predictor, sqrt(avg((total - prediction) ^ 2)) AS rmse, avg(abs(total - prediction)) AS mae,
         round(avg(100 * abs(total - prediction) / greatest(total, 1)), 2) AS mape
  FROM p GROUP BY 1
)
SELECT predictor, round(rmse, 1) AS rmse, round(mae, 1) AS mae, mape, greatest(0, 100 - mape) AS accuracy FROM m
""")

_THRESHOLDS_CTE = """,
vc AS (SELECT total AS v, count(*) AS c FROM features GROUP BY 1),
cum AS (SELECT v, sum(c) OVER (ORDER BY v) AS cum, sum(c) OVER () AS n FROM vc),
th AS (
  SELECT CAST(min(v) FILTER (WHERE cum >= 0.33 * n) AS DOUBLE) AS q33,
         CAST(min(v) FILTER (WHERE cum >= 0.66 * n) AS DOUBLE) AS q66 FROM cum
)
"""
BAND_THRESHOLDS_EXACT_SQL = _with_features(_THRESHOLDS_CTE + "SELECT * FROM th")
BANDED_CONFUSION_SQL = _with_features(
    _THRESHOLDS_CTE
    + """,
b AS (
  SELECT CASE WHEN total <= q33 THEN 'low' WHEN total <= q66 THEN 'medium' ELSE 'high' END AS a,
         CASE WHEN lag_1 <= q33 THEN 'low' WHEN lag_1 <= q66 THEN 'medium' ELSE 'high' END AS p
  FROM split, th WHERE split = 'test'
),
grid AS (SELECT a.x AS a, p.x AS p FROM (VALUES ('low'), ('medium'), ('high')) a(x), (VALUES ('low'), ('medium'), ('high')) p(x))
SELECT grid.a AS actual_band, grid.p AS predicted_band, CAST(count(b.a) AS BIGINT) AS n
FROM grid LEFT JOIN b ON grid.a = b.a AND grid.p = b.p GROUP BY 1, 2
"""
)
