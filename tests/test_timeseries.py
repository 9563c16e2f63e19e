import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from incidata.operators import evaluation, reports, timeseries
from incidata.plans import jobs

from .conftest import duck_over, rows


def _close(a, b):
    if len(a) != len(b):
        return False
    for r, s in zip(a, b):
        for x, y in zip(r, s):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or abs(x - y) > 1e-9:
                    return False
            elif x != y:
                return False
    return True


def _sorted(xs):
    return sorted(xs, key=lambda r: tuple((v is None, v) for v in r))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("lag_features", timeseries.LAG_FEATURES_SQL),
        ("temporal_split", timeseries.TEMPORAL_SPLIT_SQL),
        ("recursive_forecast_linear", timeseries.RECURSIVE_FORECAST_LINEAR_SQL),
        ("history_with_forecast_linear", timeseries.HISTORY_WITH_FORECAST_LINEAR_SQL),
        ("region_month_totals", timeseries.REGION_MONTH_TOTALS_SQL),
        ("lag_features_by_region", timeseries.LAG_FEATURES_BY_REGION_SQL),
        ("baseline_holdout_metrics", evaluation.BASELINE_HOLDOUT_METRICS_SQL),
        ("band_thresholds_exact", evaluation.BAND_THRESHOLDS_EXACT_SQL),
        ("banded_confusion", evaluation.BANDED_CONFUSION_SQL),
        ("flat_report_run", reports.FLAT_REPORT_RUN_SQL),
        ("report_page", reports.REPORT_PAGE_SQL),
    ],
)
def test_matches_sql(spark, data_root, which, name, sql):
    d = os.path.join(data_root, which)
    got = _sorted(rows(getattr(jobs, name)(spark, d)))
    exp = _sorted(duck_over(d).execute(sql).fetchall())
    assert _close(got, exp)


def test_recent_history_matches_sql(spark, sf_small):
    got = rows(jobs.recent_history(spark, sf_small))
    exp = sorted(duck_over(sf_small).execute(timeseries.RECENT_HISTORY_SQL).fetchall())
    assert got == exp and len(got) == 36


@pytest.fixture(scope="module")
def forty_months(spark):
    data = [(dt.date(2020 + i // 12, i % 12 + 1, 15), 100 + i) for i in range(40)]
    return spark.createDataFrame(data, "event_date date, quantity int")


def test_hand_features_and_split(forty_months):
    feats = timeseries.lag_features(timeseries.monthly_series(forty_months))
    got = rows(feats.orderBy("period").select("period", "lag_1", "lag_12", "trend"))
    assert len(got) == 28
    assert got[0] == (202101, 111.0, 100.0, 1.0)
    split = timeseries.temporal_split(feats)
    first_test = rows(split.where("split = 'test'").agg(F.min("period")))
    assert first_test == [(202105,)]


def test_split_needs_train_rows(spark, forty_months):
    feats = timeseries.lag_features(timeseries.monthly_series(forty_months))
    with pytest.raises(Exception, match="need more than"):
        timeseries.temporal_split(feats, test_size=28).collect()


def test_hand_metrics_and_bands(spark):
    preds = spark.createDataFrame([(0.0, 1.0), (10.0, 8.0), (20.0, 25.0), (40.0, 40.0)], "total double, prediction double")
    m = rows(evaluation.regression_metrics(preds))
    assert m == [(2.7, 2.0, 36.25, 63.75, 4)]
    th = spark.createDataFrame([(10.0, 20.0)], "q33 double, q66 double")
    conf = {(a, p): n for a, p, n in rows(evaluation.banded_confusion(preds, th))}
    assert [conf[("low", p)] for p in evaluation.BANDS] == [2, 0, 0]
    assert [conf[("medium", p)] for p in evaluation.BANDS] == [0, 0, 1]
    assert [conf[("high", p)] for p in evaluation.BANDS] == [0, 0, 1]


def test_exact_and_approx_thresholds(spark):
    vals = spark.createDataFrame([(float(v),) for v in [5, 1, 3, 2, 4, 4, 9, 7, 6, 8]], "total double")
    assert rows(evaluation.exact_thresholds(vals, "total")) == [(4.0, 6.0)]
    q33, q66 = rows(evaluation.approx_thresholds(vals, "total"))[0]
    ordered = sorted(r[0] for r in rows(vals))
    n = len(ordered)
    for q, p in ((q33, 0.33), (q66, 0.66)):
        assert any(ordered[r - 1] == q and abs(r - p * n) <= 0.01 * n + 1 for r in range(1, n + 1))
