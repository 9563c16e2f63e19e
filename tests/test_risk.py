"""Locality forecasts: their rows, what they may know, and their error against a plain mean."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from incidata.operators.risk import locality_risk
from incidata.plans import jobs

CLEAN = "event_date date, locality_code string, quantity int"


def months_back(period, n):
    count = period // 100 * 12 + period % 100 - 1 - n
    return count // 12 * 100 + count % 12 + 1


def invented_incidents():
    """Made-up incidents: two steady places, one that begins late, one new in the last month."""
    rng = np.random.default_rng(5)
    found = []
    for m in range(48):
        day = dt.date(2020 + m // 12, m % 12 + 1, 3)
        found += [(day, "A", int(q)) for q in rng.poisson(4, 5)] + [(day, "B", int(rng.poisson(1)))]
        if m >= 44:
            found.append((day, "late", 2))
    return found + [(dt.date(2023, 12, 30), "new", 1), (dt.date(2023, 12, 31), None, 7)]


def test_rows_and_actual_values(spark):
    rows = invented_incidents()
    got = {(r.period, r.locality_code): r for r in locality_risk(spark.createDataFrame(rows, CLEAN)).collect()}
    first = {code: min(d.year * 100 + d.month for d, c, _ in rows if c == code) for code in ("A", "B", "late", "new")}
    periods = [months_back(202312, n) for n in range(13)]
    assert set(got) == {(p, c) for p in periods for c, f in first.items() if f < p}
    for (period, code), r in got.items():
        total = sum(q for d, c, q in rows if c == code and d.year * 100 + d.month == period)
        assert r.actual == (None if period == 202312 else total)
        assert r.expected >= 0


def test_later_incidents_change_no_forecast(spark):
    clean = spark.createDataFrame(invented_incidents(), CLEAN)
    later = F.col("event_date") >= "2023-07-01"
    changed = clean.withColumn("quantity", F.when(later, F.col("quantity") * 9).otherwise(F.col("quantity")))

    def forecasts(df):
        return {(r.period, r.locality_code): r.expected for r in locality_risk(df).where("period <= 202307").collect()}

    before, after = forecasts(clean), forecasts(changed)
    assert before.keys() == after.keys() and len(before) > 10
    assert np.allclose([before[k] for k in before], [after[k] for k in before], rtol=1e-9)


def test_no_incidents_and_a_single_month(spark):
    assert locality_risk(spark.createDataFrame([], CLEAN)).count() == 0
    assert locality_risk(spark.createDataFrame([(dt.date(2024, 1, 1), "A", 1)], CLEAN)).count() == 0


def test_error_is_below_that_of_the_yearly_mean(spark, sf_small):
    clean = jobs.clean_extract(spark, sf_small)
    past = [r for r in locality_risk(clean).collect() if r.actual is not None]
    by_month = clean.groupBy("locality_code", F.date_format("event_date", "yyyyMM").cast("int").alias("p")).agg(F.sum("quantity").alias("q"))
    totals = {(r.locality_code, r.p): r.q for r in by_month.collect()}
    means = [sum(totals.get((r.locality_code, months_back(r.period, n)), 0) for n in range(1, 13)) / 12 for r in past]
    model = np.mean([(r.expected - r.actual) ** 2 for r in past])
    assert model < np.mean([(m - r.actual) ** 2 for m, r in zip(means, past)])
