"""Forecast ranges and forecasts that add up, by their laws and by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from incidata.plans import jobs


def test_ranges_hold_the_forecast(spark, sf_small):
    ranges = {r.period_label: r for r in jobs.forecast_ranges(spark, sf_small).collect()}
    assert {k: r.total for k, r in ranges.items()} == dict(map(tuple, jobs.gbt_forecast(spark, sf_small).collect()))
    for r in ranges.values():
        assert r.lower - 0.5 <= r.total <= r.upper + 0.5 and r.lower >= 0 and r.margin > 0


def test_regions_sum_to_the_nation(spark, sf_small):
    rows = jobs.consistent_forecast_run(spark, sf_small)
    nation = F.col("region_code").isNull()
    sums = rows.groupBy("period_label").agg(F.sum(F.when(~nation, F.col("total"))).alias("parts"), F.sum(F.when(nation, F.col("total"))).alias("whole")).collect()
    assert len(sums) == 3 and all(abs(r.parts - r.whole) <= 1e-6 * max(r.whole, 1) for r in sums)
