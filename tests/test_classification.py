import math
import os

import pytest
from pyspark.sql import functions as F
from incidata.plans import jobs


def _norm(r):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in r)


def _key(r):
    return tuple((v is None, str(v)) for v in r)


def _same(a, b):
    return sorted(map(_norm, a), key=_key) == sorted(map(_norm, b), key=_key)


def test_estimates_keep_all_victims(spark, sf_small):
    clean = jobs.clean_extract(spark, sf_small)
    year = F.year("event_date").alias("year")
    totals = {r[:2]: r[2] for r in map(tuple, clean.groupBy(year, "region_code").agg(F.sum("quantity")).collect())}
    found = jobs.category_estimate_run(spark, sf_small)
    sums = {r[:2]: r[2] for r in map(tuple, found.groupBy("year", "region_code").agg(F.sum("estimated")).collect())}
    assert totals.keys() == sums.keys() and all(abs(totals[k] - sums[k]) < 1e-6 * max(1, abs(totals[k])) for k in totals)
    recorded = found.groupBy("category").agg(F.sum("recorded")).collect()
    assert dict(map(tuple, recorded)) == dict(map(tuple, clean.where("category IS NOT NULL").groupBy("category").agg(F.sum("quantity")).collect()))
