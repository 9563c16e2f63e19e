"""Hot spots, delivery comparison, chart series, warehouse refresh, forecast horizons and the cluster run."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from incidata.operators import cleaning, profile, reports
from incidata.plans import jobs, runs, warehouse
from incidata.schema import INCIDENT_FIELDS
from incidata.session import scratch_dir

from .conftest import duck_over, rows


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.locality_surge, profile.LOCALITY_SURGE_SQL), (jobs.star_chart_series, reports.STAR_CHART_SERIES_SQL)])
def test_matches_sql(spark, data_root, which, job, sql):
    d = os.path.join(data_root, which)
    got, expected = sorted(rows(job(spark, d))), sorted(duck_over(d).execute(sql).fetchall())
    assert len(got) == len(expected) > 0
    for a, b in zip(got, expected):
        assert a == pytest.approx(b) if isinstance(a[-1], float) and a[0] == b[0] and not isinstance(a[2], str) else a == b


def test_reconciliation_sums_to_every_source(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = jobs.source_reconciliation(spark, d)
    compared = rows(got)
    assert len({r[:3] for r in compared}) == len(compared)
    assert all(r[9] == (len({r[3], r[4], r[5]}) == len({r[6], r[7], r[8]}) == 1) for r in compared)
    for name, clean in [("extract", jobs.clean_extract(spark, d)), ("feed", jobs.clean_feed(spark, d))]:
        assert rows(got.agg(F.sum(f"{name}_records"), F.sum(f"{name}_total"))) == rows(clean.agg(F.count("*"), F.sum("quantity")))


def _full_rows(built):
    """The star's fact with its members instead of ids."""
    fact = built.fact
    for dim in built.dimensions().values():
        fact = fact.join(dim, dim.columns[0])
    return Counter(rows(fact.select(*INCIDENT_FIELDS)))


def test_refresh_adds_what_is_missing_once(spark, data_root):
    d, database = os.path.join(data_root, "odd"), "incidata_test_refresh"
    staged = cleaning.stage_incidents(jobs.clean_extract(spark, d))
    arrivals = cleaning.stage_incidents(jobs.clean_feed(spark, d))
    warehouse.warehouse_load(spark, lambda: staged, database, scratch_dir(spark, "test-refresh"))
    before = {name: rows(dim) for name, dim in warehouse.load_star(spark, database).dimensions().items()}
    size = warehouse.warehouse_refresh(spark, arrivals, database).count()
    built = warehouse.load_star(spark, database)
    assert _full_rows(built) == Counter(rows(staged.select(*INCIDENT_FIELDS))) | Counter(rows(arrivals.select(*INCIDENT_FIELDS)))
    for name, dim in built.dimensions().items():
        after = rows(dim)
        assert set(before[name]) <= set(after) and sorted(r[0] for r in after) == list(range(1, len(after) + 1))
    assert warehouse.warehouse_refresh(spark, arrivals.repartition(5), database).count() == size
    assert warehouse.warehouse_exists(spark, database)


def test_cluster_run_writes_scores_of_its_assignment(spark, sf_small):
    out = scratch_dir(spark, "test-clusters")
    found = runs.cluster_mining_run(jobs.clean_extract(spark, sf_small), out)
    scores = spark.read.parquet(f"{out}/scores").collect()
    chosen = [r for r in scores if r.chosen]
    assert len(scores) == 6 and len(chosen) == 1 and chosen[0].score == max(r.score for r in scores)
    assert found.agg(F.avg("silhouette")).first()[0] == pytest.approx(chosen[0].score)
    assert found.select("cluster").distinct().count() == chosen[0].k == spark.read.parquet(f"{out}/box_stats").count() / 3
