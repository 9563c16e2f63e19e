import os

import pytest
from pyspark.sql import functions as F

from incidata.operators import cleaning, reports, star
from incidata.plans import jobs, warehouse
from incidata.schema import RAW_SCHEMA
from incidata.session import scratch_dir

from .conftest import duck_over, rows
from .test_cleaning import HAND_ROWS


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("dim_time", star.DIM_TIME_SQL),
        ("dim_location", star.DIM_LOCATION_SQL),
        ("dim_weapon", star.DIM_WEAPON_SQL),
        ("dim_modality", star.DIM_MODALITY_SQL),
    ],
)
def test_dimensions_match_sql(spark, data_root, which, name, sql):
    d = os.path.join(data_root, which)
    df = getattr(jobs, name)(spark, d)
    got = rows(df.orderBy(df.columns[0]))
    assert got == duck_over(d).execute(sql).fetchall()


def _sorted(xs):
    return sorted(xs, key=lambda r: tuple((v is None, v) for v in r))


def test_natural_key_fact_matches_sql(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = _sorted(rows(jobs.fact_natural_key(spark, d)))
    exp = _sorted(duck_over(d).execute(star.FACT_NATURAL_KEY_SQL).fetchall())
    assert got == exp


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_star_reports_equal_flat(spark, data_root, which):
    d = os.path.join(data_root, which)
    con = duck_over(d)
    pairs = [
        (jobs.star_region_year_totals, reports.REGION_YEAR_TOTALS_SQL),
        (jobs.star_top_weapon_zone, reports.TOP_WEAPON_ZONE_SQL),
        (jobs.star_monthly_trend, reports.MONTHLY_TREND_SQL),
        (jobs.star_top_sex_modality, reports.TOP_SEX_MODALITY_SQL),
    ]
    for job, sql in pairs:
        assert rows(job(spark, d)) == con.execute(sql).fetchall()


def test_lossless_fact_conserves_rows(spark, data_root):
    d = os.path.join(data_root, "odd")
    fact = jobs.warehouse_load(spark, d)
    staged = cleaning.stage_incidents(jobs.clean_extract(spark, d))
    assert rows(fact.agg(F.count(F.lit(1)), F.sum("quantity"))) == rows(staged.agg(F.count(F.lit(1)), F.sum("quantity")))
    built = warehouse.load_star(spark, warehouse.database_for(d))
    for dim, key in [(built.dim_time, "time_id"), (built.dim_location, "location_id"),
                     (built.dim_weapon, "weapon_id"), (built.dim_modality, "modality_id")]:
        assert fact.join(dim, key, "left_anti").count() == 0


def test_hand_star(spark):
    staged = cleaning.stage_incidents(cleaning.clean_incidents(spark.createDataFrame(HAND_ROWS, RAW_SCHEMA)))
    dims = star.build_dimensions(staged)
    assert [dims.dim_time.count(), dims.dim_location.count(), dims.dim_weapon.count(), dims.dim_modality.count()] == [4, 5, 3, 4]
    dow = dict(rows(dims.dim_time.select(F.date_format("event_date", "yyyy-MM-dd"), "day_of_week")))
    assert dow["2024-01-07"] == 0 and dow["2024-01-13"] == 6
    natural = star.build_fact_natural_key(staged, dims)
    assert rows(natural.agg(F.count(F.lit(1)), F.sum("quantity"))) == [(7, 13)]
    lossless = star.build_fact(staged, dims)
    assert rows(lossless.agg(F.count(F.lit(1)), F.sum("quantity"))) == [(6, 16)]


def test_load_is_idempotent_and_forceable(spark, sf_small):
    db = "incidata_test_idem"
    loc = scratch_dir(spark, "test-warehouse")
    calls = []

    def source():
        calls.append(1)
        return cleaning.stage_incidents(jobs.clean_extract(spark, sf_small))

    n1 = warehouse.warehouse_load(spark, source, db, loc).count()
    n2 = warehouse.warehouse_load(spark, source, db, loc).count()
    assert n1 == n2 and len(calls) == 1
    warehouse.warehouse_load(spark, source, db, loc, force=True)
    assert len(calls) == 2
    assert not spark.catalog.tableExists(f"{db}.{warehouse.STAGING}")


def test_fact_plan_broadcasts_dimensions(spark, sf_small):
    staged = cleaning.stage_incidents(jobs.clean_extract(spark, sf_small))
    dims = star.build_dimensions(staged)
    plan = star.build_fact(staged, dims)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan


def test_one_pass_dimensions_equal_single_ones(spark, data_root):
    d = os.path.join(data_root, "odd")
    staged = cleaning.stage_incidents(jobs.clean_extract(spark, d))
    together = star.build_dimensions(staged)
    for name, single in [("dim_time", star.dim_time), ("dim_location", star.dim_location),
                         ("dim_weapon", star.dim_weapon), ("dim_modality", star.dim_modality)]:
        a = getattr(together, name)
        assert sorted(rows(a), key=str) == sorted(rows(single(staged)), key=str)


def test_natural_key_fact_broadcasts_its_dimensions_at_once(spark, sf_small):
    staged = jobs._staged(spark, sf_small)
    fact = star.build_fact_natural_key(staged, star.build_dimensions(staged))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan


def test_load_makes_no_copy_of_the_staged_rows(spark, sf_small, monkeypatch):
    db, build, copied = "incidata_test_no_copy", star.build_fact, []

    def watched(staged, dims):
        copied.append(spark.catalog.tableExists(f"{db}.{warehouse.STAGING}"))
        return build(staged, dims)

    monkeypatch.setattr(star, "build_fact", watched)
    staged = jobs._staged(spark, sf_small)
    fact = warehouse.warehouse_load(spark, lambda: staged, db, scratch_dir(spark, "test-warehouse"))
    assert copied == [False] and fact.count() == staged.count()
