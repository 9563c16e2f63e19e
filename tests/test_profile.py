import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from incidata.operators import profile
from incidata.plans import jobs

from .conftest import duck_over, rows


def _sorted(xs):
    return sorted(xs, key=lambda r: tuple((v is None, v) for v in r))


def _approx(a, b):
    return len(a) == len(b) and all(
        all((x == pytest.approx(y) if isinstance(x, float) else x == y) for x, y in zip(r, s)) for r, s in zip(a, b)
    )


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("value_distribution", profile.VALUE_DISTRIBUTION_SQL),
        ("null_profile", profile.NULL_PROFILE_SQL),
        ("location_code_conflicts", profile.LOCATION_CODE_CONFLICTS_SQL),
        ("filtered_kpis", profile.FILTERED_KPIS_SQL),
        ("filtered_breakdown", profile.FILTERED_BREAKDOWN_SQL),
    ],
)
def test_profiles_match_sql(spark, data_root, which, name, sql):
    d = os.path.join(data_root, which)
    got = _sorted(rows(getattr(jobs, name)(spark, d)))
    exp = _sorted(duck_over(d).execute(sql).fetchall())
    assert _approx(got, exp)


def test_filters(spark):
    df = spark.createDataFrame(
        [
            (dt.date(2024, 1, 1), "05", "MALE", "URBAN", 2),
            (dt.date(2024, 1, 31), None, "FEMALE", "RURAL", 3),
            (dt.date(2024, 2, 1), "08", None, None, 5),
        ],
        "event_date date, region_code string, sex string, zone string, quantity int",
    )
    kpi = rows(profile.filtered_kpis(df, first="2024-01-01", last="2024-01-31"))
    assert kpi == [(2, 5, 0.5)]
    assert rows(profile.filtered_kpis(df, region_codes=["05", "08"])) == [(2, 7, 0.7)]
    assert rows(profile.filtered_kpis(df, sexes=["X"])) == [(0, 0, 0.0)]
    assert rows(profile.filtered_kpis(df.where(F.lit(False)))) == [(0, 0, None)]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("feed_fetch_delay", profile.FETCH_DELAY_PROFILE_SQL),
        ("extract_repeated_records", profile.REPEATED_RECORDS_SQL),
        ("weekday_zone_profile", profile.WEEKDAY_ZONE_PROFILE_SQL),
    ],
)
def test_added_profiles_match_sql(spark, data_root, which, name, sql):
    d = os.path.join(data_root, which)
    got = _sorted(rows(getattr(jobs, name)(spark, d)))
    exp = _sorted(duck_over(d).execute(sql).fetchall())
    assert _approx(got, exp)


def test_repeated_records_cover_input(spark, sf_small):
    out = jobs.extract_repeated_records(spark, sf_small)
    n = spark.read.parquet(os.path.join(sf_small, "incident_extract.parquet")).count()
    assert rows(out.agg(F.sum("rows"))) == [(n,)]


def test_filters_match_sql_on_real_rows(spark, data_root):
    from incidata.operators.cleaning import CLEAN_INCIDENTS_SQL

    d = os.path.join(data_root, "odd")
    filters = dict(first="2010-03-01", last="2015-12-31", region_codes=["05", "83", "11"], sexes=["FEMALE", "MALE"],
                   zones=["URBAN"])
    where = (
        "event_date BETWEEN DATE '2010-03-01' AND DATE '2015-12-31' AND region_code IN ('05', '83', '11') "
        "AND sex IN ('FEMALE', 'MALE') AND zone IN ('URBAN')"
    )
    con = duck_over(d)
    exp = con.execute(
        f"WITH clean AS ({CLEAN_INCIDENTS_SQL}) SELECT count(*) FILTER (WHERE {where}), "
        f"coalesce(sum(quantity) FILTER (WHERE {where}), 0), "
        f"coalesce(sum(quantity) FILTER (WHERE {where}), 0) / sum(quantity) FROM clean"
    ).fetchall()
    got = rows(jobs.filtered_kpis(spark, d, **filters))
    assert _approx(got, exp)
    breakdown = jobs.filtered_breakdown(spark, d, **filters)
    exp_b = con.execute(
        f"WITH clean AS ({CLEAN_INCIDENTS_SQL}) SELECT weapon, count(*), sum(quantity) FROM clean WHERE {where} GROUP BY 1"
    ).fetchall()
    got_b = rows(breakdown.where("dimension = 'weapon'").select("value", "records", "total"))
    assert _sorted(got_b) == _sorted(exp_b)
    shares = rows(breakdown.groupBy("dimension").agg(F.sum("share")))
    assert all(abs(s - 1.0) < 1e-9 for _, s in shares)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("region_weapon_trend", profile.REGION_WEAPON_TREND_SQL),
        ("locality_concentration", profile.LOCALITY_CONCENTRATION_SQL),
        ("region_zone_share_trend", profile.REGION_ZONE_SHARE_TREND_SQL),
    ],
)
def test_trend_and_concentration_match_sql(spark, data_root, which, name, sql):
    d = os.path.join(data_root, which)
    got = _sorted(rows(getattr(jobs, name)(spark, d)))
    exp = _sorted(duck_over(d).execute(sql).fetchall())
    assert _approx(got, exp)


def test_trend_gap_year_counts_from_zero(spark):
    df = spark.createDataFrame(
        [(dt.date(2010, 5, 1), "R", "W", 3), (dt.date(2011, 5, 1), "R", "W", 5), (dt.date(2013, 1, 1), "R", "W", 2)],
        "event_date date, region string, weapon string, quantity int",
    )
    got = rows(profile.region_weapon_trend(df).orderBy("year").select("year", "previous_total", "change"))
    assert got == [(2010, None, None), (2011, 3, 2), (2013, 0, 2)]


def test_cube_and_shares_add_up(spark, sf_small):
    staged = jobs.stage_incidents(spark, sf_small)
    records, total = staged.agg(F.count("*"), F.sum("quantity")).first()
    levels = jobs.incident_cube(spark, sf_small).groupBy("summed_over").agg(F.sum("records"), F.sum("total")).collect()
    assert sorted(map(tuple, levels)) == [(level, records, total) for level in range(16)]
    shares = jobs.category_by_circumstance(spark, sf_small)
    assert shares.agg(F.sum("total")).first()[0] == total
    assert shares.groupBy("year", "modality").agg(F.sum("share").alias("s")).where("abs(s - 1) > 1e-9").isEmpty()


def test_fetch_delay_reads_the_feed_once(spark, sf_small):
    plan = jobs.feed_fetch_delay(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
