import os

import pytest
from pyspark.sql import functions as F

from incidata.operators import reports
from incidata.operators.ordering import asc_nulls_last, number_rows
from incidata.plans import jobs

from .conftest import duck_over, rows

CASES = [
    ("region_year_totals", reports.REGION_YEAR_TOTALS_SQL),
    ("top_weapon_zone", reports.TOP_WEAPON_ZONE_SQL),
    ("monthly_trend", reports.MONTHLY_TREND_SQL),
    ("top_localities", reports.TOP_LOCALITIES_SQL),
    ("top_sex_modality", reports.TOP_SEX_MODALITY_SQL),
]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_report_matches_sql(spark, data_root, which, name, sql):
    d = os.path.join(data_root, which)
    got = rows(getattr(jobs, name)(spark, d))
    assert got == duck_over(d).execute(sql).fetchall()


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("v"))
    out = number_rows(df.repartition(5), asc_nulls_last("v"), "n", num_partitions=4)
    got = rows(out.orderBy("n").select("n", "v"))
    assert got == [(i + 1, i) for i in range(1000)]


def test_number_rows_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("B",)], "s string")
    got = rows(number_rows(df, asc_nulls_last("s"), "n").orderBy("n").select("s"))
    assert got == [("B",), ("a",), ("b",), (None,)]


def test_report_page(spark, sf_small):
    full = rows(jobs.region_year_totals(spark, sf_small))
    page = rows(jobs.report_page(spark, sf_small, "region_year_totals", 1, 20))
    assert [p[0] for p in page] == list(range(21, 21 + len(page)))
    assert [(p[1], int(p[2]), p[3]) for p in page] == [(r[0], r[1], r[2]) for r in full[20:40]]
    assert rows(jobs.report_page(spark, sf_small, "top_weapon_zone", 5, 20)) == []


def test_top_k_plan_avoids_full_sort(spark, sf_small):
    plan = jobs.top_weapon_zone(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_sql_over_temporary_views(spark, sf_small):
    from incidata.plans.sqlviews import sql_over

    clean = jobs.clean_extract(spark, sf_small)
    via_sql = sql_over(
        spark,
        "SELECT region, year(event_date) AS year, sum(quantity) AS total FROM {clean} GROUP BY 1, 2 "
        "ORDER BY year DESC, total DESC, region ASC NULLS LAST",
        clean=clean,
    )
    assert rows(via_sql) == rows(jobs.region_year_totals(spark, sf_small))
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("clean_")]


def test_labels(spark):
    from incidata.functions.labels import month_label, sex_modality_label

    df = spark.createDataFrame([("FEMALE", "ROBBERY", 2024, 3), (None, "BRAWL", 2004, 12), ("MALE", None, 999, 1)],
                               "sex string, modality string, year int, month int")
    got = rows(df.select(sex_modality_label(F.col("sex"), F.col("modality")), month_label(F.col("year"), F.col("month"))))
    assert got == [("F — ROBBERY", "2024-03"), ("— — BRAWL", "2004-12"), ("M — —", "0999-01")]


def test_number_rows_with_ties_is_gap_free(spark):
    df = spark.createDataFrame([(v,) for v in [3, 1, 3, 2, 3, 1]], "v int")
    got = rows(number_rows(df, asc_nulls_last("v"), "n", num_partitions=3).orderBy("n").select("n", "v"))
    assert [n for n, _ in got] == [1, 2, 3, 4, 5, 6]
    assert [v for _, v in got] == [1, 1, 2, 3, 3, 3]
