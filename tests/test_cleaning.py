import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from incidata.functions.parsing import cast_quantity, parse_dmy_date, parse_event_date
from incidata.operators import cleaning
from incidata.operators.cleaning import CLEAN_INCIDENTS_SQL
from incidata.schema import RAW_SCHEMA
from incidata.sources.extract import normalize_headers, read_extract

from .conftest import duck_over, rows

# Hand-sized raw records (invented): duplicates, a null date, an impossible
# date, odd counts, a second spelling of one locality code, a null weapon.
HAND_ROWS = [
    ("2024-01-07T00:00:00.000", "05", "NORTH", "05001", "ALDA", "URBAN", "M", "FIREARM", "DISPUTE", "COMMON", "2"),
    ("2024-01-07T00:00:00.000", "05", "NORTH", "05001", "ALDA", "URBAN", "M", "FIREARM", "DISPUTE", "COMMON", "2"),
    ("2024-01-13", "05", "NORTH", "05001", "ALDA", "RURAL", "F", "BLADE", "DISPUTE", None, None),
    ("2024-03-01", "08", "SOUTH", "08001", "PEÑA", "URBAN", "F", "BLADE", "ROBBERY", "RARE", "abc"),
    ("2024-03-01", "08", "SOUTH", "08001", "PENA", "URBAN", "M", "FIREARM", "ROBBERY", "COMMON", "2.5"),
    ("2024-03-02", "08", "SOUTH", "08002", "LOMA", "URBAN", "M", None, "ROBBERY", "COMMON", "7"),
    ("2024-02-30", "08", "SOUTH", "08002", "LOMA", "URBAN", "M", "BLADE", "ROBBERY", "COMMON", "9"),
    (None, "08", "SOUTH", "08002", "LOMA", "URBAN", "M", "BLADE", "ROBBERY", "COMMON", "9"),
]


@pytest.fixture(scope="module")
def hand(spark):
    return spark.createDataFrame(HAND_ROWS, RAW_SCHEMA)


def test_date_rules(spark):
    cases = {
        "2024-01-07T00:00:00.000": dt.date(2024, 1, 7),
        "2024/1/7": dt.date(2024, 1, 7),
        " 2024-01-07 ": dt.date(2024, 1, 7),
        "2024-01-07 10:00": dt.date(2024, 1, 7),
        "2011": None,
        "2016-06": None,
        "2013-02-30": None,
        "07/01/2014": None,
        "": None,
        "UNKNOWN": None,
        "12024-01-07": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(rows(df.select("s", parse_event_date(F.col("s")))))
    assert got == cases


def test_dmy_dates(spark):
    cases = {"07/01/2014": dt.date(2014, 1, 7), "7/1/2014": dt.date(2014, 1, 7), "31/02/2014": None,
             "00/00/0000": None, "2014-01-07": None, "": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert dict(rows(df.select("s", parse_dmy_date(F.col("s"))))) == cases


def test_quantity_rules(spark):
    cases = {"1.5": 2, "2.5": 3, "2.0": 2, "1e1": 10, " 1 ": 1, "": 1, "n/a": 1, "3000000000": 1,
             "-1": -1, "0": 0, "-2.5": -3, "1E+2": 100, "NaN": 1, "Infinity": 1, None: 1}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert dict(rows(df.select("s", cast_quantity(F.col("s"))))) == cases


def test_hand_clean(hand):
    clean = cleaning.clean_incidents(hand)
    got = rows(clean.agg(F.count(F.lit(1)), F.sum("quantity")))
    assert got == [(6, 16)]
    months = rows(clean.groupBy(F.month("event_date")).agg(F.sum("quantity")).orderBy(F.month("event_date")))
    assert months == [(1, 5), (3, 11)]


def test_rejects_account_for_input(hand):
    rej = cleaning.extract_rejects(hand)
    assert sorted(r.reason for r in rej.collect()) == ["invalid date", "missing date"]
    assert cleaning.clean_incidents(hand).count() + rej.count() == hand.count()


def test_stage_fills_only_null_category(spark):
    df = spark.createDataFrame(
        [("2024-01-01", None), ("2024-01-02", ""), ("2024-01-03", " "), ("2024-01-04", "X")],
        "event_date string, category string",
    )
    staged = cleaning.stage_incidents(cleaning.clean_incidents(df))
    assert sorted(r.category for r in staged.collect()) == ["", " ", "SIN DATO", "X"]


def test_normalize_headers_keeps_values(spark):
    df = spark.createDataFrame([(" x ", "1", "keep")], ["EVENT DATE", "QUANTITY", "other"])
    out = normalize_headers(df)
    assert out.columns == ["event_date", "quantity", "other"]
    assert rows(out) == [(" x ", "1", "keep")]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_clean_matches_sql(spark, data_root, which):
    d = os.path.join(data_root, which)
    clean = cleaning.clean_incidents(read_extract(spark, os.path.join(d, "incident_extract.parquet")))
    con = duck_over(d)
    exp = con.execute(f"SELECT count(*), sum(quantity), count(DISTINCT event_date) FROM ({CLEAN_INCIDENTS_SQL})").fetchall()
    got = rows(clean.agg(F.count(F.lit(1)), F.sum("quantity"), F.countDistinct("event_date")))
    assert got == exp
    raw_n = con.execute("SELECT count(*) FROM incident_extract").fetchall()[0][0]
    rej = cleaning.extract_rejects(read_extract(spark, os.path.join(d, "incident_extract.parquet")))
    assert rej.count() + got[0][0] == raw_n


def test_value_maps_cover_input(spark, sf_small):
    raw = read_extract(spark, os.path.join(sf_small, "incident_extract.parquet"))
    n = raw.count()
    dates = cleaning.parse_event_date_map(raw)
    qty = cleaning.cast_quantity_map(raw)
    assert rows(dates.agg(F.sum("rows"))) == [(n,)]
    assert rows(qty.agg(F.sum("rows"))) == [(n,)]
    assert dates.where(F.col("raw").isNull()).count() == 1
    assert rows(qty.where(F.col("raw") == "1.5").select("quantity")) == [(2,)]


def test_time_part_may_hold_line_breaks(spark):
    # Made-up raw text: a date whose time part carries a line break.
    df = spark.createDataFrame([("2024-01-07T00:00\n:00",), ("2024-01-07\n",)], "s string")
    got = [r[0] for r in df.select(parse_event_date(F.col("s"))).collect()]
    assert got == [dt.date(2024, 1, 7), dt.date(2024, 1, 7)]


def test_clean_schema(hand):
    from incidata.schema import CLEAN_SCHEMA

    clean = cleaning.clean_incidents(hand)
    assert [(f.name, f.dataType) for f in clean.schema] == [(f.name, f.dataType) for f in CLEAN_SCHEMA]


def test_recommended_settings_scale_with_cores():
    from incidata.session import recommended_settings

    conf = recommended_settings(executor_cores=4, executors=1000)
    assert conf["spark.sql.adaptive.enabled"] == "true" and conf["spark.sql.shuffle.partitions"] == "12000"


def test_usual_dates_are_read_by_the_rules_of_all_others(spark):
    # Made-up texts on both sides of the usual form yyyy-mm-dd.
    cases = {"2016-06-05": "2016-06-05", "2016-06-05T23:59:59.000": "2016-06-05", " 2016/06/05 ": "2016-06-05", "2016-06-5T": "2016-06-05", "2016-6-05": "2016-06-05",
             "2016-06-05\x01": None, "2016-06-5\x7f": None, "2016-06-31": None, "2016-06-051": None, "+216-06-05": None, "2016-06": None, None: None}
    df = spark.createDataFrame([(s,) for s in cases], "s string")
    assert {s: d and str(d) for s, d in rows(df.select("s", parse_event_date(F.col("s"))))} == cases
