"""Official places, level shifts and circumstance sequences against SQL, planted cases and brute force."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from incidata.operators import places, sequences, shifts
from incidata.plans import jobs
from tests.conftest import duck_over, rows


def same_rows(got, expected):
    def tidy(row):
        return tuple(round(x, 6) if isinstance(x, float) else x for x in row)

    return sorted(map(tidy, got), key=repr) == sorted(map(tidy, expected), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", [("resolve_places", places.RESOLVE_PLACES_SQL), ("circumstance_sequences", sequences.CIRCUMSTANCE_SEQUENCES_SQL)])
def test_matches_sql(spark, data_root, folder, name, sql):
    folder = os.path.join(data_root, folder)
    if not os.path.isdir(folder):
        pytest.skip("table folder not present")
    assert same_rows(rows(getattr(jobs, name)(spark, folder)), duck_over(folder).execute(sql).fetchall())


def test_planted_spellings_find_their_place(spark):
    records = [("05", "NORTE", "05001", "SAN JOSÉ")] * 5 + [("05", "NORTE", "05002", "PEÑA")] * 2 + [("07", "SUR", "07001", "PENA")]
    records += [("05", "norte ", "05001", "San Jose"), ("05", "NORTE", None, "san  josé"), ("05", "NORTE", None, "SAN JOSES"), (None, None, None, "PEÑA"),
                ("07", "SUR", None, "peña"), ("05", None, None, "ELSEWHERE"), ("09", None, None, None), (None, None, "05002", None)]
    found = places.resolve_places(spark.createDataFrame(records, "region_code string, region string, locality_code string, locality string"))
    official = {tuple(r[c] for c in places.PLACE): tuple(r[c] for c in places.OFFICIAL) for r in found.collect()}
    san_jose, pena = ("05", "NORTE", "05001", "SAN JOSÉ"), ("05", "NORTE", "05002", "PEÑA")
    assert official == {
        san_jose: san_jose, records[8]: san_jose, records[9]: san_jose, records[10]: san_jose, pena: pena, records[7]: records[7],
        # Two localities fit a name without a region; within region 07 only one does.
        records[11]: (None, None, None, None), records[12]: records[7],
        records[13]: ("05", "NORTE", None, None), records[14]: ("09", None, None, None), records[15]: pena}


def brute_spans(totals, least):
    """Every way to cut the series, priced in full."""
    n = len(totals)
    each = 3 * np.mean([(totals[i] - totals[i - 12]) ** 2 for i in range(12, n)]) / 2 * np.log(n)
    options = []
    for count in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), count):
            ends = [0, *cuts, n]
            if min(np.diff(ends)) >= least:
                cost = sum(((totals[a:b] - totals[a:b].mean()) ** 2).sum() for a, b in zip(ends, ends[1:]))
                options.append((round(cost + each * (count + 1), 6), count, ends[1:]))
    return min(options)[2]


def test_spans_equal_brute_force():
    random = np.random.default_rng(4)
    for i in range(40):
        n = int(random.integers(24, 44))
        levels = np.repeat(random.integers(0, 30, 4), 11)[:n]
        totals = levels + random.integers(0, 1 + i % 5 * 3, n)
        assert shifts.best_spans(totals) == brute_spans(totals.astype(float), 12)
    assert shifts.best_spans(np.full(60, 7)) == [60] and shifts.best_spans(np.arange(23)) == [23]


def test_a_planted_shift_is_dated(spark):
    days = [dt.date(2015 + m // 12, m % 12 + 1, 5) for m in range(61)]
    records = [("05", day, 10 if m < 30 else 2) for m, day in enumerate(days)] + [(None, days[3], 1)]
    clean = spark.createDataFrame(records, "region_code string, event_date date, quantity int")
    found = {(r.region_code, r.first_period, r.last_period, r.months) for r in shifts.level_shifts(clean).collect()}
    assert found == {(code, *span) for code in (None, "05") for span in ((201501, 201706, 30), (201707, 201912, 30))}


def test_sequences_ignore_the_same_day_and_other_places(spark):
    def at(day, modality, place="1"):
        return place, dt.date(2020, 1, 1) + dt.timedelta(day), modality

    records = [at(0, "END"), at(200, "END"), at(50, "FIGHT"), at(50, "FIGHT"), at(50, "REVENGE"), at(64, "REVENGE"), at(52, "REVENGE", "2"), at(90, None), (None, dt.date(2020, 3, 1), "FIGHT")]
    clean = spark.createDataFrame(records, "locality_code string, event_date date, modality string")
    found = {r[:2]: r[2:] for r in map(tuple, sequences.circumstance_sequences(clean).collect())}
    assert found == {("FIGHT", "REVENGE"): (2, 2, 0, None), ("REVENGE", "FIGHT"): (3, 0, 1, 0.0), ("REVENGE", "REVENGE"): (3, 1, 1, 1.0)}
    assert sequences.circumstance_sequences(clean.where(F.lit(False))).count() == 0


def test_sequences_meet_across_blocks_of_days(spark, sf_small):
    clean = jobs.clean_extract(spark, sf_small)
    found = [sorted(map(tuple, sequences.circumstance_sequences(clean, block_days=size).collect())) for size in (9, 10_000)]
    assert found[0] and found[0] == found[1]
