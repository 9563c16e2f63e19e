"""Alerts of the feed: the same for every batching and restart, on made-up records."""

import datetime as dt
import json
import random

import pytest

from incidata.streaming import alerts

START = dt.datetime(2024, 5, 1)


def made_up_feed():
    """Made-up feed records in fetch order, with repeated, undated and uncounted ones."""
    own = random.Random(3)
    records = []
    for i in range(160):
        quantity = own.choice(["1", "1", "2", "0", "-1", "n/a", None])
        records.append({"event_date": own.choice(["2024-04-01T00:00:00.000", "2024-04-02", "UNKNOWN"]), "locality_code": own.choice([*"abcdefgh", None]),
                        "quantity": quantity, "fetched_at": (START + dt.timedelta(minutes=i // 2)).strftime("%Y-%m-%dT%H:%M:%SZ")})
    return records


def expected(records, victims):
    sums, found = {}, {}
    for r in records:
        count = {"2": 2, "0": 0, "-1": 0}.get(r["quantity"], 1)
        if r["locality_code"] and r["event_date"] != "UNKNOWN":
            case = r["locality_code"], r["event_date"][:10]
            sums[case] = sums.get(case, 0) + count
            if sums[case] >= victims:
                found.setdefault(case, r["fetched_at"])
    return {(*case, at) for case, at in found.items()}


@pytest.mark.parametrize("parts", [1, 3])
def test_alerts_do_not_depend_on_batches(spark, tmp_path, parts):
    records = made_up_feed()
    landing = tmp_path / "landing"
    landing.mkdir()
    for part in range(parts):
        own = records[len(records) * part // parts:len(records) * (part + 1) // parts]
        (landing / f"{part}.json").write_text("\n".join(map(json.dumps, own)))
        # Each run starts anew from the checkpoint.
        alerts.start_alerts(spark, str(landing), str(tmp_path / "alerts"), str(tmp_path / "state")).awaitTermination()
    got = [(r.locality_code, str(r.event_date), r.alerted_at.strftime("%Y-%m-%dT%H:%M:%SZ")) for r in spark.read.parquet(str(tmp_path / "alerts")).collect()]
    assert set(got) == expected(records, 4) and len(got) == len(set(got)) > 5


def test_days_of_a_month_share_their_states(spark, tmp_path):
    # Made-up records: 5 localities on 28 days, one victim each.
    records = [{"event_date": f"2024-04-{day:02d}", "locality_code": locality, "quantity": "1", "fetched_at": "2024-05-01T00:00:00Z"} for day in range(1, 29) for locality in "abcde"]
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "0.json").write_text("\n".join(map(json.dumps, records)))
    query = alerts.start_alerts(spark, str(landing), str(tmp_path / "alerts"), str(tmp_path / "state"))
    query.awaitTermination()
    states = max(operator["numRowsTotal"] for progress in query.recentProgress for operator in progress["stateOperators"])
    assert 1 <= states <= 5
