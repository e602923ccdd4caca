"""Drift, near times, guarded loads and the history of checks, on small rows."""

import datetime as dt
import json

import pytest

from keelson import specs
from keelson.plans import audit, drift, guarded, near_times
from keelson.sources.store import Layout, read_version, versions

FACT = specs.TRIP_FACT


def exact_distance(a, b):
    a, b = ([x for x in side if x is not None] for side in (a, b))
    share = lambda side, x: sum(v <= x for v in side) / len(side)
    return max(abs(share(a, x) - share(b, x)) for x in {*a, *b})


def test_drift_is_close_to_the_exact_distance(spark, sf_dir):
    fact = spark.read.parquet(f"{sf_dir}/trip_fact.parquet")
    halves = [fact.where(f"pmod(xxhash64(PickupDate, VendorID, DropOffDate), 2) = {i}") for i in (0, 1)]
    feeds = {"half": halves[0], "km": halves[0].withColumn("TripDistance", fact.TripDistance * 1.6), "none": fact.limit(0)}
    got = {(r.feed, r.column_name): r for r in drift.feed_drift(feeds, halves[1]).collect()}
    assert len(got) == 3 * len(drift.MEASURES)
    for (feed, column), r in got.items():
        if feed == "none":
            assert (r.feed_values, r.distance, r.drifted) == (0, None, None)
            continue
        own, known = ([x[0] for x in df.select(column).collect()] for df in (feeds[feed], halves[1]))
        assert abs(r.distance - exact_distance(own, known)) < 0.02
        assert r.feed_values == sum(x is not None for x in own)
        assert r.drifted == (feed == "km" and column == "TripDistance")


def test_near_times_equal_all_pairs(spark):
    at = lambda s: dt.datetime(2025, 3, 1) + dt.timedelta(seconds=s)
    schema = "VendorID int, PickupDate timestamp_ntz, DropOffDate timestamp_ntz, PickupLocationID int, DropOffLocationID int, TripTypeID int, RateCodeID int, PaymentTypeID int"
    trip = lambda vendor, a, b: (vendor, at(a), b if b is None else at(b), 1, 1, 1, 1, 1)
    stored = [trip(v, 50 * i, 600 + 7 * i) for v in (1, 2) for i in range(12)] + [trip(1, 0, 600), trip(1, 3, None)]
    new = [trip(1, 31 * i, 640 - 5 * i) for i in range(12)] + [trip(1, 0, 600), trip(1, 31, 635), trip(3, 0, 600), trip(2, 5, None)]
    got = near_times.near_time_keys(*[spark.createDataFrame(rows, schema) for rows in (new, stored)]).collect()
    expected = {
        (a[0], a[1], a[2], b[1], b[2]): (new.count(a), stored.count(b))
        for a in new for b in stored
        if a not in stored and a[0] == b[0] and None not in (a[2], b[2])
        and max(abs(a[1] - b[1]), abs(a[2] - b[2])) <= dt.timedelta(seconds=60)
    }
    assert expected and len(got) == len(expected)
    assert {
        (r.VendorID, r.delivered_pickup, r.delivered_dropoff, r.stored_pickup, r.stored_dropoff): (r.delivered_rows, r.stored_rows)
        for r in got
    } == expected


def test_a_load_that_breaks_its_suite_is_not_stored(spark, sf_dir, work_dir):
    suites = f"{work_dir}/suites"
    spark.range(1).write.json(suites)  # makes the folder
    for spec in specs.STAR:
        checks = json.loads(audit.read_suite(None, spec.name, audit.SUITES_DIR))
        if spec is FACT:
            checks["expectations"].append({"expectation_type": "row_count", "kwargs": {"max_value": 5}})
        with open(f"{suites}/{spec.name}.json", "w") as out:
            json.dump(checks, out)
    root = f"{work_dir}/lake"
    got = {r.table_name: r for r in guarded.guarded_load(spark, sf_dir, root=root, suite_dir=suites).collect()}
    layout = Layout(sf_dir, root)
    assert (got["trip_fact"].status, got["trip_fact"].failed_checks) == ("failed", [3])
    assert got["zone_dim"].failed_checks == [3, 4]
    for name, r in got.items():
        committed = [v for v in versions(spark, layout.location(name)) if v.committed]
        assert len(committed) == (r.status == "passed")
        assert r.rows_after == (r.rows_loaded if r.status == "passed" else r.rows_before)
        assert read_version(spark, layout.resolve(spark, name)).count() == r.rows_after
    # The same fact with its usual suite is stored.
    again = {r.table_name: r for r in guarded.guarded_load(spark, sf_dir, root=root).collect()}
    assert again["trip_fact"].status == "passed" and again["trip_fact"].rows_after == got["trip_fact"].rows_loaded


@pytest.mark.parametrize("extra", [[], [{"publish_error": "no schema"}]])
def test_history_counts_the_runs_that_evaluated_a_check(spark, extra):
    day = lambda n: dt.datetime(2025, 7, n, tzinfo=dt.timezone.utc)
    result = lambda ok: json.dumps([{"check_index": 1, "expectation_type": "row_count", "column_name": None, "success": ok}] + extra)
    rows = [("j", day(n), "r", "b", "t", "passed" if ok else "failed", result(ok)) for n, ok in ((3, True), (1, True), (2, False))]
    rows += [("j", day(4), "r", "b", "t", "error", "table cannot be read"), ("j", day(4), "r", "b", "u", "missing_suite", "none")]
    (r,) = audit.check_history(spark.createDataFrame(rows, audit.LOG_SCHEMA)).collect()
    assert (r.table_name, r.check_index, r.expectation_type, r.column_name) == ("t", 1, "row_count", None)
    assert (r.runs, r.passes, round(r.pass_rate, 3), r.latest_success) == (3, 2, 0.667, True)
    assert r.first_failure.astimezone(dt.timezone.utc) == day(2)
