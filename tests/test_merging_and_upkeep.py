"""Merging branches, past names, and reports kept up to date, on small rows."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson import specs
from keelson.operators.asof import as_of_join
from keelson.operators.dedup import repeat_rows
from keelson.plans import loads, merging, summaries, upkeep
from keelson.plans.feeds import read_feeds
from keelson.sources.store import Layout, read_manifest, read_version, versions

FACT = specs.TRIP_FACT


def rows_of(spark, path):
    return Counter(map(tuple, read_version(spark, path).collect()))


def test_as_of_join_takes_the_latest_version_before(spark):
    versions = spark.createDataFrame(
        [(1, 5, "b"), (1, 2, "a"), (1, 9, None), (None, 1, "x"), (2, None, "y"), (2, 4, "c"), (2, 4, "d")], "k int, since int, name string"
    )
    # The key and the names clash on purpose.
    rows = [(1, 1), (1, 2), (1, 8), (1, 8), (1, 9), (2, 4), (3, 4), (None, 4), (2, None)]
    got = as_of_join(spark.createDataFrame(rows, "k int, at int"), versions, "k", "at", "k", "since")
    names = [None, "a", "b", "b", None, "d", None, None, None]
    assert Counter(map(tuple, got.collect())) == Counter((*r, n) for r, n in zip(rows, names))


def test_rows_repeat_as_often_as_told(spark):
    rows = spark.createDataFrame([("a", 3), ("b", 0), ("c", 10_000), ("d", -1), ("e", 4096)], "x string, n long")
    got = repeat_rows(rows, "n", "i").groupBy("x").agg(F.count("*"), F.count_distinct("i"), F.min("i"), F.max("i")).collect()
    assert {tuple(r) for r in got} == {("a", 3, 3, 0, 2), ("c", 10_000, 10_000, 0, 9_999), ("e", 4096, 4096, 0, 4095)}


def test_merging_moves_only_rows_that_differ(spark):
    counted = spark.createDataFrame(
        [(1, "a", 1, 1, 1), (2, "b", 1, 0, 1), (2, "c", 0, 2, 0), (None, "d", 3, 3, 2)],
        "k int, x string, __base long, __branch long, __production long",
    )
    changes = merging.branch_changes(counted, ["k"])
    assert [tuple(r) for r in changes.collect()] == [(2, False)]
    stored = spark.createDataFrame(changes.collect(), changes.schema)
    merged = merging.merge_rows(counted, stored, ["k"])
    assert Counter(map(tuple, merged.collect())) == {(1, "a"): 1, (2, "c"): 2, (None, "d"): 2}
    for df, step in ((changes, "Aggregate"), (merged, "Join")):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "Filter" in plan[plan.index(step) :]


@pytest.fixture()
def diverged(spark, sf_dir, work_dir):
    """A branch and production that both start from the stored fact."""
    branch = Layout(sf_dir, work_dir, "r", "b")
    base = loads.split_by_month(spark, branch.production(), FACT)
    return branch, base, read_version(spark, base).persist()


def test_changes_of_different_trips_merge(spark, diverged):
    branch, base, start = diverged
    january, last = F.col("PickupDate") < "2025-02-01", F.col("PickupDate") >= "2025-06-01"
    loads.split_by_month(spark, branch, FACT, start.where(~january | (F.col("VendorID") != 1)))
    doubled = start.withColumn("TotalAmount", F.when(last, F.col("TotalAmount") * 2).otherwise(F.col("TotalAmount")))
    loads.split_by_month(spark, branch.production(), FACT, doubled)
    merge = merging.merge_branch(spark, branch, base)
    assert merge.merged and spark.read.parquet(merge.conflicts).isEmpty()
    assert rows_of(spark, merge.path) == Counter(map(tuple, doubled.where(~january | (F.col("VendorID") != 1)).collect()))


def test_a_conflict_leaves_production_alone_unless_the_branch_wins(spark, diverged):
    branch, base, start = diverged
    trip = start.where("VendorID = 2 AND DropOffDate IS NOT NULL AND TripTypeID IS NOT NULL").orderBy(*specs.TRIP_KEY).first()
    own = F.struct(*specs.TRIP_KEY).eqNullSafe(F.struct(*[F.lit(trip[k]).cast(start.schema[k].dataType) for k in specs.TRIP_KEY]))
    mode = lambda text: start.withColumn("TripModeID", F.when(own, text).otherwise(F.col("TripModeID")))
    loads.split_by_month(spark, branch, FACT, mode("ours"))
    theirs = loads.split_by_month(spark, branch.production(), FACT, mode("theirs"))
    stopped = merging.merge_branch(spark, branch, base)
    assert (stopped.merged, stopped.path) == (False, theirs)
    assert branch.production().resolve(spark, FACT.name) == theirs
    assert [r.PickupDate for r in spark.read.parquet(stopped.conflicts).collect()] == [trip.PickupDate]
    won = merging.merge_branch(spark, branch, base, branch_wins=True)
    assert rows_of(spark, won.path) == Counter(map(tuple, mode("ours").collect()))


def test_months_keep_few_folders_however_many_loads(spark, sf_dir, work_dir, monkeypatch):
    monkeypatch.setattr(loads, "MONTH_FOLDERS", 3)
    bounded, plain = Layout(sf_dir, f"{work_dir}/a"), Layout(sf_dir, f"{work_dir}/b")
    for _ in range(5):
        result = loads.load_table(spark, bounded, FACT)
        folders = Counter(p["key"] for p in read_manifest(spark, result.path)["parts"])
        assert max(folders.values()) <= 3
    monkeypatch.setattr(loads, "MONTH_FOLDERS", 100)
    for _ in range(5):
        other = loads.load_table(spark, plain, FACT)
    assert result.counts == other.counts
    assert rows_of(spark, result.path) == rows_of(spark, other.path)


def test_the_daily_report_follows_every_load_also_after_a_stop(spark, sf_dir, work_dir, monkeypatch):
    update, calls = upkeep.update_daily_revenue, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 4:
            raise KeyboardInterrupt
        return update(*args)

    monkeypatch.setattr(upkeep, "update_daily_revenue", stopping)
    with pytest.raises(KeyboardInterrupt):
        upkeep.daily_revenue_upkeep(spark, sf_dir, root=work_dir)
    report = upkeep.daily_revenue_upkeep(spark, sf_dir, root=work_dir).collect()
    facts = versions(spark, f"{work_dir}/production/{FACT.name}")
    latest = max(r.loaded_month for r in report)
    fact = read_version(spark, facts[-1].path)
    expected = fact.groupBy(F.to_date("PickupDate")).agg(F.count("*"), F.round(F.coalesce(F.sum("TotalAmount"), F.lit(0.0)), 4))
    assert {(r.pickup_day, r.trips, round(r.revenue, 4)) for r in report if r.loaded_month == latest} == set(map(tuple, expected.collect()))
    assert len(facts) == 1 + len({r.loaded_month for r in report})


def test_summaries_estimate_any_range_of_months(spark, sf_dir, work_dir):
    landed = read_feeds(spark, sf_dir).withColumn("month", F.trunc("IngestedAt", "month")).persist()
    got = summaries.distinct_trips_any_months(spark, sf_dir, root=work_dir).collect()
    months = sorted(r[0] for r in landed.select("month").distinct().collect())
    assert {(r.first_month, r.last_month) for r in got} == {(a, b) for a in months for b in months if a <= b}
    for r in got:
        own = landed.where(F.col("month").between(r.first_month, r.last_month))
        assert r.landed_rows == own.count()
        assert abs(r.approx_trips / own.select(*specs.TRIP_KEY).distinct().count() - 1) < 0.05


def test_zone_versions_take_one_row_per_list(spark):
    from keelson.plans.history import zone_versions

    zones = spark.createDataFrame(
        [(1, "B", "b", None), (1, "A", "b", "s"), (1, "A", None, "s"), (None, "A", "a", "s"), (2, None, None, None)],
        "LocationID int, Borough string, Zone string, ServiceZone string",
    )
    day = dt.date(2025, 1, 1)
    got = {(r.LocationID, r.Borough, r.Zone, r.ServiceZone, r.valid_from) for r in zone_versions([(day, zones)]).collect()}
    assert got == {(1, "A", "b", "s", day), (2, None, None, None, day)}


def test_only_changed_rows_meet_the_months_written_anew(spark, sf_dir, work_dir, monkeypatch):
    layout, met = Layout(sf_dir, work_dir), []
    first = loads.load_table(spark, layout, FACT)
    known = read_version(spark, first.path).dropna(subset=list(FACT.keys)).dropDuplicates(list(FACT.keys))
    latest = known.agg(F.max("PickupDate")).first()[0]
    at = F.col("PickupDate") == F.lit(latest)
    changed = known.where(at & F.col("TotalAmount").isNotNull()).count()
    source = known.withColumn("TotalAmount", F.when(at, F.col("TotalAmount") + 1).otherwise(F.col("TotalAmount")))
    update = loads.update_only
    monkeypatch.setattr(loads, "update_only", lambda target, rows, *a, **k: met.append(rows.count()) or update(target, rows, *a, **k))
    second = loads.load_table(spark, layout, FACT, source=source)
    assert met == [changed] and changed
    assert (second.counts["insert"], second.counts["update"]) == (0, changed)
    assert sum(second.counts.values()) == sum(first.counts.values()) == read_version(spark, second.path).count()
