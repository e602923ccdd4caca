"""Promotions move all tables or none; the zone history keeps replaced rows."""

import datetime as dt

import pytest

from keelson import specs
from keelson.plans import history, loads, promotion, reruns
from keelson.sources.store import Layout


def test_promotion_moves_all_tables_or_none(spark, sf_dir, work_dir):
    rows = promotion.promote_branch(spark, sf_dir, root=work_dir).collect()
    first, second = ([r for r in rows if r.promotion == n] for n in (1, 2))
    seed = {r.table_name: r.rows for r in reruns.stored_rows(spark, Layout(sf_dir)).collect()}
    branch = Layout(sf_dir, work_dir, "r", "b1")
    loaded = {r.table_name: r.rows for r in reruns.stored_rows(spark, branch).collect()}
    assert {r.table_name: r.status for r in first}["zone_dim"] == "failed"
    assert not any(r.promoted for r in first) and {r.table_name: r.production_rows for r in first} == seed
    assert all(r.promoted and r.status == "passed" for r in second)
    assert {r.table_name: r.production_rows for r in second} == {t: n for t, n in loaded.items() if t != "zone_dim"}
    # Later loads go on from the promoted tables.
    production = branch.production()
    for spec in (specs.TRIP_FACT, specs.TRIP_MODE_DIM):
        assert loads.load_table(spark, production, spec).status == "ok"
    assert branch.read(spark, "trip_fact").count() == loaded["trip_fact"]


def test_history_keeps_replaced_rows_and_repeated_loads_add_none(spark):
    old = spark.createDataFrame(
        [(1, "a", "Old", "s", None, None), (2, "a", "Same", "s", None, None), (2, "a", "Same", "s", None, None)],
        "LocationID int, Borough string, Zone string, ServiceZone string, valid_from date, valid_to date",
    )
    feed = spark.createDataFrame(
        [(1, "a", "New", "s"), (2, "a", "Same", "s"), (3, None, "Added", "s")],
        "LocationID int, Borough string, Zone string, ServiceZone string",
    )
    days = [dt.date(2025, 7, 1), dt.date(2025, 7, 2)]
    once = history.load_history(old, feed, specs.ZONE_DIM, days[0])
    want = [
        (1, "New", days[0], None), (1, "Old", None, days[0]), (2, "Same", None, None), (2, "Same", None, None),
        (3, "Added", days[0], None),
    ]
    for result in (once, history.load_history(once, feed, specs.ZONE_DIM, days[1])):
        rows = result.select("LocationID", "Zone", "valid_from", "valid_to").collect()
        assert sorted(map(tuple, rows), key=lambda r: r[:2]) == want
    with pytest.raises(Exception, match="ambiguous"):
        history.load_history(old, feed.unionByName(feed), specs.ZONE_DIM, days[0]).collect()
