"""Loads, audits and streams report everything, and say so when they cannot."""

import json
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from keelson import specs
from keelson.functions.timefns import landing_lag_seconds
from keelson.plans import audit, loads, reruns
from keelson.sources import catalog
from keelson.sources.store import Layout, write_partitions
from keelson.streaming.sinks import SplitSink


def test_rows_outside_the_listed_partitions_stop_the_write(spark, work_dir):
    rows = spark.createDataFrame([("2025-03",), ("2025-04",)], "month string")
    with pytest.raises(ValueError, match="1 rows lie outside"):
        write_partitions(rows, f"{work_dir}/t", F.col("month"), ["2025-03"], [])


def test_backfill_keeps_month_ends_in_any_time_zone(spark, sf_dir, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        backfilled = reruns.monthly_backfill(spark, sf_dir).select(*specs.TRIP_KEY)
        loaded = loads.load_fact_trips(spark, sf_dir).select(*specs.TRIP_KEY)
        assert backfilled.exceptAll(loaded).isEmpty() and loaded.exceptAll(backfilled).isEmpty()
    finally:
        monkeypatch.undo()
        time.tzset()


def test_audit_publishes_readable_tables_and_logs_failures(spark, sf_dir, work_dir, monkeypatch):
    suites = f"{work_dir}/suites"
    shutil.copytree(audit.SUITES_DIR, suites)
    with open(f"{suites}/zone_dim.json", "w") as f:
        f.write("not json")
    published = []

    def publish(spark, layout, table, catalog=None):
        published.append(table)
        if table == "trip_fact":
            raise RuntimeError("no rights")

    monkeypatch.setattr(audit, "publish_branch_table", publish)
    layout = Layout(sf_dir, work_dir, "r", "b")
    rows = {r.table_name: r for r in audit.audit(spark, layout, suite_dir=suites, job_id="j1").collect()}
    # There is no rate-code dimension before its first load.
    assert sorted(published) == sorted(set(specs.AUDIT_ORDER) - {"rate_code_dim"})
    assert rows["zone_dim"].status == rows["rate_code_dim"].status == "error"
    assert json.loads(rows["trip_fact"].result)[-1] == {"publish_error": "no rights"}
    assert {r.job_id for r in rows.values()} == {"j1"}


def test_live_name_follows_production_until_the_branch_is_written(spark, sf_dir, work_dir):
    branch = Layout(sf_dir, work_dir, "r", "b")
    name = "live_zone_" + os.path.basename(work_dir).replace("-", "_")
    catalog.register_table(spark, branch, "zone_dim", name)
    one, two = spark.range(1), spark.range(2)
    branch.production().write(one, "zone_dim")
    assert spark.table(name).count() == 1
    branch.write(two, "zone_dim")
    branch.production().write(spark.range(5), "zone_dim")
    assert spark.table(name).count() == 2


def test_resumed_refresh_reports_the_same_rows(spark, sf_dir, work_dir):
    runs = [loads.refresh_star(spark, sf_dir, root=work_dir, run_id="n1").collect() for _ in range(2)]
    assert len(runs[0]) > 6 and sorted(runs[0]) == sorted(runs[1])


def test_on_time_rows_keep_their_columns_and_lags_their_fraction(spark, work_dir):
    batch = spark.createDataFrame([(1, "yellow", 80), (2, "green", 1)], "id int, feed string, lag_hours long")
    SplitSink(f"{work_dir}/late", f"{work_dir}/other", F.col("lag_hours") > 72, ("feed", "lag_hours"))(batch, 0)
    assert spark.read.parquet(f"{work_dir}/other/batch=000000000").columns == ["id"]
    row = spark.sql("SELECT timestamp_ntz'2025-01-01 00:00:00' AS e, timestamp'2025-01-04 00:00:00.8' AS i")
    assert row.select(landing_lag_seconds(F.col("i"), F.col("e"), F.col("e"))).first()[0] == 72 * 3600 + 0.8
