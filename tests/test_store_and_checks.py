"""The versioned branch store, feed schema checks, quality checks, the audit
log and catalog names, on small built tables."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from keelson import specs
from keelson.operators.checks import Check, evaluate
from keelson.plans import audit, loads
from keelson.sources.catalog import branch_schema, publish_branch_table, register_table, snapshot_table
from keelson.sources.store import Layout, current_version, write_version
from keelson.sources.tables import SchemaMismatch, read_feed


def _table(spark, path, data, schema):
    spark.createDataFrame(data, schema).write.parquet(path)


def test_branch_reads_production_until_its_first_write(spark, work_dir):
    inputs = os.path.join(work_dir, "in")
    _table(spark, f"{inputs}/t.parquet", [(1,)], "k int")
    base = Layout(inputs, os.path.join(work_dir, "store"))
    b1, b2 = base.on_branch("r", "b1"), base.on_branch("r", "b2")
    assert b1.read(spark, "t").count() == 1
    b1.write(spark.createDataFrame([(1,), (2,)], "k int"), "t")
    assert b1.read(spark, "t").count() == 2
    assert b2.read(spark, "t").count() == 1  # other branches are untouched
    assert base.read(spark, "t").count() == 1  # and so is production
    base.write(spark.createDataFrame([(9,)], "k int"), "t")
    assert [r.k for r in b2.read(spark, "t").collect()] == [9]  # b2 still follows production
    assert b1.read(spark, "t").count() == 2


def test_a_repo_without_a_branch_is_rejected(work_dir):
    with pytest.raises(ValueError):
        Layout(work_dir, work_dir, "r", None)


def test_failed_write_keeps_previous_contents(spark, work_dir):
    location = os.path.join(work_dir, "t")
    first = write_version(spark.createDataFrame([(1,)], "k int"), location)
    bad = spark.createDataFrame([(1,)], "k int").select(
        F.when(F.col("k") == 1, F.raise_error(F.lit("boom"))).otherwise(F.col("k")).alias("k")
    )
    with pytest.raises(Exception):
        write_version(bad, location)
    assert current_version(spark, location).path == first
    again = write_version(spark.createDataFrame([(2,)], "k int"), location)
    assert current_version(spark, location).path == again != first


def test_failed_dimension_load_leaves_the_table_unchanged(spark, data_root, work_dir):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    layout = Layout(odd, os.path.join(work_dir, "store"))
    result = loads.load_table(spark, layout, specs.ZONE_DIM)
    assert result.status == "failed"
    assert layout.resolve(spark, "zone_dim") == layout.input_path("zone_dim")


def test_read_feed_checks_the_schema_before_reading(spark, work_dir):
    good = os.path.join(work_dir, "good.parquet")
    spark.createDataFrame([], specs.FEED_SCHEMA).withColumn("extra", F.lit(1)).write.parquet(good)
    df = read_feed(spark, good, specs.FEED_SCHEMA)
    assert df.columns == specs.FEED_COLUMNS + ["extra"]
    bad = os.path.join(work_dir, "bad.parquet")
    spark.createDataFrame([], specs.FEED_SCHEMA).withColumn("VendorID", F.lit("x")).write.parquet(bad)
    with pytest.raises(SchemaMismatch, match="VendorID"):
        read_feed(spark, bad, specs.FEED_SCHEMA)
    missing = os.path.join(work_dir, "missing.parquet")
    spark.createDataFrame([], specs.FEED_SCHEMA).drop("TipAmount").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="TipAmount"):
        read_feed(spark, missing, specs.FEED_SCHEMA)


def test_checks_follow_their_definitions(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 3), (None, 4), (None, 5)], "v int, w bigint")
    checks = [
        Check("column_exists", "v"),
        Check("column_exists", "V"),
        Check("column_type", "w", "int"),
        Check("column_unique", "v"),
        Check("column_unique", "missing"),
        Check("row_count", None, None, 1, 5),
    ]
    res = {r[1]: r for r in evaluate(df, checks, "t")}
    assert res[1][4] is True and res[2][4] is False
    assert res[3][4] is False and res[3][5] == "bigint"  # a bigint fails an int check
    assert res[4][6:9] == (5, 2, 2) and res[4][4] is False
    assert res[5][4] is False and res[5][9]  # a raising check fails alone
    assert res[6][4] is True and res[6][5] == "5"


@pytest.mark.parametrize("n,ok", [(0, False), (1, True), (5, True), (6, False)])
def test_row_count_bounds_are_inclusive(spark, n, ok):
    df = spark.range(n)
    assert evaluate(df, [Check("row_count", None, None, 1, 5)], "t")[0][4] is ok


def test_unique_passes_on_empty_and_all_null(spark):
    for df in (spark.createDataFrame([], "v int"), spark.createDataFrame([(None,), (None,)], "v int")):
        assert evaluate(df, [Check("column_unique", "v")], "t")[0][4] is True


def test_missing_and_malformed_suites_and_unreadable_tables(spark, work_dir):
    suites = os.path.join(work_dir, "suites")
    os.makedirs(suites)
    with open(os.path.join(suites, "broken.json"), "w") as fh:
        fh.write("{not json")
    with open(os.path.join(suites, "gone.json"), "w") as fh:
        json.dump({"expectations": [{"expectation_type": "row_count", "kwargs": {"min_value": 1}}]}, fh)
    assert audit.validate_table(spark, "nosuite", None, suite_dir=suites).status == "missing_suite"
    assert audit.validate_table(spark, "broken", None, suite_dir=suites).status == "error"
    assert audit.validate_table(spark, "gone", os.path.join(work_dir, "nope"), suite_dir=suites).status == "error"


def test_audit_log_stores_text_intact_and_only_appends(spark, work_dir):
    log = os.path.join(work_dir, "log")
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # A made-up verdict message containing a single quote.
    audit.append_audit_log(spark, [("j1", ts, "r", "b", "t", "error", "it's broken")], log)
    audit.append_audit_log(spark, [("j2", ts, "r", "b", "t", "passed", "[]")], log)
    got = sorted(audit.read_audit_log(spark, log).select("job_id", "result").collect())
    assert [tuple(r) for r in got] == [("j1", "it's broken"), ("j2", "[]")]


def test_empty_job_id_becomes_the_run_time():
    ts = dt.datetime(2025, 2, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)
    assert audit.run_stamp("", ts) == ("20250203040506000007", ts)


def test_branch_schemas_never_collide():
    a, b = branch_schema("r", "a-b"), branch_schema("r", "a0b")
    assert a != b
    for name in (a, b):
        assert name.replace("_", "").isalnum()


def test_names_follow_commits_and_snapshots_do_not(spark, work_dir):
    inputs = os.path.join(work_dir, "in")
    _table(spark, f"{inputs}/t.parquet", [(1,)], "k int")
    layout = Layout(inputs, os.path.join(work_dir, "store"), "r", "x-y")
    schema = branch_schema("r", "x-y", namespace=layout.root)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    live = register_table(spark, layout, "t", f"{schema}.t_live")
    snap = snapshot_table(spark, layout, "t", f"{schema}.t_snap")
    published = publish_branch_table(spark, layout, "t")
    layout.write(spark.createDataFrame([(1,), (2,)], "k int"), "t")
    assert spark.table(f"`{schema}`.t_live").count() == 2
    assert spark.table(f"`{schema}`.t_snap").count() == 1
    assert spark.table(".".join(f"`{p}`" for p in published.split("."))).count() == 1
    assert register_table(spark, layout, "t", live) == live  # a second registration is a no-op


def test_fact_load_rewrites_only_touched_months(spark, sf_dir, work_dir):
    from keelson.operators.dedup import dedup_by_key
    from keelson.plans.feeds import read_feeds
    from keelson.sources.store import read_manifest

    layout = Layout(sf_dir, os.path.join(work_dir, "store"))
    first = loads.load_table(spark, layout, specs.TRIP_FACT)
    before = read_manifest(spark, first.path)
    assert len(before["parts"]) >= 6
    march = read_feeds(spark, sf_dir).filter(F.date_format("PickupDate", "yyyy-MM") == "2025-03")
    second = loads.load_table(
        spark, layout, specs.TRIP_FACT, source=dedup_by_key(march, specs.TRIP_KEY), key_rows=march
    )
    after = read_manifest(spark, second.path)
    changed = {p["key"] for p in after["parts"] if p not in before["parts"]}
    assert changed == {"2025-03"}  # every other month is carried over by reference
    assert sum(second.counts.values()) == layout.read(spark, "trip_fact").count()
    # The same as upserting into the whole table.
    whole = loads.merge_preview(
        spark, Layout(sf_dir), specs.TRIP_FACT,
        source=dedup_by_key(march, specs.TRIP_KEY), target=loads.read_version(spark, first.path),
    ).drop("action")
    assert sorted(map(str, whole.collect())) == sorted(map(str, layout.read(spark, "trip_fact").collect()))


def test_months_that_only_gain_rows_keep_their_folders(spark, sf_dir, work_dir):
    from keelson.sources.store import read_manifest

    layout = Layout(sf_dir, os.path.join(work_dir, "store"))
    first = loads.load_table(spark, layout, specs.TRIP_FACT)
    before = read_manifest(spark, first.path)["parts"]
    stored = layout.read(spark, "trip_fact").dropna(subset=specs.TRIP_KEY)
    one = {m: stored.where(F.date_format("PickupDate", "yyyy-MM") == m).limit(1) for m in ("2025-03", "2025-04")}
    # March gains a trip and holds one that is sent again as it was; an April trip changes.
    source = one["2025-03"].unionByName(one["2025-03"].withColumn("VendorID", F.lit(77))).unionByName(
        one["2025-04"].withColumn("TotalAmount", F.lit(-12345.0)).fillna(0.0, ["TotalAmount"])
    )
    source = spark.createDataFrame(source.collect(), source.schema)
    whole = loads.merge_preview(spark, layout, specs.TRIP_FACT, source=source)
    actions = {r.action: r["count"] for r in whole.groupBy("action").count().collect()}
    want = sorted(map(str, whole.drop("action").collect()))
    result = loads.load_table(spark, layout, specs.TRIP_FACT, source=source)
    after = read_manifest(spark, result.path)["parts"]
    assert {p["key"] for p in before if p not in after} == {"2025-04"}
    assert [p["rows"] for p in after if p["key"] == "2025-03" and p not in before] == [1]
    assert sorted(map(str, layout.read(spark, "trip_fact").collect())) == want
    assert {a: n for a, n in result.counts.items() if n} == actions


def test_quarantine_writes_accepted_and_quarantined_tables(spark, sf_dir, work_dir):
    from keelson.plans import feeds

    out = os.path.join(work_dir, "q")
    rows = feeds.trip_quarantine(spark, sf_dir, out)
    accepted = spark.read.parquet(os.path.join(out, "status=accepted"))
    quarantined = spark.read.parquet(os.path.join(out, "status=quarantined"))
    assert accepted.filter(F.size("reasons") > 0).count() == 0
    assert quarantined.filter(F.size("reasons") == 0).count() == 0
    assert accepted.count() + quarantined.count() == rows.count() == feeds.read_feeds(spark, sf_dir).count()


def test_monthly_backfill_resumes_after_a_stop(spark, sf_dir, work_dir):
    from keelson.operators.dedup import dedup_by_key
    from keelson.plans import reruns
    from keelson.plans.feeds import read_feeds
    from keelson.sources.store import versions

    root = os.path.join(work_dir, "store")
    layout = Layout(sf_dir, root)
    feeds_df = read_feeds(spark, sf_dir)
    # A stop after the first two months were stored.
    for month in ("2025-01", "2025-02"):
        part = feeds_df.filter(F.date_format("PickupDate", "yyyy-MM") == month)
        result = loads.load_table(
            spark, layout, specs.TRIP_FACT, run_id=f"backfill-{month}",
            source=dedup_by_key(part, specs.TRIP_KEY), key_rows=part,
        )
        assert result.status == "ok"
    resumed = reruns.monthly_backfill(spark, sf_dir, root=root)
    runs = [v.run_id for v in versions(spark, layout.location("trip_fact")) if v.committed]
    assert runs.count("backfill-2025-01") == 1 and runs.count("backfill-2025-02") == 1
    full = reruns.monthly_backfill(spark, sf_dir, root=os.path.join(work_dir, "other"))
    assert sorted(map(str, resumed.collect())) == sorted(map(str, full.collect()))
    again = reruns.monthly_backfill(spark, sf_dir, root=root)  # everything stored: nothing reloads
    assert len([v for v in versions(spark, layout.location("trip_fact")) if v.committed]) == len(runs)
    assert again.count() == resumed.count()


def test_registering_an_existing_name_changes_nothing(spark, work_dir):
    inputs = os.path.join(work_dir, "in")
    _table(spark, f"{inputs}/t.parquet", [(1,)], "k int")
    base = Layout(inputs, os.path.join(work_dir, "store"))
    b1, b2 = base.on_branch("r", "one"), base.on_branch("r", "two")
    schema = branch_schema("r", "names", namespace=base.root)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    name = register_table(spark, b1, "t", f"{schema}.t")
    register_table(spark, b2, "t", name)  # exists already: a no-op
    b2.write(spark.createDataFrame([(7,), (8,), (9,)], "k int"), "t")
    assert spark.table(f"`{schema}`.t").count() == 1  # still b1's table
    b1.write(spark.createDataFrame([(1,), (2,)], "k int"), "t")
    assert spark.table(f"`{schema}`.t").count() == 2


def test_resumed_refresh_equals_an_uninterrupted_one(spark, sf_dir, work_dir):
    from keelson.plans import reruns

    resumed = sorted(map(tuple, reruns.restart_refresh_star(spark, sf_dir, root=os.path.join(work_dir, "a")).collect()))
    layout = Layout(sf_dir, os.path.join(work_dir, "b"), "r", "b1")
    loads.run_refresh(spark, layout, run_id="once")
    assert resumed == sorted(map(tuple, reruns.stored_rows(spark, layout).collect()))
