"""Physical plans stay on the JVM, pre-aggregate and avoid needless shuffles."""

from keelson import specs
from keelson.operators.dedup import dedup_by_key
from keelson.plans import feeds, loads, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_load_plan(spark, sf_dir):
    plan = _plan(loads.fact_merge_actions(spark, sf_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "partial_max" in plan  # the dedup combines on each task before the shuffle
    # Dedup shuffle, then both join sides on the keys plus the salt that
    # spreads rows that can never match.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "__t_salt" in plan


def test_later_fact_loads_move_each_side_once(spark, sf_dir):
    source = dedup_by_key(feeds.read_feeds(spark, sf_dir), specs.TRIP_KEY, columns=specs.FACT_COLUMNS)
    stored = spark.read.parquet(f"{sf_dir}/trip_fact.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(loads._with_matches(stored, source, specs.TRIP_FACT, False))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SourceFile" not in plan  # it can't decide which row of a trip stays


def test_enrichment_broadcasts_the_small_dimensions(spark, sf_dir):
    plan = _plan(reports.trip_star_enriched(spark, sf_dir))
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan


def test_reports_aggregate_partially(spark, sf_dir):
    for df in (reports.hourly_pickups_by_zone(spark, sf_dir), feeds.duplicate_trip_report(spark, sf_dir)):
        plan = _plan(df)
        assert "partial_count" in plan
        assert "EvalPython" not in plan


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_projection_reaches_the_scan(spark, sf_dir):
    plan = _formatted(reports.zone_pair_flows(spark, sf_dir))
    assert "ReadSchema: struct<PickupLocationID:int,DropOffLocationID:int,TripDistance:double,TotalAmount:double,TripTimeMn:int>" in plan
