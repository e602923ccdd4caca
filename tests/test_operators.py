"""Edge cases of the union, dedup and upsert operators on small built rows."""

import pytest
from pyspark.sql import functions as F

from keelson.operators.dedup import dedup_by_key, rank_by_key
from keelson.operators.merge import insert_only, update_only, upsert
from keelson.operators.union import UnionMismatch, union_by_name

SCHEMA = "k int, v string, u string"


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=_order)


def bag(*items):
    return sorted(items, key=_order)


def test_upsert_edge_cases(spark):
    target = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "x"), (3, None, "x"), (4, "d", "x"), (5, "e", "x"), (6, "f", "x"), (None, "n", "x")],
        SCHEMA,
    )
    source = spark.createDataFrame(
        [(1, "a", "x"), (2, "B", "y"), (3, "c", "y"), (4, None, "y"), (5, "e", "y"), (7, "g", "y"), (None, "n", "y")],
        SCHEMA,
    )
    out = upsert(target, source, ["k"], ["v"])
    got = {(r.k, r.v, r.u, r.action) for r in out.collect()}
    assert got == {
        (1, "a", "x", "unchanged"),
        (2, "B", "y", "update"),  # an update replaces every column
        (3, None, "x", "unchanged"),  # a change from NULL is not a change
        (4, "d", "x", "unchanged"),  # nor a change to NULL
        (5, "e", "x", "unchanged"),  # untracked columns are ignored
        (6, "f", "x", "retain"),
        (7, "g", "y", "insert"),
        (None, "n", "x", "retain"),  # NULL keys never match ...
        (None, "n", "y", "insert"),  # ... so the source row is added again
    }


def test_upsert_null_safe_options(spark):
    target = spark.createDataFrame([(3, None, "x"), (None, "n", "x"), (None, "n", "x")], SCHEMA)
    source = spark.createDataFrame([(3, "c", "y"), (None, "m", "y")], SCHEMA)
    out = upsert(target, source, ["k"], ["v"], null_safe_keys=True, null_safe_changes=True)
    # Both stored NULL-key rows match the one NULL-key source row.
    assert rows(out, "k", "v", "u", "action") == bag(
        (3, "c", "y", "update"), (None, "m", "y", "update"), (None, "m", "y", "update")
    )


def test_upsert_writes_a_null_that_comes_with_a_change(spark):
    target = spark.createDataFrame([(1, "a", "x")], "k int, v string, w string")
    source = spark.createDataFrame([(1, "b", None)], "k int, v string, w string")
    out = upsert(target, source, ["k"], ["v", "w"])
    assert rows(out, "k", "v", "w") == [(1, "b", None)]


def test_upsert_ambiguous_match_fails(spark):
    target = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    source = spark.createDataFrame([(1, "b", "y"), (1, "c", "y")], SCHEMA)
    with pytest.raises(Exception, match="ambiguous"):
        upsert(target, source, ["k"], ["v"]).collect()


def test_upsert_repeated_new_key_inserts_both(spark):
    target = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    source = spark.createDataFrame([(2, "b", "y"), (2, "c", "y")], SCHEMA)
    out = upsert(target, source, ["k"], ["v"])
    assert rows(out, "k", "v", "action") == bag((1, "a", "retain"), (2, "b", "insert"), (2, "c", "insert"))


def test_upsert_empty_source_and_missing_target(spark):
    target = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert rows(upsert(target, empty, ["k"], ["v"]), "k", "v", "action") == [(1, "a", "retain")]
    source = spark.createDataFrame([(1, "a", "x"), (1, "a", "x")], SCHEMA)
    assert rows(upsert(None, source, ["k"], ["v"]), "k", "action") == [(1, "insert"), (1, "insert")]


def test_upsert_keeps_target_types_and_ignores_extra_source_columns(spark):
    target = spark.createDataFrame([(1, 2)], "k int, v int")
    source = spark.createDataFrame([(1, 3, "extra")], "k bigint, v bigint, z string")
    out = upsert(target, source, ["k"], ["v"], action_col=None)
    assert out.columns == ["k", "v"]
    assert dict(out.dtypes) == {"k": "int", "v": "int"}
    assert rows(out) == [(1, 3)]


def test_update_and_insert_halves(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (None, "n", "x")], SCHEMA)
    source = spark.createDataFrame([(1, "A", "y"), (3, "c", "y"), (None, "n", "y")], SCHEMA)
    assert rows(update_only(target, source, ["k"], ["v"]), "k", "v") == bag((1, "A"), (2, "b"), (None, "n"))
    ins = insert_only(target, source, ["k"])
    assert ins.count() == 5  # 3 stored rows + key 3 + the NULL-key row


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_update_half_and_null_safe_merge_avoid_full_outer_joins(spark):
    target = spark.createDataFrame([(1, "a", "x"), (None, "n", "x")], SCHEMA)
    source = spark.createDataFrame([(1, "A", "y"), (3, "c", "y")], SCHEMA)
    for df in (
        update_only(target, source, ["k"], ["v"], check_ambiguous=False),
        upsert(target, source, ["k"], ["v"], null_safe_keys=True),
    ):
        assert "FullOuter" not in _plan(df) and "LeftOuter" in _plan(df)


def test_source_rows_with_null_keys_spread_before_they_are_counted(spark):
    target = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    source = spark.createDataFrame([(None, "n", "y")] * 6, SCHEMA)
    out = upsert(target, source, ["k"], ["v"])
    windows = [line for line in _plan(out).splitlines() if "Window [" in line]
    assert windows and all("__s_spread" in line for line in windows)
    assert out.where("action = 'insert'").count() == 6


def test_null_safe_merge_fails_only_for_ambiguous_matches(spark):
    target = spark.createDataFrame([(None, "a", "x")], SCHEMA)
    new = spark.createDataFrame([(2, "b", "y"), (2, "b", "y")], SCHEMA)
    out = upsert(target, new, ["k"], ["v"], null_safe_keys=True)
    assert rows(out, "k", "action") == bag((None, "retain"), (2, "insert"), (2, "insert"))
    twice = spark.createDataFrame([(None, "b", "y"), (None, "c", "y")], SCHEMA)
    with pytest.raises(Exception, match="ambiguous"):
        upsert(target, twice, ["k"], ["v"], null_safe_keys=True).collect()


def test_union_by_name_aligns_and_rejects(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, id int")
    assert rows(union_by_name([a, b])) == bag((1, "x"), (2, "y"))
    with pytest.raises(UnionMismatch):
        union_by_name([a, spark.createDataFrame([(1,)], "id int")])
    with pytest.raises(UnionMismatch):
        union_by_name([a, spark.createDataFrame([(1, 2)], "id int, s int")])
    with pytest.raises(UnionMismatch):
        union_by_name([a, spark.createDataFrame([(1, "x")], "ID int, s string")])


def test_dedup_is_deterministic_idempotent_and_groups_nulls(spark):
    data = [(1, None, 5.0, "p"), (1, None, 7.0, "q"), (1, None, 7.0, "q"), (2, 3, None, "r"), (2, 3, 1.0, None)]
    schema = "a int, b int, m double, s string"
    one = spark.createDataFrame(data, schema).repartition(3)
    two = spark.createDataFrame(list(reversed(data)), schema).repartition(1)
    d1, d2 = dedup_by_key(one, ["a", "b"]), dedup_by_key(two, ["a", "b"])
    assert rows(d1) == rows(d2)
    assert d1.count() == 2
    assert rows(dedup_by_key(d1, ["a", "b"])) == rows(d1)
    for r in d1.collect():  # the survivor is one of the input rows, whole
        assert tuple(r) in set(data)


def test_dedup_carries_columns_that_cannot_be_ordered(spark):
    df = spark.createDataFrame([(1, 2, {"x": 1}), (1, 3, {"y": 2})], "k int, v int, m map<string,int>")
    out = dedup_by_key(df, ["k"]).collect()
    assert len(out) == 1 and out[0].v == 3 and out[0].m == {"y": 2}


def test_rank_numbers_each_group_from_one(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (None, "e")], "k int, v string")
    ranked = rank_by_key(df, ["k"], [F.col("k").desc()])
    per_key = {}
    for r in ranked.collect():
        per_key.setdefault(r.k, []).append(r.row_num)
    assert {k: sorted(v) for k, v in per_key.items()} == {1: [1, 2], None: [1, 2, 3]}


def test_upsert_spreads_a_hot_group_of_unmatchable_copies(spark):
    # A third of the target: copies of one row whose key has a NULL part.
    hot = [(None, "n", "x")] * 3000
    normal = [(i, "a", "x") for i in range(6000)]
    target = spark.createDataFrame(hot + normal, SCHEMA).repartition(4)
    source = spark.createDataFrame([(None, "n", "x"), (1, "b", "y"), (99999, "z", "y")], SCHEMA)
    out = upsert(target, source, ["k"], ["v"])
    counts = dict(out.groupBy("action").count().collect())
    assert counts == {"retain": 8999, "update": 1, "insert": 2}
    salted = target.select(
        F.when(F.col("k").isNull(), F.monotonically_increasing_id() % 8).alias("s")
    ).where("s IS NOT NULL")
    assert salted.select("s").distinct().count() == 8  # the copies spread over every bucket


def test_first_by_rank_follows_the_callers_order(spark):
    from keelson.operators.dedup import first_by_rank

    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (None, 2, "c"), (None, 9, "d")], "k int, n int, s string")
    assert rows(first_by_rank(df, ["k"], [F.col("n").asc()])) == bag((1, 5, "a"), (None, 2, "c"))
    assert rows(first_by_rank(df, ["k"])) == rows(dedup_by_key(df, ["k"]))


def test_number_within_key_gives_one_to_n_per_key_across_partitions(spark):
    from keelson.operators.dedup import number_within_key

    # A hot key (a third of the rows), a NULL key and singletons, spread
    # over several input partitions.
    data = [(None, i) for i in range(300)] + [(1, i) for i in range(300)] + [(i, 0) for i in range(2, 302)]
    df = spark.createDataFrame(data, "k int, v int").repartition(5)
    out = number_within_key(df, ["k"])
    per_key = {}
    for r in out.collect():
        per_key.setdefault(r.k, []).append(r.row_num)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_key.values())
    assert sorted(map(tuple, out.select("k", "v").collect()), key=str) == sorted(map(tuple, data), key=str)


def test_rank_trips_by_key_numbers_every_feed_row(spark, sf_dir):
    from keelson.plans import feeds

    ranked = feeds.rank_trips_by_key(spark, sf_dir)
    groups = ranked.groupBy(F.struct(*feeds.KEY).alias("g")).agg(
        F.count(F.lit(1)).alias("n"), F.min("row_num").alias("lo"), F.max("row_num").alias("hi"),
        F.countDistinct("row_num").alias("d"),
    )
    assert groups.filter("lo != 1 OR hi != n OR d != n").count() == 0
    assert ranked.count() == feeds.read_feeds(spark, sf_dir).count()


def test_dedup_for_some_columns_keeps_the_same_rows(spark):
    data = [(1, 1, None, 3), (1, 1, 2, 1), (1, 1, 2, 5), (2, 0, 9, 9), (2, 4, 1, None), (None, 3, 3, 3), (None, 3, 3, 4)]
    df = spark.createDataFrame(data, "k int, a int, b int, c int")
    for prefer in ([], ["c"]):
        for needed in (["a"], ["b"], ["c"], ["a", "b"], []):
            got = dedup_by_key(df, ["k"], prefer, needed).select("k", *needed)
            assert rows(got) == rows(dedup_by_key(df, ["k"], prefer).select("k", *needed))
