"""Property tests: the upsert agrees with DuckDB's MERGE INTO on random small
tables with NULLs and repeats, and the dedup is idempotent and ignores how
rows are split."""

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keelson.operators.dedup import dedup_by_key
from keelson.operators.merge import upsert

keys = st.one_of(st.none(), st.integers(0, 6))
vals = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
row = st.tuples(keys, vals, vals)
SCHEMA = "k int, v string, u string"
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def _order(r):
    return tuple((x is None, str(x)) for x in r)


def _merge_in_duckdb(target, source):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k INTEGER, v VARCHAR, u VARCHAR)")
    con.execute("CREATE TABLE s (k INTEGER, v VARCHAR, u VARCHAR)")
    if target:
        con.executemany("INSERT INTO t VALUES (?, ?, ?)", target)
    if source:
        con.executemany("INSERT INTO s VALUES (?, ?, ?)", source)
    con.execute(
        "MERGE INTO t USING s ON t.k = s.k "
        "WHEN MATCHED AND (s.v <> t.v) THEN UPDATE SET v = s.v, u = s.u "
        "WHEN NOT MATCHED THEN INSERT VALUES (s.k, s.v, s.u)"
    )
    return sorted(con.execute("SELECT * FROM t").fetchall(), key=_order)


@SETTINGS
@given(target=st.lists(row, max_size=8), source=st.lists(row, max_size=8))
def test_upsert_matches_duckdb_merge(spark, target, source):
    # Source keys unique (ambiguous matches fail by design; tested elsewhere).
    seen, unique_source = set(), []
    for r in source:
        if r[0] is None or r[0] not in seen:
            unique_source.append(r)
            seen.add(r[0])
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(unique_source, SCHEMA)
    got = sorted((tuple(r) for r in upsert(t, s, ["k"], ["v"], action_col=None).collect()), key=_order)
    assert got == _merge_in_duckdb(target, unique_source)


@SETTINGS
@given(data=st.lists(st.tuples(keys, keys, vals, st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))), max_size=12),
       parts=st.integers(1, 4))
def test_dedup_is_idempotent_and_split_independent(spark, data, parts):
    schema = "a int, b int, s string, x double"
    df = spark.createDataFrame(data, schema)
    one = sorted((tuple(r) for r in dedup_by_key(df, ["a", "b"]).collect()), key=_order)
    split = sorted(
        (tuple(r) for r in dedup_by_key(spark.createDataFrame(list(reversed(data)), schema).repartition(parts), ["a", "b"]).collect()),
        key=_order,
    )
    assert one == split
    again = sorted((tuple(r) for r in dedup_by_key(spark.createDataFrame(one, schema), ["a", "b"]).collect()), key=_order)
    assert again == one
    assert len(one) == len({(r[0], r[1]) for r in data})
    assert set(one) <= set(data)


def _walk(rows, window, prior):
    """Brute force: per key, in time order, keep a row when the last kept
    time (or the prior one) is more than ``window`` earlier."""
    last = dict(prior)
    kept = []
    for key, t, tag in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2])):
        if key not in last or t - last[key] > window:
            kept.append((key, t))
            last[key] = t
    return sorted(kept, key=_order)


@SETTINGS
@given(
    data=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 2)), st.sampled_from(["x", "y", None])), max_size=30),
    parts=st.integers(1, 5),
)
def test_number_within_key_is_one_to_n(spark, data, parts):
    from keelson.operators.dedup import number_within_key

    df = spark.createDataFrame(data, "k int, s string").repartition(parts)
    out = [tuple(r) for r in number_within_key(df, ["k"]).collect()]
    per_key = {}
    for k, s, n in out:
        per_key.setdefault(k, []).append(n)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_key.values())
    assert sorted(((k, s) for k, s, _ in out), key=_order) == sorted(data, key=_order)
