"""The search for keys, against a test of every column set."""

import random
from itertools import combinations

from keelson import specs
from keelson.plans import keys


def plain_search(rows, columns, largest):
    rows, found = set(rows), []
    for n in range(1, largest + 1):
        for own in combinations(range(len(columns)), n):
            if not any(set(k) <= set(own) for k in found) and len({tuple(r[i] for i in own) for r in rows}) == len(rows):
                found.append(own)
    return {tuple(columns[i] for i in own) for own in found}


def test_all_minimal_keys_are_found(spark):
    chance, columns = random.Random(4), ["e", "d", "c", "b", "a"]
    for size, values in ((1, 2), (6, 3), (12, 4), (30, 6), (40, 3)):
        rows = [tuple(chance.choice([None, *range(values)]) for _ in columns) for _ in range(size)] * 2
        df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))
        assert {tuple(k) for k in keys.find_keys(df, columns, 3)} == plain_search(rows, columns, 3)


def test_trip_keys_equal_a_plain_search(spark, sf_dir):
    from keelson.plans.feeds import read_feeds

    rows = [tuple(r) for r in read_feeds(spark, sf_dir).select(*specs.FACT_COLUMNS).collect()]
    got = keys.trip_key_search(spark, sf_dir).collect()
    assert {tuple(r.key_columns) for r in got} == plain_search(rows, specs.FACT_COLUMNS, 4)
    assert all(r.column_count == len(r.key_columns) for r in got)


def test_only_rows_whose_hash_repeats_are_grouped_by_the_columns(spark):
    # 2,000 pairs of rows differ only in where the NULL stands; one pair agrees.
    rows = [r for i in range(2_000) for r in ((i, None), (None, i))] + [(5_000, 1)] * 2
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "a int, b int, __row long")
    pairs = keys.agreeing_pairs(df, ["a", "b"])
    assert [tuple(r) for r in pairs.collect()] == [(4_000, 4_001)]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [a#") < plan.index("Join Inner")
