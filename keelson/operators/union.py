"""Concatenating feeds whose columns are aligned by name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from keelson.sources.tables import type_name


class UnionMismatch(ValueError):
    """Feeds to be unioned do not have the same columns and types."""


def check_same_columns(dfs: Sequence[DataFrame]) -> None:
    """Raise unless every frame has the same column names (exact case) and,
    per name, the same type.  Uses schemas only; no rows are read."""
    first = dfs[0].schema
    names = [f.name for f in first.fields]
    if len(set(names)) != len(names):
        raise UnionMismatch(f"repeated column names in {names}")
    types = {f.name: f.dataType for f in first.fields}
    for i, other in enumerate(dfs[1:], start=2):
        other_types = {f.name: f.dataType for f in other.schema.fields}
        missing = sorted(set(types) - set(other_types))
        extra = sorted(set(other_types) - set(types))
        if missing or extra or len(other.schema.fields) != len(other_types):
            raise UnionMismatch(
                f"input {i} differs in columns: missing {missing}, unexpected {extra}"
            )
        for name, dt in types.items():
            if other_types[name] != dt:
                raise UnionMismatch(
                    f"column {name} is {type_name(dt)} in input 1 "
                    f"but {type_name(other_types[name])} in input {i}"
                )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """All rows of all inputs, columns aligned by name in the first input's
    order, duplicates kept.  A missing column or a type difference is an
    error, raised before anything runs, instead of a silent widening."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to union")
    check_same_columns(dfs)
    return reduce(lambda a, b: a.unionByName(b), dfs)
