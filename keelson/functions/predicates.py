"""Match and change predicates used by the merge and the reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def keys_equal(left: Sequence[Column], right: Sequence[Column], null_safe: bool = False) -> Column:
    """All key parts equal.  By default a NULL part equals nothing (SQL ``=``);
    with ``null_safe`` two NULLs match (``<=>``)."""
    parts = [a.eqNullSafe(b) if null_safe else a == b for a, b in zip(left, right, strict=True)]
    return reduce(lambda x, y: x & y, parts)


def differs(a: Column, b: Column, null_safe: bool = False) -> Column:
    """One column differs, as a non-null boolean.

    By default a comparison with NULL never counts as a difference (SQL
    ``<>`` under three-valued logic, then NULL taken as false).  With
    ``null_safe`` a change to or from NULL counts.
    """
    if null_safe:
        return ~a.eqNullSafe(b)
    return F.coalesce(a != b, F.lit(False))


def any_differs(
    left: Sequence[Column], right: Sequence[Column], null_safe: bool = False
) -> Column:
    """True when any tracked column differs (the update condition)."""
    parts = [differs(a, b, null_safe) for a, b in zip(left, right, strict=True)]
    if not parts:
        return F.lit(False)
    return reduce(lambda x, y: x | y, parts)


def any_null(cols: Sequence[str]) -> Column:
    """True when any of the named columns is NULL."""
    return reduce(lambda x, y: x | y, [F.col(c).isNull() for c in cols])
