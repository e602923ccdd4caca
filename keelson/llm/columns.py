"""Names for helper columns."""

from pyspark.sql import DataFrame


def unused(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has in any case."""
    known = {c.lower() for c in df.columns}
    while name.lower() in known:
        name += "_"
    return name
