"""Column names of tables whose columns are the caller's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` after as many underscores as it takes to clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def own_columns(df: DataFrame) -> list[Column]:
    """The columns of ``df`` in their order, also those with dots in their names."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
