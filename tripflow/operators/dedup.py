"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` value (nulls are values), all columns kept.

    The surviving row is the first by ``order_by`` (default: every other
    column in schema order, ascending, nulls last), so the choice does not
    depend on input order or partitioning.

    Plan: ``row_number() = 1`` becomes a partial ``WindowGroupLimit`` before the
    shuffle and a final one after it, so a key holding a large share of the
    rows is cut to one row per map task before it moves.
    """
    keys = list(keys)
    rest = [c for c in (df.columns if order_by is None else order_by) if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in rest])
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
