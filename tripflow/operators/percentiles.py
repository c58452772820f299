"""Exact percentiles from counts, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The bin of rows without a value; it comes first.
NO_VALUE = -2**63


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: Column, fractions: Mapping[str, float], width: float) -> DataFrame:
    """Per group of ``keys`` the interpolated percentiles of ``value``, one double column for each of ``fractions``.

    Equal values are counted first. Counts of bins of ``width`` then tell in which bin a wanted
    rank lies, and only the values of such bins are put in order. So no task holds all
    values of a group: at most its number of bins, or the different values of one bin.
    Null and NaN values are ignored; a group without others gets nulls; null keys form groups.
    """
    number = value.cast("double")
    counts = (df.groupBy(*keys, F.when(~F.isnan(number), number).alias("__value")).agg(F.count(F.lit(1)).alias("__n"))
              # Never null, so the join below filters nothing before the counting, which both its sides then share.
              .withColumn("__bin", F.coalesce(F.floor(F.col("__value") / F.lit(width)), F.lit(NO_VALUE))))
    known = F.when(F.col("__value").isNotNull(), F.col("__n"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = counts.groupBy(*keys, "__bin").agg(F.sum(known).alias("__n")).select(
        *keys, "__bin", "__n", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
        F.coalesce(F.sum("__n").over(group), F.lit(0)).alias("__total"))

    place = {name: F.lit(float(p)) * (F.col("__total") - 1) for name, p in fractions.items()}
    ranks = {name: (F.floor(h), F.ceil(h)) for name, h in place.items()}

    def holds(rank: Column) -> Column:
        return (F.col("__before") <= rank) & (rank < F.col("__before") + F.col("__n"))

    # A group without values has one bin. It stays for the group's row of nulls, so the bins are dealt out to their groups only once.
    wanted = bins.where(reduce(Column.__or__, (holds(r) for pair in ranks.values() for r in pair), F.col("__total") == 0))
    wanted = wanted.select(*(F.col(k).alias(f"__key_{k}") for k in keys), F.col("__bin").alias("__wanted"), F.col("__before").alias("__start"), "__total")
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys), F.col("__bin") == F.col("__wanted"))
    within = Window.partitionBy(*keys, "__bin").orderBy("__value").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.join(wanted, same).withColumn("__before", F.col("__start") + F.coalesce(F.sum("__n").over(within), F.lit(0)))
    found = placed.groupBy(*keys, "__total").agg(*(
        F.max(F.when(holds(rank), F.col("__value"))).alias(f"__{end}_{name}")
        for name, pair in ranks.items() for end, rank in zip(("low", "high"), pair, strict=True)))
    low, high = ({name: F.col(f"__{end}_{name}") for name in fractions} for end in ("low", "high"))
    return found.select(*keys, *((low[n] + (place[n] - ranks[n][0]) * (high[n] - low[n])).alias(n) for n in fractions))
