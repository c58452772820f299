"""Declared data checks: each returns the violating rows, and a report counts them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import digits_to_long
from tripflow.operators.lookup import maybe_broadcast


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring more than once: ``value`` and ``n``.

    A grouped count with map-side partial aggregation, so a hot value costs one
    partial row per task, not a shuffle of all its rows.
    """
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is null, repeats included."""
    return df.where(F.col(column).isNull())


def check_relationship(df: DataFrame, column: str, parent: DataFrame, field: str,
                       as_integer: bool = True) -> DataFrame:
    """Rows whose non-null id is missing from ``parent[field]``.

    With ``as_integer`` a text id is read as an integer when it is an optional
    minus and digits; other texts are not checked. The parent (a lookup table)
    is broadcast when its size check passes.
    """
    child_id = digits_to_long(F.col(column)) if as_integer else F.col(column)
    keyed = df.withColumn("__child_id", child_id)
    ids = maybe_broadcast(parent.select(F.col(field).alias("__parent_id")).distinct())
    return (keyed.where(F.col("__child_id").isNotNull())
            .join(ids, F.col("__child_id") == F.col("__parent_id"), "left_anti")
            .drop("__child_id"))


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Distinct non-null values of ``column`` outside ``values``, with their row counts ``n``."""
    values = list(values)
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


@dataclass(frozen=True)
class Check:
    """One declared check of a published model."""

    model: str
    column: str
    check: str  # unique, not_null, relationships or accepted_values
    severity: str  # warn or error
    values: tuple = ()


def _unique_failures(df: DataFrame, column: str) -> DataFrame:
    return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))


def _scalar_failures(df: DataFrame, checks: Sequence[tuple[int, Check]],
                     parent: DataFrame | None) -> DataFrame:
    """Failure counts of every not-null, relationship and accepted-values check of one
    model in a single aggregation: ``(check_index, failures)`` rows.

    Relationship checks are flagged by left joins to the parent's ids, which
    are broadcast when their size check passes.
    """
    flagged = df
    aggs = []
    for i, c in checks:
        col = F.col(c.column)
        if c.check == "not_null":
            aggs.append(F.count(F.when(col.isNull(), 1)).alias(f"c{i}"))
        elif c.check == "accepted_values":
            bad = F.when(col.isNotNull() & ~col.isin(list(c.values)), col)
            aggs.append(F.count_distinct(bad).alias(f"c{i}"))
        elif c.check == "relationships":
            if parent is None:
                raise ValueError("a relationships check needs its parent table")
            ids = maybe_broadcast(parent.select(F.col("locationid").alias(f"__p{i}")).distinct())
            flagged = flagged.join(ids, col == F.col(f"__p{i}"), "left")
            aggs.append(F.count(F.when(col.isNotNull() & F.col(f"__p{i}").isNull(), 1)).alias(f"c{i}"))
        else:
            raise ValueError(f"unknown check {c.check!r}")
    row = flagged.agg(*aggs)
    pairs = ", ".join(f"{i}, c{i}" for i, _ in checks)
    return row.selectExpr(f"stack({len(checks)}, {pairs}) AS (check_index, failures)")


def failures(df: DataFrame, check: Check, parent: DataFrame | None = None) -> DataFrame:
    """A one-row DataFrame with the failure count of ``check`` on ``df``."""
    if check.check == "unique":
        return _unique_failures(df, check.column)
    return _scalar_failures(df, [(0, check)], parent).select("failures")


REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


def quality_report(spark: SparkSession, checks: Sequence[Check], tables: dict[str, DataFrame],
                   parent: DataFrame | None = None) -> DataFrame:
    """One row per check: model, column, check, severity, failures and status.

    Checks are grouped by model: all scalar checks of a model share one scan
    and one aggregation, and each uniqueness check is one grouped count, so
    a model is read once plus once per uniqueness check rather than once per
    check. Status is 'pass' with no failures, else the check's severity.
    """
    if not checks:
        return spark.createDataFrame([], REPORT_SCHEMA)
    meta = spark.createDataFrame(
        [(i, c.model, c.column, c.check, c.severity) for i, c in enumerate(checks)],
        "check_index int, model string, column_name string, check_name string, severity string")
    counted = []
    for model in dict.fromkeys(c.model for c in checks):
        mine = [(i, c) for i, c in enumerate(checks) if c.model == model]
        scalar = [(i, c) for i, c in mine if c.check != "unique"]
        if scalar:
            counted.append(_scalar_failures(tables[model], scalar, parent))
        for i, c in mine:
            if c.check == "unique":
                counted.append(_unique_failures(tables[model], c.column)
                               .select(F.lit(i).alias("check_index"), "failures"))
    out = counted[0]
    for part in counted[1:]:
        out = out.unionByName(part)
    out = out.join(F.broadcast(meta), "check_index")
    return out.select(
        "model", "column_name", "check_name", "severity", F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")).alias("status"))


class QualityError(RuntimeError):
    """Raised when an error-level check fails."""


def enforce(report: DataFrame) -> DataFrame:
    """Raises :class:`QualityError` when any row has status 'error'; warnings pass."""
    errors = report.where(F.col("status") == "error").select("model", "column_name", "check_name",
                                                             "failures").collect()
    if errors:
        detail = ", ".join(f"{r.model}.{r.column_name} {r.check_name} ({r.failures})" for r in errors)
        raise QualityError(f"error-level checks failed: {detail}")
    return report
