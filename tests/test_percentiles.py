"""Percentiles from counts against Spark's own exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.oracle import rows
from tripflow.operators.percentiles import exact_percentiles

FRACTIONS = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}


def test_equal_to_the_built_in_percentile(spark):
    values = [("a", (k * k % 997) / 4 - 60) for k in range(800)] + [("a", 5.0)] * 300 + [("a", None), (None, 3.0), (None, 8.5), ("b", None), ("c", -1.5)]
    df = spark.createDataFrame(values, "g string, v double")
    found = exact_percentiles(df, ["g"], F.col("v"), FRACTIONS, width=10)
    expected = df.groupBy("g").agg(*(F.percentile("v", F.lit(p)).alias(n) for n, p in FRACTIONS.items()))
    assert found.columns == expected.columns
    assert rows(found.collect()) == rows(expected.collect())
    assert exact_percentiles(df.limit(0), ["g"], F.col("v"), FRACTIONS, width=10).count() == 0


def test_bins_are_dealt_out_to_their_groups_once(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None)], "g string, v double")
    plan = exact_percentiles(df, ["g"], F.col("v"), FRACTIONS, width=10)._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan and plan.count("Window") == 3


def test_groups_without_values_and_repeated_rows(spark):
    rows_in = [("a", 1, None), ("a", 1, float("nan")), ("a", None, None), (None, None, None), (None, None, 2.0), (None, None, 2.0), (None, 1, float("nan"))]
    df = spark.createDataFrame(rows_in * 2, "g string, h int, v double")
    found = exact_percentiles(df, ["g", "h"], F.col("v"), FRACTIONS, width=10)
    assert rows(found.collect()) == rows([("a", 1, *[None] * 4), ("a", None, *[None] * 4), (None, None, *[2.0] * 4), (None, 1, *[None] * 4)])
