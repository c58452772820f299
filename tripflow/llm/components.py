"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import fresh_path


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """``df`` written once to the session's shared work folder, with the writer's ``options``, and read back, its lineage cut."""
    df.write.options(**options).parquet(path := fresh_path(df.sparkSession, name))
    return df.sparkSession.read.parquet(path)


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """Hangs each node's larger (or, in the small form, smaller) neighbours on its least
    neighbour. The least one comes from a partial aggregation and is joined back, so a
    node with very many neighbours is no single group."""
    if small:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.min("b").alias("low"))
        hung = near.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return hung.union(least.select("a", F.col("low").alias("b"))).where("a != b").distinct()
    near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node that it is connected with) of every node
    that is not its component's least one. ``edges`` has the integer columns a and b.

    Alternates the two star operations until the edges stand still; the rounds grow with
    the logarithm of the component sizes. Each round is written to the shared work folder.
    """
    def state(e: DataFrame):
        return e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b").distinct(), "edges")
    before = state(edges)
    while before[0]:
        edges = stored(_stars(_stars(edges, small=False), small=True), "edges")
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
