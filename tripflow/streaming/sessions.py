"""Route sessions in batch, lateness against a watermark, and the longest sessions.

Batch sessionization never sends a whole route to one task: events are first
collapsed to one row per route and second, sessions are cut inside each
(route, day) in parallel, and only the resulting pieces (at most a few per
route and day) are stitched together per route.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import duration_minutes
from tripflow.operators.lookup import maybe_broadcast
from tripflow.session import checkpointed

SESSION_COLUMNS = ["pu_location_id", "do_location_id", "trip_count", "window_start", "window_end"]


def _gap_seconds(gap: str) -> int:
    amount, unit = gap.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(amount) * scale


def route_sessions(trips: DataFrame, gap: str = "5 minutes", ts: str = "event_time",
                   pu: str = "PULocationID", do: str = "DOLocationID",
                   bucket: str = "day") -> DataFrame:
    """Trips per route and event-time session.

    Per route, sorted event times form one session while each follows the
    previous by at most ``gap``; a session spans its first event to its last
    event plus ``gap``. Rows with a null event time take no part.
    """
    g = _gap_seconds(gap)
    secs = F.unix_seconds(F.col(ts))
    events = (trips.where(F.col(ts).isNotNull())
              .groupBy(F.col(pu).alias("pu"), F.col(do).alias("do"), secs.alias("t"))
              .agg(F.count(F.lit(1)).alias("n")))
    events = events.withColumn("b", F.unix_seconds(F.date_trunc(bucket, F.timestamp_seconds("t"))))
    w = Window.partitionBy("pu", "do", "b").orderBy("t")
    starts = F.coalesce((F.col("t") - F.lag("t").over(w) > g).cast("int"), F.lit(1))
    events = events.withColumn("sid", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = (events.groupBy("pu", "do", "b", "sid")
              .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.sum("n").alias("n")))
    return joined_sessions(pieces.select(
        F.col("pu").cast("int").alias("pu_location_id"),
        F.col("do").cast("int").alias("do_location_id"),
        F.col("n").cast("long").alias("trip_count"),
        F.timestamp_seconds("first").alias("window_start"),
        F.timestamp_seconds(F.col("last") + g).alias("window_end")))


def joined_sessions(pieces: DataFrame) -> DataFrame:
    """Sessions from pieces of them: rows of one route whose windows touch or overlap
    become one session with the sum of their trips."""
    route = ["pu_location_id", "do_location_id"]
    w = Window.partitionBy(*route).orderBy("window_start", "window_end")
    reached = F.max("window_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("window_start") > reached).cast("int"), F.lit(1))
    numbered = (pieces.withColumn("__starts", starts)
                .withColumn("__session", F.sum("__starts").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy(*route, "__session")
            .agg(F.sum("trip_count").alias("trip_count"), F.min("window_start").alias("window_start"),
                 F.max("window_end").alias("window_end"))
            .select(*SESSION_COLUMNS))


def offset_blocks(df: DataFrame, order: str, rows_per_block: int = 1_000_000,
                  relative_error: float = 0.001) -> DataFrame:
    """Adds ``blk``: consecutive ranges of ``order`` holding about ``rows_per_block`` rows.

    Block edges are approximate quantiles of ``order`` (a bounded list of
    numbers), so sparse or clustered offsets still give even blocks. The
    mapping is monotone: a lower offset never falls in a later block.
    """
    n = df.count()
    blocks = max(1, -(-n // rows_per_block))
    edges = []
    if blocks > 1:
        probs = [i / blocks for i in range(1, blocks)]
        edges = sorted(set(df.approxQuantile(order, probs, relative_error)))
    if not edges:
        return df.withColumn("blk", F.lit(0.0))
    splits = [float("-inf"), *[float(e) for e in edges], float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="__order_value", outputCol="blk")
    staged = df.withColumn("__order_value", F.col(order).cast("double"))
    return bucketizer.transform(staged).drop("__order_value")


def late_messages(trips: DataFrame, gap: str = "5 minutes", delay: str = "5 seconds",
                  order: str = "msg_offset", ts: str = "event_time",
                  rows_per_block: int = 1_000_000) -> DataFrame:
    """Messages a watermark of ``delay`` makes too late for their session.

    ``max_before`` is the largest event time among messages earlier in
    ``order``; a message is late when ``event_time + gap`` is at or before
    ``max_before - delay``. The running maximum is computed in two levels so
    no single task sees the whole stream: a maximum per block of consecutive
    offsets, a prefix maximum over that small block table, and a running
    maximum inside each block.
    """
    g, d = _gap_seconds(gap), _gap_seconds(delay)
    # Block edges need a count and quantiles before the main pass; the two
    # columns involved are checkpointed once so the input is decoded only once.
    timed = checkpointed(trips.where(F.col(ts).isNotNull()).select(order, ts))
    t = offset_blocks(timed, order, rows_per_block)
    blocks = t.groupBy("blk").agg(F.max(ts).alias("bmax"))
    wb = Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("blk", F.max("bmax").over(wb).alias("before_block"))
    wi = Window.partitionBy("blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("inside", F.max(ts).over(wi))
    t = t.join(maybe_broadcast(blocks), "blk")
    max_before = F.greatest("before_block", "inside")
    late = F.col(ts) + F.make_dt_interval(secs=F.lit(g)) <= max_before - F.make_dt_interval(secs=F.lit(d))
    return (t.withColumn("max_before", max_before).where(late)
            .select(F.col(order).alias("msg_offset"), F.col(ts).alias("event_time"), "max_before"))


def longest_sessions(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sessions with the largest duration in minutes (trailing gap included),
    ties by pickup id, dropoff id and start. A distributed top-k."""
    out = sessions.withColumn("duration_minutes", duration_minutes("window_start", "window_end"))
    return (out.orderBy(F.desc("duration_minutes"), "pu_location_id", "do_location_id", "window_start")
            .limit(k)
            .select("pu_location_id", "do_location_id", "window_start", "window_end", "trip_count",
                    "duration_minutes"))
