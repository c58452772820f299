"""A live table of trips per pickup zone and hour, late messages included.

Nothing waits for a watermark: every micro-batch adds up its own trips, and the table is the
sum over all batches. So a message counts however late it comes, and the stream keeps no state.
A batch that is replayed after a failure replaces its earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.lookup import maybe_broadcast
from tripflow.operators.merge import table_exists
from tripflow.session import configure
from tripflow.streaming.messages import decode_messages
from tripflow.streaming.sink import write_batch
from tripflow.streaming.stream import Topic, read_topic, start_quarantine_stream

KEYS = ["hour_start", "pu_location_id"]
SUMS = {"trip_count": "long", "passengers": "long", "distance": "double", "tips": "double"}
ACTIVITY_SCHEMA = "hour_start timestamp, pu_location_id int, " + ", ".join(f"{c} {t}" for c, t in SUMS.items())


def hourly_activity(trips: DataFrame) -> DataFrame:
    """Trips, passengers, distance and tips per clock hour of the event time and pickup id (null is a value)."""
    return (trips.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), F.col("PULocationID").alias("pu_location_id"))
            .agg(F.count("*").alias("trip_count"), F.sum("passenger_count").alias("passengers"),
                 F.sum("trip_distance").alias("distance"), F.sum("tip_amount").alias("tips")))


def start_activity_stream(spark: SparkSession, topic: Topic, table_path: str, quarantine_path: str,
                          checkpoint: str) -> list[StreamingQuery]:
    """Starts the queries that count the messages at hand and set aside those without an event time."""
    decoded = decode_messages(read_topic(spark, topic))
    activity = (decoded.where(F.col("reason").isNull()).writeStream
                .option("checkpointLocation", f"{checkpoint}/activity")
                .foreachBatch(lambda batch, batch_id: write_batch(hourly_activity(batch), table_path, batch_id))
                .trigger(availableNow=True).start())
    return [activity, start_quarantine_stream(decoded, quarantine_path, checkpoint, {"availableNow": True})]


def read_activity(spark: SparkSession, table_path: str, zones: DataFrame) -> DataFrame:
    """The table with the borough and zone of each pickup id (null if the id is null or not in ``zones``)."""
    configure(spark)
    batches = (spark.read.schema(ACTIVITY_SCHEMA).parquet(table_path) if table_exists(spark, table_path)
               else spark.createDataFrame([], ACTIVITY_SCHEMA))
    total = batches.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))
    names = maybe_broadcast(zones.select(F.col("locationid").cast("int").alias("pu_location_id"), "borough", "zone"))
    return total.join(names, "pu_location_id", "left").select(*KEYS, "borough", "zone", *SUMS)
