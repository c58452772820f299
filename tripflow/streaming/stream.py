"""The streaming route-session job: topic in, keyed session table out.

readStream over the topic (Kafka when its connector is present, otherwise a
folder of message files read in order), decode, a watermark on the dropoff
event time, ``session_window`` per route, and ``foreachBatch`` into the
keyed sink. Undecodable messages go to a quarantine table by a second query
on the same source, so the session stream never stops on them. Both queries
checkpoint under the given folder and resume from it. A stream never knows that no message
will follow, so its last sessions stay open; when a job ends, it reads them from the state
that the stream has checkpointed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.merge import table_exists
from tripflow.session import configure
from tripflow.sources.runs import RunLog
from tripflow.streaming.messages import decode_messages
from tripflow.streaming.sessions import joined_sessions
from tripflow.streaming.sink import last_batch, read_upserted, upsert_writer

SESSION_KEYS = ["pu_location_id", "do_location_id", "window_start"]
SESSION_SCHEMA = T.StructType([
    T.StructField("pu_location_id", T.IntegerType()),
    T.StructField("do_location_id", T.IntegerType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("trip_count", T.LongType()),
    T.StructField("window_end", T.TimestampType()),
])
QUARANTINE_SCHEMA = "msg_offset long, reason string, payload string"

# Columns of a message in a file-backed topic.
TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


@dataclass
class Topic:
    """Where messages come from: a Kafka topic (``kafka`` options) or a folder of
    Parquet message files read oldest first, ``files_per_batch`` per micro-batch (None: all at hand)."""

    path: str | None = None
    kafka: dict | None = None
    files_per_batch: int | None = 1
    offsets_per_batch: int | None = None


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic as a stream of (msg_offset, sent_at, payload), from the earliest offset."""
    configure(spark)
    if topic.kafka:
        reader = spark.readStream.format("kafka").options(**topic.kafka).option("startingOffsets", "earliest")
        if topic.offsets_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", topic.offsets_per_batch)
        raw = reader.load()
        return raw.select(F.col("offset").alias("msg_offset"), F.col("timestamp").alias("sent_at"),
                          F.col("value").cast("string").alias("payload"))
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("latestFirst", "false")
    if topic.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", topic.files_per_batch)
    return reader.parquet(topic.path)


def session_counts(trips: DataFrame, gap: str = "5 minutes", delay: str = "5 seconds") -> DataFrame:
    """Trips per route and event-time session, with a watermark of ``delay``.

    Append mode: a session is emitted once the watermark passes its end, and
    its state is dropped then.
    """
    return (trips.withWatermark("event_time", delay)
            .groupBy("PULocationID", "DOLocationID", F.session_window("event_time", gap).alias("w"))
            .agg(F.count(F.lit(1)).alias("trip_count"))
            .select(F.col("PULocationID").alias("pu_location_id"),
                    F.col("DOLocationID").alias("do_location_id"),
                    "trip_count",
                    F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end")))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB (off the JVM heap) unless a provider is configured.

    A checkpoint remembers its provider, so this must hold from a query's
    first run on. State rows are not counted unless that is configured: RocksDB would look up
    every key before writing it, only to report the total in the query's progress.
    """
    for key, value in (("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER), (COUNT_STATE_ROWS, "false")):
        if not spark.conf.get(key, None):
            spark.conf.set(key, value)


def start_quarantine_stream(decoded: DataFrame, quarantine_path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Writes the messages that have a ``reason`` to the quarantine table."""
    return (decoded.where(F.col("reason").isNotNull()).select("msg_offset", "reason", "payload")
            .writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", f"{checkpoint}/quarantine")
            .trigger(**trigger).start(quarantine_path))


def start_session_stream(spark: SparkSession, topic: Topic, sink_path: str, quarantine_path: str,
                         checkpoint: str, available_now: bool = True, whole_routes: bool = False) -> list[StreamingQuery]:
    """Starts the session query and the quarantine query; returns both handles.

    With ``whole_routes``, a message without a pickup or dropoff id is set aside as
    'no_route'; otherwise a missing id is a value like any other.
    """
    use_rocksdb_state(spark)
    decoded = decode_messages(read_topic(spark, topic))
    if whole_routes:
        lacking = F.when(F.col("PULocationID").isNull() | F.col("DOLocationID").isNull(), "no_route")
        decoded = decoded.withColumn("reason", F.coalesce("reason", lacking))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    sessions = (session_counts(decoded.where(F.col("reason").isNull()))
                .writeStream.outputMode("append")
                .option("checkpointLocation", f"{checkpoint}/sessions")
                .foreachBatch(upsert_writer(sink_path, SESSION_KEYS))
                .trigger(**trigger).start())
    return [sessions, start_quarantine_stream(decoded, quarantine_path, checkpoint, trigger)]


def _open_sessions(spark: SparkSession, sink_path: str) -> RunLog:
    """Sessions that were still open when a job ended, marked with its last batch."""
    return RunLog(spark, f"{sink_path.rstrip('/')}-open")


def close_open_sessions(spark: SparkSession, sink_path: str, checkpoint: str) -> None:
    """Ends the job of a stopped stream: its open sessions count as closed from now on.

    They come from the stream's checkpointed state, which stays as it is. So the stream can
    resume; once it writes a session again, the ones closed here no longer count, as
    they may have grown.
    """
    state = f"{checkpoint}/sessions"
    if not table_exists(spark, f"{state}/state"):
        return
    last = spark.read.format("state-metadata").load(state).agg(F.max("maxBatchId")).first()[0]
    rows = spark.read.format("statestore").load(state).select("value.*").select(
        F.col("PULocationID").alias("pu_location_id"), F.col("DOLocationID").alias("do_location_id"),
        F.col("session_window.start").alias("window_start"), F.col("count").alias("trip_count"),
        F.col("session_window.end").alias("window_end"))
    _open_sessions(spark, sink_path).add(last, rows=rows)


def read_sessions(spark: SparkSession, sink_path: str) -> DataFrame:
    """The sessions that the stream has written, and those closed when its job ended.

    A message can be on time although its route's last session is already closed and
    written; the stream then writes a further session that overlaps it. Both are one here.
    """
    rows = read_upserted(spark, sink_path, SESSION_KEYS, SESSION_SCHEMA)
    ended = _open_sessions(spark, sink_path).entries()[-1:]
    if ended and (last_batch(spark, sink_path, SESSION_SCHEMA) or 0) <= ended[0].mark:
        rows = rows.unionByName(_open_sessions(spark, sink_path).read("rows", SESSION_SCHEMA, ended))
    return joined_sessions(rows)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The messages that the stream has set aside: ``msg_offset``, ``reason`` and ``payload``."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)


def run_until_drained(queries: list[StreamingQuery]) -> None:
    """Waits for available-now queries to finish and surfaces a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def start_upsert_stream(spark: SparkSession, rows_path: str, schema: T.StructType, sink_path: str,
                        checkpoint: str, keys=SESSION_KEYS) -> StreamingQuery:
    """Streams session rows from a folder of Parquet files into the keyed sink."""
    configure(spark)
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(rows_path)
    return (rows.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(upsert_writer(sink_path, keys)).trigger(availableNow=True).start())


def publish_messages(messages: DataFrame, topic: Topic) -> None:
    """Publishes every ``message`` value with no message key, synchronously.

    To Kafka when ``topic.kafka`` is given; otherwise appended to the topic
    folder as message files, offsets continuing after the existing ones.
    """
    if topic.kafka:
        (messages.select(F.col("message").alias("value")).write.format("kafka")
         .options(**topic.kafka).save())
        return
    spark = messages.sparkSession
    start = 0
    try:
        last = spark.read.schema(TOPIC_SCHEMA).parquet(topic.path).agg(F.max("msg_offset")).first()[0]
        start = 0 if last is None else last + 1
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    numbered = messages.select(
        (F.monotonically_increasing_id() + F.lit(start)).alias("msg_offset"),
        F.current_timestamp().alias("sent_at"),
        F.col("message").alias("payload"))
    numbered.write.mode("append").parquet(topic.path)


def in_order(rows: DataFrame, time: str, parts: int) -> list[DataFrame]:
    """The rows in ``parts`` consecutive ranges of ``time``, for publishing them oldest first; null times come first."""
    seconds = F.coalesce(F.unix_seconds(time), F.lit(-(2**62)))
    edges = rows.select(seconds.cast("double").alias("t")).approxQuantile("t", [k / parts for k in range(1, parts)], 0.01)
    bounds = [float("-inf"), *edges, float("inf")]
    return [rows.where((seconds >= low) & (seconds < high)) for low, high in zip(bounds, bounds[1:], strict=False)]
