"""Runnable message and session jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import fresh_path
from tripflow.sources.tables import read_table
from tripflow.streaming import activity, messages, sessions
from tripflow.streaming.stream import (TOPIC_SCHEMA, Topic, close_open_sessions, in_order, publish_messages,
                                       read_sessions, run_until_drained, start_session_stream)


def trips_to_messages_job(spark: SparkSession, root: str) -> DataFrame:
    return messages.trips_to_messages(read_table(spark, root, "green_trips"))


def trip_message_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Publishes every green trip as a message to a fresh topic and reads the topic back."""
    topic = Topic(path=fresh_path(spark, "green-trips-topic"))
    publish_messages(trips_to_messages_job(spark, root), topic)
    return spark.read.parquet(topic.path).select(F.col("payload").alias("message"))


def messages_to_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return messages.messages_to_trips(read_table(spark, root, "trip_messages"))


def message_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the messages that give no trip to a fresh quarantine table and reads it back."""
    path = fresh_path(spark, "message-quarantine")
    messages.message_quarantine(read_table(spark, root, "trip_messages")).write.parquet(path)
    return spark.read.parquet(path)


def route_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return sessions.route_sessions(messages.valid_trips(read_table(spark, root, "trip_messages")))


def longest_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return sessions.longest_sessions(route_sessions_job(spark, root))


def watermark_late_data_job(spark: SparkSession, root: str) -> DataFrame:
    return sessions.late_messages(messages.valid_trips(read_table(spark, root, "trip_messages")))


def green_trip_session_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole streaming job over all green trips: their messages go to a fresh topic, oldest
    dropoff first, and are counted per route and session as they arrive.

    The stream stops after each half of the trips and resumes from its checkpoint. Messages without a
    route or an event time go to the quarantine table. In the end every session is closed.
    """
    topic = Topic(path=fresh_path(spark, "green-trips-topic"), files_per_batch=None)
    sink, quarantine, checkpoint = (fresh_path(spark, f"green-trips-{name}") for name in ("sessions", "quarantine", "checkpoint"))
    for trips in in_order(read_table(spark, root, "green_trips"), "lpep_dropoff_datetime", 2):
        publish_messages(messages.trips_to_messages(trips), topic)
        run_until_drained(start_session_stream(spark, topic, sink, quarantine, checkpoint, whole_routes=True))
    close_open_sessions(spark, sink, checkpoint)
    return read_sessions(spark, sink)


def hourly_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams all messages at once into a fresh live table of trips per pickup zone and hour, and reads it."""
    topic = Topic(path=fresh_path(spark, "messages-topic"), files_per_batch=None)
    read_table(spark, root, "trip_messages").select(*TOPIC_SCHEMA.fieldNames()).write.parquet(topic.path)
    table, quarantine, checkpoint = (fresh_path(spark, f"hourly-activity-{name}") for name in ("table", "quarantine", "checkpoint"))
    run_until_drained(activity.start_activity_stream(spark, topic, table, quarantine, checkpoint))
    return activity.read_activity(spark, table, read_table(spark, root, "zone_lookup"))
