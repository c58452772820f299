"""JSON trip messages: building them from trips and decoding them back.

Decoding parses each payload once into a VARIANT (Spark's native
semi-structured type) and reads every field from it with its JSON type
checked, so a number is never mistaken for text and ``1.0`` can be an int.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import digits_to_long, timestamp_text
from tripflow.schemas import MESSAGE_FIELDS

EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _no_nan(c: Column) -> Column:
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def trips_to_messages(trips: DataFrame) -> DataFrame:
    """One ``message`` per trip: a JSON object with exactly the seven message fields.

    Times become ``yyyy-MM-dd HH:mm:ss`` text, location ids JSON integers when
    their text is a whole number, and a null or NaN value an explicit null.
    """
    payload = F.struct(
        timestamp_text("lpep_pickup_datetime").alias("lpep_pickup_datetime"),
        timestamp_text("lpep_dropoff_datetime").alias("lpep_dropoff_datetime"),
        digits_to_long(F.col("PULocationID").cast("string")).alias("PULocationID"),
        digits_to_long(F.col("DOLocationID").cast("string")).alias("DOLocationID"),
        F.col("passenger_count").alias("passenger_count"),
        _no_nan(F.col("trip_distance")).alias("trip_distance"),
        _no_nan(F.col("tip_amount")).alias("tip_amount"),
    )
    return trips.select(F.to_json(payload, {"ignoreNullFields": "false"}).alias("message"))


def _text(x: Column) -> Column:
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def _number(x: Column) -> Column:
    # Of the other JSON types, only text and booleans would turn into a number.
    return F.when(~F.schema_of_variant(x).isin("STRING", "BOOLEAN"), F.try_variant_get(x, "$", "double"))


def event_time_of(text: Column) -> Column:
    """The event time: exact ``yyyy-MM-dd HH:mm:ss`` text of a real instant, else null."""
    return F.when(text.rlike(EVENT_TIME_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


INT_FIELDS = ["PULocationID", "DOLocationID", "passenger_count"]
DOUBLE_FIELDS = ["trip_distance", "tip_amount"]


def decode_messages(raw: DataFrame, payload: str = "payload", keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Every message with its decoded fields, ``event_time`` and a set-aside ``reason``.

    reason: 'null_payload', 'not_json' (not a JSON object, truncated text
    included) or 'bad_event_time' (dropoff absent, null, not text or not an
    exact real time); null for a message that gives a trip with an event time.

    The stages are separate projections whose outputs are each used several
    times, so the optimizer keeps them apart: every payload is parsed once
    and every key is looked up once. The parsed message, its time and its reason
    leave through a one-row ``inline``, so a filter on ``reason`` stays above the
    parsing instead of being pushed down and repeating it. The other fields are read after that,
    so a reader pays only for the fields it selects, of the messages it keeps.
    """
    keep = list(keep)
    # The parser stops after the first value. Inside an array with an end mark, anything
    # after the object breaks the array or moves the mark.
    framed = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit(',"#end#"]')))
    parsed = raw.select(*keep, F.col(payload).alias("payload"), framed.alias("__v"))
    # In valid JSON, a value that begins with a brace is an object.
    whole = (F.ltrim("payload", F.lit(" \t\r\n")).startswith("{") & (F.try_variant_get("__v", "$[1]", "string") == "#end#")
             & F.try_variant_get("__v", "$[2]", "variant").isNull())

    def field(name: str) -> Column:
        return F.try_variant_get("__v", f"$[0].{name}", "variant")

    dropoff = "lpep_dropoff_datetime"
    timed = (parsed.select("*", F.coalesce(whole, F.lit(False)).alias("__obj"), field(dropoff).alias(dropoff))
             .withColumn(dropoff, F.when(F.col("__obj"), _text(F.col(dropoff))))
             .withColumn("event_time", event_time_of(F.col(dropoff))))
    reason = (F.when(F.col("payload").isNull(), "null_payload")
              .when(~F.col("__obj"), "not_json")
              .when(F.col("event_time").isNull(), "bad_event_time"))
    record = F.struct(*[F.col(c) for c in keep], "payload", F.when(F.col("__obj"), F.col("__v")).alias("__v"), dropoff,
                      "event_time", reason.alias("reason"))
    pickup, numbers = "lpep_pickup_datetime", [*INT_FIELDS, *DOUBLE_FIELDS]
    return (timed.select(F.inline(F.array(record)))
            .withColumns({k: field(k) for k in (pickup, *numbers)})
            .withColumns({pickup: _text(F.col(pickup)), **{k: _number(F.col(k)) for k in numbers}})
            .withColumns({k: F.when(F.col(k) == F.floor(k), F.col(k).try_cast("int")) for k in INT_FIELDS})
            .select(*keep, "payload", *MESSAGE_FIELDS, "event_time", "reason"))


def messages_to_trips(raw: DataFrame) -> DataFrame:
    """Typed trips of every message whose payload is a JSON object (event time may be null)."""
    decoded = decode_messages(raw)
    return (decoded.where(~F.col("reason").isin("null_payload", "not_json") | F.col("reason").isNull())
            .select("msg_offset", *MESSAGE_FIELDS, "event_time"))


def message_quarantine(raw: DataFrame) -> DataFrame:
    """Messages that give no trip with an event time: ``msg_offset``, ``reason``, ``payload``."""
    return decode_messages(raw).where(F.col("reason").isNotNull()).select("msg_offset", "reason", "payload")


def valid_trips(raw: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Decoded trips that have an event time."""
    return decode_messages(raw, keep=keep).where(F.col("reason").isNull())
