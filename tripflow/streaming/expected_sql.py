"""Expected results in SQL for the message and session plans, written for DuckDB.

Views are named like the tables (``trip_messages``, ``green_trips``). The
tests run these in DuckDB and compare with the Spark plans.
"""

from __future__ import annotations

NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"

# The payload where it is valid JSON, else null, so no JSON function ever sees bad text.
P = "(CASE WHEN json_valid(payload) THEN payload END)"


def _obj() -> str:
    return f"json_type({P}) = 'OBJECT'"


def _text(key: str) -> str:
    return (f"CASE WHEN json_type({P}, '$.{key}') = 'VARCHAR' "
            f"THEN json_extract_string({P}, '$.{key}') END")


def _whole(key: str) -> str:
    d = f"CAST(json_extract({P}, '$.{key}') AS DOUBLE)"
    return (f"CASE WHEN json_type({P}, '$.{key}') IN {NUMBER_TYPES} AND {d} = floor({d}) "
            f"THEN TRY_CAST({d} AS INTEGER) END")


def _double(key: str) -> str:
    return (f"CASE WHEN json_type({P}, '$.{key}') IN {NUMBER_TYPES} "
            f"THEN CAST(json_extract({P}, '$.{key}') AS DOUBLE) END")


_DROPOFF = _text("lpep_dropoff_datetime")
_EVENT = (f"CASE WHEN regexp_full_match({_DROPOFF}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
          f"THEN try_strptime({_DROPOFF}, '%Y-%m-%d %H:%M:%S') END")

DECODED_SQL = f"""SELECT msg_offset, payload,
  {_text('lpep_pickup_datetime')} AS lpep_pickup_datetime,
  {_DROPOFF} AS lpep_dropoff_datetime,
  {_whole('PULocationID')} AS PULocationID,
  {_whole('DOLocationID')} AS DOLocationID,
  {_whole('passenger_count')} AS passenger_count,
  {_double('trip_distance')} AS trip_distance,
  {_double('tip_amount')} AS tip_amount,
  {_EVENT} AS event_time
FROM trip_messages WHERE {_obj()}"""

MESSAGES_TO_TRIPS_SQL = f"""SELECT msg_offset, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID,
  DOLocationID, passenger_count, trip_distance, tip_amount, event_time FROM ({DECODED_SQL})"""

MESSAGE_QUARANTINE_SQL = f"""SELECT msg_offset, reason, payload FROM (
  SELECT msg_offset, payload,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN NOT coalesce({_obj()}, FALSE) THEN 'not_json'
         WHEN ({_EVENT}) IS NULL THEN 'bad_event_time' END AS reason
  FROM trip_messages) WHERE reason IS NOT NULL"""


def sessions_sql(events: str) -> str:
    """Sessions of ``events``, SQL that gives pu, do_ and et, the event time."""
    return f"""WITH v AS ({events}),
e AS (SELECT *, CASE WHEN lag(et) OVER w IS NULL OR et - lag(et) OVER w > INTERVAL 5 MINUTE
        THEN 1 ELSE 0 END AS s
      FROM v WINDOW w AS (PARTITION BY pu, do_ ORDER BY et)),
g AS (SELECT *, sum(s) OVER (PARTITION BY pu, do_ ORDER BY et ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT pu AS pu_location_id, do_ AS do_location_id, count(*) AS trip_count, min(et) AS window_start,
  max(et) + INTERVAL 5 MINUTE AS window_end
FROM g GROUP BY pu, do_, sid"""


ROUTE_SESSIONS_SQL = sessions_sql(f"""SELECT PULocationID AS pu, DOLocationID AS do_, event_time AS et
    FROM ({DECODED_SQL}) WHERE event_time IS NOT NULL""")

LONGEST_SESSIONS_SQL = f"""SELECT pu_location_id, do_location_id, window_start, window_end, trip_count,
  epoch(window_end - window_start) / 60.0 AS duration_minutes
FROM ({ROUTE_SESSIONS_SQL})
ORDER BY duration_minutes DESC, pu_location_id, do_location_id, window_start LIMIT 10"""

WATERMARK_LATE_DATA_SQL = f"""SELECT msg_offset, event_time, max_before FROM (
  SELECT msg_offset, event_time, max(event_time) OVER (ORDER BY msg_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM ({DECODED_SQL}) WHERE event_time IS NOT NULL)
WHERE event_time + INTERVAL 5 MINUTE <= max_before - INTERVAL 5 SECOND"""


def _int_text(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END"


def _ts(col: str) -> str:
    return f"strftime(({col} AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S')"


TRIPS_TO_MESSAGES_SQL = f"""SELECT CAST(json_object(
  'lpep_pickup_datetime', {_ts('lpep_pickup_datetime')},
  'lpep_dropoff_datetime', {_ts('lpep_dropoff_datetime')},
  'PULocationID', {_int_text('PULocationID')},
  'DOLocationID', {_int_text('DOLocationID')},
  'passenger_count', passenger_count,
  'trip_distance', CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END,
  'tip_amount', CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END) AS VARCHAR) AS message
FROM green_trips"""

TRIP_MESSAGE_PUBLISH_SQL = TRIPS_TO_MESSAGES_SQL

GREEN_TRIP_SESSION_SQL = sessions_sql(f"""SELECT * FROM (SELECT TRY_CAST({_int_text('PULocationID')} AS INTEGER) AS pu,
    TRY_CAST({_int_text('DOLocationID')} AS INTEGER) AS do_, date_trunc('second', lpep_dropoff_datetime AT TIME ZONE 'UTC') AS et FROM green_trips)
  WHERE pu IS NOT NULL AND do_ IS NOT NULL AND et IS NOT NULL""")

HOURLY_ACTIVITY_SQL = f"""SELECT date_trunc('hour', event_time) AS hour_start, PULocationID AS pu_location_id,
  any_value(borough) AS borough, any_value(zone) AS zone, count(*) AS trip_count,
  CAST(sum(passenger_count) AS BIGINT) AS passengers, sum(trip_distance) AS distance, sum(tip_amount) AS tips
FROM ({DECODED_SQL}) LEFT JOIN zone_lookup ON PULocationID = locationid WHERE event_time IS NOT NULL GROUP BY 1, 2"""
