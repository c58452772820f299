"""The staged models as lasting catalog views, defined in SQL over tables or files.

They say the same as the staging functions in ``models``, which a catalog cannot store. A
view reads its source anew each time, so it shows files that have landed since.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.columns import NULL_KEY_MARKER, PAYMENT_DESCRIPTIONS
from tripflow.schemas import COLUMNS, DROPOFF, FHV_COLUMNS, PICKUP

# Each view and the landed table it stages.
STAGING_VIEWS = {"stg_green_tripdata": "green_trips", "stg_yellow_tripdata": "yellow_trips",
                 "stg_fhv_tripdata": "fhv_trips", "dim_zones": "zone_lookup"}


def _whole(column: str) -> str:
    return rf"CASE WHEN {column} RLIKE r'^-?[0-9]+\z' THEN try_cast({column} AS BIGINT) END"


def _money(column: str) -> str:
    return f"try_cast({column} AS DECIMAL(38,9))"


def _trip_id(first: str, pickup: str) -> str:
    return (f"md5(concat_ws('-', {first}, coalesce(date_format({pickup}, 'yyyy-MM-dd HH:mm:ss') || '+00', "
            f"'{NULL_KEY_MARKER}')))")


def _one_of_each_key(source: str, keys: list[str], columns: list[str]) -> str:
    """Rows with a first key, one for each combination of keys: the first by all other columns."""
    rest = ", ".join(f"{c} ASC NULLS LAST" for c in [*columns, "filename"] if c not in keys)
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {rest}) AS place "
            f"FROM {source} WHERE {keys[0]} IS NOT NULL) WHERE place = 1)")


def trips_sql(service: str, source: str) -> str:
    """Staged green or yellow trips of ``source``."""
    pickup = PICKUP[service]
    trip_type, ehail = ("CAST(trip_type AS BIGINT)", _money("ehail_fee")) if service == "green" else ("1L", "CAST(0 AS DECIMAL(38,9))")
    code = "coalesce(CAST(payment_type AS BIGINT), 0L)"
    described = " ".join(f"WHEN {k} THEN '{text}'" for k, text in PAYMENT_DESCRIPTIONS.items())
    return f"""SELECT {_trip_id('VendorID', pickup)} AS tripid,
  {_whole('VendorID')} AS vendorid, {_whole('RatecodeID')} AS ratecodeid,
  {_whole('PULocationID')} AS pickup_locationid, {_whole('DOLocationID')} AS dropoff_locationid,
  {pickup} AS pickup_datetime, {DROPOFF[service]} AS dropoff_datetime, store_and_fwd_flag,
  CAST(passenger_count AS BIGINT) AS passenger_count, {_money('trip_distance')} AS trip_distance, {trip_type} AS trip_type,
  {', '.join(f'{_money(c)} AS {c}' for c in ('fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount'))},
  {ehail} AS ehail_fee, {_money('improvement_surcharge')} AS improvement_surcharge, {_money('total_amount')} AS total_amount,
  {code} AS payment_type, CASE {code} {described} ELSE 'EMPTY' END AS payment_type_description
FROM {_one_of_each_key(source, ['VendorID', pickup], COLUMNS[service])}"""


def fhv_sql(source: str) -> str:
    """Staged for-hire trips of ``source``."""
    return f"""SELECT {_trip_id('dispatching_base_num', 'pickup_datetime')} AS tripid, dispatching_base_num, pickup_datetime,
  dropOff_datetime AS dropoff_datetime, {_whole('PUlocationID')} AS pickup_locationid,
  {_whole('DOlocationID')} AS dropoff_locationid, SR_Flag, Affiliated_base_number
FROM {_one_of_each_key(source, ['dispatching_base_num', 'pickup_datetime'], FHV_COLUMNS)}"""


def zones_sql(source: str) -> str:
    """The zone dimension over ``source``."""
    return f"SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone, replace(service_zone, 'Boro', 'Green') AS service_zone FROM {source}"


VIEW_SQL = {"green_trips": lambda s: trips_sql("green", s), "yellow_trips": lambda s: trips_sql("yellow", s),
            "fhv_trips": fhv_sql, "zone_lookup": zones_sql}


def create_view(spark: SparkSession, namespace: str, name: str, sources: Mapping[str, str]) -> DataFrame:
    """Creates or replaces one view in ``namespace``.

    ``sources`` gives, for each landed table, what SQL reads it from: a table's name or
    files such as ``parquet.`/landed/green_trips` ``.
    """
    table = STAGING_VIEWS[name]
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {VIEW_SQL[table](sources[table])}")
    return spark.table(f"{namespace}.{name}")
