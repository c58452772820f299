"""Expected results in SQL for the batch plans, written for DuckDB over the landed tables.

Each constant states in plain SQL what one plan returns, over views named like
the tables (``green_trips``, ``yellow_trips``, ``fhv_trips``, ``zone_lookup``,
``yellow_trips_2024``). The tests run them in DuckDB and compare with Spark.
Times are converted to UTC explicitly, and the dedup keeps the same row as
the Spark plan: the first by every other column, ascending, nulls last.
"""

from __future__ import annotations

from tripflow.schemas import FHV_COLUMNS, GREEN_COLUMNS, YELLOW_COLUMNS

NULL_KEY_MARKER = "_surrogate_key_null_"


def _utc(col: str) -> str:
    return f"({col} AT TIME ZONE 'UTC')"


def _text(col: str) -> str:
    return f"strftime({_utc(col)}, '%Y-%m-%d %H:%M:%S')"


def _int(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END"


def _num(col: str) -> str:
    return f"regexp_replace(CAST({col} AS VARCHAR), '\\.0$', '')"


def _dedup(table: str, keys: list[str], columns: list[str], where: str,
           order: list[str] | None = None) -> str:
    order = order if order is not None else columns + ["filename"]
    rest = ", ".join(f"{c} ASC NULLS LAST" for c in order if c not in keys)
    part = ", ".join(keys)
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {part} "
            f"ORDER BY {rest}) AS rn FROM {table} WHERE {where}) WHERE rn = 1)")


def stage_sql(service: str, table: str | None = None, order: list[str] | None = None) -> str:
    """Staging of ``table`` (default: the service's landed table); ``order`` is the
    column order whose remaining columns pick the surviving row of a key."""
    if service == "green":
        cols, p, d = GREEN_COLUMNS, "lpep_pickup_datetime", "lpep_dropoff_datetime"
        trip_type, ehail = "CAST(trip_type AS BIGINT)", "CAST(ehail_fee AS DECIMAL(38,9))"
        table = table or "green_trips"
    else:
        cols, p, d = YELLOW_COLUMNS, "tpep_pickup_datetime", "tpep_dropoff_datetime"
        trip_type, ehail = "CAST(1 AS BIGINT)", "CAST(0 AS DECIMAL(38,9))"
        table = table or "yellow_trips"
    src = _dedup(table, ["VendorID", p], cols, "VendorID IS NOT NULL", order)

    def money(c: str) -> str:
        return f"CAST({c} AS DECIMAL(38,9))"

    return f"""SELECT
  md5(VendorID || '-' || coalesce({_text(p)} || '+00', '{NULL_KEY_MARKER}')) AS tripid,
  {_int('VendorID')} AS vendorid,
  {_int('RatecodeID')} AS ratecodeid,
  {_int('PULocationID')} AS pickup_locationid,
  {_int('DOLocationID')} AS dropoff_locationid,
  {_utc(p)} AS pickup_datetime,
  {_utc(d)} AS dropoff_datetime,
  store_and_fwd_flag,
  CAST(passenger_count AS BIGINT) AS passenger_count,
  {money('trip_distance')} AS trip_distance,
  {trip_type} AS trip_type,
  {money('fare_amount')} AS fare_amount,
  {money('extra')} AS extra,
  {money('mta_tax')} AS mta_tax,
  {money('tip_amount')} AS tip_amount,
  {money('tolls_amount')} AS tolls_amount,
  {ehail} AS ehail_fee,
  {money('improvement_surcharge')} AS improvement_surcharge,
  {money('total_amount')} AS total_amount,
  coalesce(CAST(payment_type AS BIGINT), 0) AS payment_type,
  CASE coalesce(CAST(payment_type AS BIGINT), 0)
    WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
    ELSE 'EMPTY' END AS payment_type_description
FROM {src}"""


STAGE_GREEN_SQL = stage_sql("green")
STAGE_YELLOW_SQL = stage_sql("yellow")

STAGE_FHV_SQL = f"""SELECT
  md5(dispatching_base_num || '-' || coalesce({_text('pickup_datetime')} || '+00', '{NULL_KEY_MARKER}')) AS tripid,
  dispatching_base_num,
  {_utc('pickup_datetime')} AS pickup_datetime,
  {_utc('dropOff_datetime')} AS dropoff_datetime,
  {_int('PUlocationID')} AS pickup_locationid,
  {_int('DOlocationID')} AS dropoff_locationid,
  SR_Flag,
  Affiliated_base_number
FROM {_dedup('fhv_trips', ['dispatching_base_num', 'pickup_datetime'], FHV_COLUMNS, 'dispatching_base_num IS NOT NULL')}"""

ZONE_DIMENSION_SQL = """SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone,
  replace(service_zone, 'Boro', 'Green') AS service_zone
FROM zone_lookup"""

def trip_fact_sql(green: str, yellow: str) -> str:
    """The trip fact over the given staged green and yellow SQL."""
    return TRIP_FACT_TEMPLATE.replace("{green}", green).replace("{yellow}", yellow)


TRIP_FACT_TEMPLATE = """WITH g AS ({green}),
y AS ({yellow}),
t AS (SELECT *, 'Green' AS service_type FROM g UNION ALL SELECT *, 'Yellow' AS service_type FROM y),
z AS (SELECT * FROM (ZONES) WHERE borough != 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid, t.pickup_locationid,
  pz.borough AS pickup_borough, pz.zone AS pickup_zone, t.dropoff_locationid,
  dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_datetime,
  CASE WHEN year(t.pickup_datetime) IN (2019, 2020) THEN CAST(year(t.pickup_datetime) AS VARCHAR)
       ELSE 'UNKNOWN' END AS pickup_year,
  coalesce('Q' || CAST(quarter(t.pickup_datetime) AS VARCHAR), 'UNKNOWN') AS pickup_quarter,
  t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type,
  t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
  t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description
FROM t JOIN z AS pz ON t.pickup_locationid = pz.locationid
       JOIN z AS dz ON t.dropoff_locationid = dz.locationid""".replace("ZONES", ZONE_DIMENSION_SQL)

TRIP_FACT_SQL = trip_fact_sql(STAGE_GREEN_SQL, STAGE_YELLOW_SQL)

FHV_TRIP_DIM_SQL = f"""WITH s AS ({STAGE_FHV_SQL}),
z AS (SELECT * FROM ({ZONE_DIMENSION_SQL}) WHERE borough != 'Unknown')
SELECT s.tripid, s.dispatching_base_num, s.pickup_datetime,
  CAST(year(s.pickup_datetime) AS BIGINT) AS pickup_year,
  CAST(quarter(s.pickup_datetime) AS BIGINT) AS pickup_quarter,
  CAST(month(s.pickup_datetime) AS BIGINT) AS pickup_month,
  s.dropoff_datetime, s.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
  s.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
  s.SR_Flag, s.Affiliated_base_number
FROM s LEFT JOIN z AS pz ON s.pickup_locationid = pz.locationid
       LEFT JOIN z AS dz ON s.dropoff_locationid = dz.locationid"""

def monthly_zone_revenue_sql(fact: str) -> str:
    return MONTHLY_ZONE_REVENUE_TEMPLATE.replace("{fact}", fact)


MONTHLY_ZONE_REVENUE_TEMPLATE = """WITH f AS ({fact})
SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month,
  service_type,
  CAST(sum(fare_amount) AS DECIMAL(38,9)) AS revenue_monthly_fare,
  CAST(sum(extra) AS DECIMAL(38,9)) AS revenue_monthly_extra,
  CAST(sum(mta_tax) AS DECIMAL(38,9)) AS revenue_monthly_mta_tax,
  CAST(sum(tip_amount) AS DECIMAL(38,9)) AS revenue_monthly_tip_amount,
  CAST(sum(tolls_amount) AS DECIMAL(38,9)) AS revenue_monthly_tolls_amount,
  CAST(sum(ehail_fee) AS DECIMAL(38,9)) AS revenue_monthly_ehail_fee,
  CAST(sum(improvement_surcharge) AS DECIMAL(38,9)) AS revenue_monthly_improvement_surcharge,
  CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue_monthly_total_amount,
  count(tripid) AS total_monthly_trips,
  avg(passenger_count) AS avg_monthly_passenger_count,
  CAST(avg(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance
FROM f GROUP BY 1, 2, 3"""

MONTHLY_ZONE_REVENUE_SQL = monthly_zone_revenue_sql(TRIP_FACT_SQL)

QUARTERLY_REVENUE_SQL = f"""WITH f AS ({TRIP_FACT_SQL})
SELECT pickup_year, pickup_quarter, service_type,
  CAST(sum(total_amount) AS DECIMAL(38,9)) AS quarterly_total_amount
FROM f GROUP BY 1, 2, 3"""


def _fare_percentiles(where: str = "") -> str:
    return f"""WITH f AS ({TRIP_FACT_SQL})
SELECT service_type, CAST(year(pickup_datetime) AS BIGINT) AS revenue_year,
  CAST(month(pickup_datetime) AS BIGINT) AS revenue_month,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.97) AS p97_fare,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.95) AS p95_fare,
  quantile_cont(CAST(fare_amount AS DOUBLE), 0.90) AS p90_fare
FROM f
WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card'){where}
GROUP BY 1, 2, 3"""


MONTHLY_FARE_PERCENTILES_SQL = _fare_percentiles()
FARE_PERCENTILES_APRIL_2020_SQL = _fare_percentiles(
    " AND year(pickup_datetime) = 2020 AND month(pickup_datetime) = 4")

ROUTE_TRAVEL_TIME_P90_SQL = f"""WITH d AS ({FHV_TRIP_DIM_SQL})
SELECT pickup_year, pickup_month, pickup_locationid, dropoff_locationid,
  quantile_cont(CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS DOUBLE), 0.9) AS p90_trip_duration
FROM d GROUP BY 1, 2, 3, 4"""

QUARTERLY_YOY_GROWTH_SQL = f"""WITH q AS ({QUARTERLY_REVENUE_SQL}),
r AS (SELECT service_type AS taxi_type, CAST(pickup_year AS BIGINT) AS year,
        CAST(substr(pickup_quarter, 2, 1) AS INTEGER) AS quarter,
        pickup_year || '/' || pickup_quarter AS year_quarter, quarterly_total_amount AS revenue
      FROM q WHERE pickup_year IN ('2019', '2020'))
SELECT r.taxi_type, r.year, r.quarter, r.year_quarter, r.revenue, p.revenue AS prev_year_revenue,
  CASE WHEN p.revenue != 0 THEN 100.0 * (CAST(r.revenue AS DOUBLE) - CAST(p.revenue AS DOUBLE))
       / CAST(p.revenue AS DOUBLE) END AS yoy_growth
FROM r LEFT JOIN r AS p ON p.taxi_type = r.taxi_type AND p.quarter = r.quarter AND p.year = r.year - 1"""

DEDUP_BY_KEY_SQL = f"""SELECT dispatching_base_num, {_utc('pickup_datetime')} AS pickup_datetime,
  {_utc('dropOff_datetime')} AS dropOff_datetime, PUlocationID, DOlocationID, SR_Flag,
  Affiliated_base_number, filename
FROM {_dedup('fhv_trips', ['dispatching_base_num', 'pickup_datetime'], FHV_COLUMNS, 'TRUE')}"""

ROW_COUNT_SQL = "SELECT count(*) AS total_records FROM fhv_trips"

ZERO_FARE_COUNT_SQL = "SELECT count(*) AS zero_fare_trips FROM yellow_trips_2024 WHERE fare_amount = 0"

DISTINCT_PICKUP_COUNT_SQL = (
    "SELECT count(DISTINCT PULocationID) AS distinct_pulocations FROM yellow_trips_2024")

VENDORS_IN_RANGE_SQL = f"""SELECT DISTINCT VendorID FROM yellow_trips_2024
WHERE {_utc('tpep_dropoff_datetime')} BETWEEN TIMESTAMP '2024-03-01 00:00:00'
  AND TIMESTAMP '2024-03-15 00:00:00'"""

LOADED_ROW_COUNT_SQL = (
    "SELECT count(*) AS total_rows FROM yellow_trips WHERE filename LIKE 'yellow_tripdata_2020%'")

_YELLOW_OUT = ", ".join(
    _utc(c) + f" AS {c}" if c.endswith("datetime") else c for c in YELLOW_COLUMNS + ["filename"])

FINGERPRINT_HEX_SQL = f"""SELECT {_YELLOW_OUT},
  md5(concat_ws('', VendorID, {_text('tpep_pickup_datetime')}, {_text('tpep_dropoff_datetime')},
    PULocationID, DOLocationID, {_num('fare_amount')}, {_num('trip_distance')})) AS unique_row_id
FROM yellow_trips"""

FINGERPRINT_BINARY_SQL = f"""SELECT {_YELLOW_OUT},
  unhex(md5(concat_ws('', VendorID, {_text('tpep_pickup_datetime')} || '+00',
    {_text('tpep_dropoff_datetime')} || '+00', PULocationID, DOLocationID))) AS unique_row_id
FROM yellow_trips"""

CHECK_UNIQUE_SQL = f"""SELECT unique_row_id AS value, count(*) AS n FROM ({FINGERPRINT_HEX_SQL})
WHERE unique_row_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = f"""SELECT dispatching_base_num, {_utc('pickup_datetime')} AS pickup_datetime,
  {_utc('dropOff_datetime')} AS dropOff_datetime, PUlocationID, DOlocationID, SR_Flag,
  Affiliated_base_number, filename
FROM fhv_trips WHERE dispatching_base_num IS NULL"""

CHECK_RELATIONSHIP_SQL = f"""SELECT {_YELLOW_OUT} FROM yellow_trips
WHERE {_int('DOLocationID')} IS NOT NULL
  AND {_int('DOLocationID')} NOT IN (SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)"""

CHECK_ACCEPTED_VALUES_SQL = """SELECT payment_type, count(*) AS n FROM yellow_trips
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 1"""


def _count_check(model_sql: str, model: str, column: str, check: str, severity: str) -> str:
    if check == "unique":
        body = (f"SELECT count(*) FROM (SELECT {column} FROM ({model_sql}) WHERE {column} IS NOT NULL "
                f"GROUP BY 1 HAVING count(*) > 1)")
    elif check == "not_null":
        body = f"SELECT count(*) FROM ({model_sql}) WHERE {column} IS NULL"
    elif check == "relationships":
        body = (f"SELECT count(*) FROM ({model_sql}) WHERE {column} IS NOT NULL AND {column} NOT IN "
                f"(SELECT locationid FROM zone_lookup WHERE locationid IS NOT NULL)")
    else:
        body = (f"SELECT count(*) FROM (SELECT DISTINCT {column} FROM ({model_sql}) "
                f"WHERE {column} IS NOT NULL AND {column} NOT IN (1, 2, 3, 4, 5, 6))")
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS check_name, "
            f"'{severity}' AS severity, CAST(({body}) AS BIGINT) AS failures")


_CHECKS = [
    (STAGE_GREEN_SQL, "stg_green_tripdata", "tripid", "unique", "warn"),
    (STAGE_GREEN_SQL, "stg_green_tripdata", "tripid", "not_null", "warn"),
    (STAGE_GREEN_SQL, "stg_green_tripdata", "pickup_locationid", "relationships", "warn"),
    (STAGE_GREEN_SQL, "stg_green_tripdata", "dropoff_locationid", "relationships", "error"),
    (STAGE_GREEN_SQL, "stg_green_tripdata", "payment_type", "accepted_values", "warn"),
    (STAGE_YELLOW_SQL, "stg_yellow_tripdata", "tripid", "unique", "warn"),
    (STAGE_YELLOW_SQL, "stg_yellow_tripdata", "tripid", "not_null", "warn"),
    (STAGE_YELLOW_SQL, "stg_yellow_tripdata", "pickup_locationid", "relationships", "warn"),
    (STAGE_YELLOW_SQL, "stg_yellow_tripdata", "dropoff_locationid", "relationships", "warn"),
    (STAGE_YELLOW_SQL, "stg_yellow_tripdata", "payment_type", "accepted_values", "warn"),
    (ZONE_DIMENSION_SQL, "dim_zones", "locationid", "unique", "error"),
    (ZONE_DIMENSION_SQL, "dim_zones", "locationid", "not_null", "error"),
    (MONTHLY_ZONE_REVENUE_SQL, "dm_monthly_zone_revenue", "revenue_monthly_total_amount", "not_null",
     "error"),
]

QUALITY_REPORT_SQL = ("SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM ("
                      + "\nUNION ALL\n".join(_count_check(*c) for c in _CHECKS) + ")")

_GREEN_OUT = ", ".join(
    _utc(c) + f" AS {c}" if c.endswith("datetime") else c for c in GREEN_COLUMNS + ["filename"])

_Y2024 = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
          "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
          "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
          "congestion_surcharge", "Airport_fee"]
_Y2024_OUT = ", ".join(_utc(c) + f" AS {c}" if c.endswith("datetime") else c for c in _Y2024)

STAGING_RELOAD_SQL = f"""SELECT {_YELLOW_OUT} FROM yellow_trips
WHERE filename = (SELECT max(filename) FROM yellow_trips)"""

TABLE_FROM_QUERY_SQL = f"SELECT {_Y2024_OUT} FROM yellow_trips_2024"

DATE_PARTITIONED_WRITE_SQL = f"""SELECT {_GREEN_OUT},
  CAST({_utc('lpep_pickup_datetime')} AS DATE) AS pickup_date FROM green_trips"""

CLUSTERED_WRITE_SQL = f"""SELECT {_Y2024_OUT},
  CAST({_utc('tpep_dropoff_datetime')} AS DATE) AS dropoff_date FROM yellow_trips_2024"""

_PUBLISHED = [
    ("stg_green_tripdata", "view", "trips_staging", STAGE_GREEN_SQL),
    ("stg_yellow_tripdata", "view", "trips_staging", STAGE_YELLOW_SQL),
    ("stg_fhv_tripdata", "view", "trips_staging", STAGE_FHV_SQL),
    ("dim_zones", "view", "trips_staging", ZONE_DIMENSION_SQL),
    ("fact_trips", "table", "trips_core", TRIP_FACT_SQL),
    ("dim_fhv_trips", "table", "trips_core", FHV_TRIP_DIM_SQL),
    ("dm_monthly_zone_revenue", "table", "trips_core", MONTHLY_ZONE_REVENUE_SQL),
    ("fct_taxi_trips_quarterly_revenue", "table", "trips_core", QUARTERLY_REVENUE_SQL),
    ("fct_taxi_trips_monthly_fare_p95", "table", "trips_core", FARE_PERCENTILES_APRIL_2020_SQL),
    ("fct_fhv_monthly_zone_traveltime_p90", "table", "trips_core", ROUTE_TRAVEL_TIME_P90_SQL),
]

PUBLISH_MODELS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS object_name, '{kind}' AS kind, '{ns}' AS namespace, "
    f"CAST((SELECT count(*) FROM ({sql})) AS BIGINT) AS row_count"
    for name, kind, ns, sql in _PUBLISHED)

# What each published object is built from, directly or not, where that has checks.
_CHECKED_INPUTS = {
    "fact_trips": "'stg_green_tripdata', 'stg_yellow_tripdata', 'dim_zones'",
    "dm_monthly_zone_revenue": "'stg_green_tripdata', 'stg_yellow_tripdata', 'dim_zones'",
    "fct_taxi_trips_quarterly_revenue": "'stg_green_tripdata', 'stg_yellow_tripdata', 'dim_zones'",
    "fct_taxi_trips_monthly_fare_p95": "'stg_green_tripdata', 'stg_yellow_tripdata', 'dim_zones'",
    "dim_fhv_trips": "'dim_zones'",
    "fct_fhv_monthly_zone_traveltime_p90": "'dim_zones'",
}
_HELD_BACK = " OR ".join(f"(object_name = '{name}' AND EXISTS (SELECT 1 FROM q WHERE status = 'error' AND model IN ({inputs})))"
                         for name, inputs in _CHECKED_INPUTS.items())

CHECKED_PUBLISH_SQL = f"""WITH q AS ({QUALITY_REPORT_SQL}),
p AS (SELECT object_name, row_count, {_HELD_BACK} AS held FROM ({PUBLISH_MODELS_SQL}))
SELECT object_name, CASE WHEN held THEN 'skipped' ELSE 'published' END AS status,
  CASE WHEN held THEN 0 ELSE (SELECT count(*) FROM q WHERE model = object_name AND status = 'error') END AS errors,
  CASE WHEN held THEN 0 ELSE (SELECT count(*) FROM q WHERE model = object_name AND status = 'warn') END AS warnings,
  CASE WHEN NOT held THEN row_count END AS row_count
FROM p"""

_MONTH = "regexp_extract(filename, '_([0-9]{4}-[0-9]{2})', 1)"


def _first_month_sql(service: str) -> str:
    """Trips staged from the first load month that has their key."""
    columns = GREEN_COLUMNS if service == "green" else YELLOW_COLUMNS
    return stage_sql(service, f"(SELECT *, {_MONTH} AS load_month FROM {service}_trips)", ["load_month", *columns, "filename"])


def _key_months_sql(service: str, pickup: str) -> str:
    return (f"SELECT '{service.capitalize()}' AS service_type, md5(VendorID || '-' || coalesce({_text(pickup)} || '+00', "
            f"'{NULL_KEY_MARKER}')) AS tripid, min({_MONTH}) AS load_month FROM {service}_trips WHERE VendorID IS NOT NULL GROUP BY 1, 2")


REVENUE_MART_REFRESH_SQL = f"""WITH k AS ({_key_months_sql('green', 'lpep_pickup_datetime')}
  UNION ALL {_key_months_sql('yellow', 'tpep_pickup_datetime')}),
a AS (SELECT load_month, pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
    count(*) AS trips_added, sum(total_amount) AS amount_added
  FROM ({trip_fact_sql(_first_month_sql('green'), _first_month_sql('yellow'))}) JOIN k USING (service_type, tripid) GROUP BY 1, 2, 3, 4)
SELECT load_month, revenue_zone, revenue_month, service_type, trips_added, CAST(amount_added AS DECIMAL(38,9)) AS amount_added,
  CAST(sum(trips_added) OVER w AS BIGINT) AS total_monthly_trips, CAST(sum(amount_added) OVER w AS DECIMAL(38,9)) AS revenue_monthly_total_amount
FROM a WINDOW w AS (PARTITION BY revenue_zone, revenue_month, service_type ORDER BY load_month)"""


def _trips_sql(service: str, pickup: str, dropoff: str) -> str:
    return f"""SELECT '{service.capitalize()}' AS service_type, VendorID AS vendorid, {_utc(pickup)} AS pickup_datetime,
    {_utc(dropoff)} AS dropoff_datetime, PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
    TRY_CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount, TRY_CAST(total_amount AS DECIMAL(38,9)) AS total_amount, {_MONTH} AS m
  FROM {service}_trips"""


TRIP_VERSION_HISTORY_SQL = f"""WITH v AS (SELECT * EXCLUDE (m), min(m) AS valid_from, count(*) AS copies
  FROM ({_trips_sql('green', 'lpep_pickup_datetime', 'lpep_dropoff_datetime')}
  UNION ALL {_trips_sql('yellow', 'tpep_pickup_datetime', 'tpep_dropoff_datetime')}) GROUP BY ALL)
SELECT * EXCLUDE (copies), min(valid_from) OVER (
    PARTITION BY service_type, vendorid, pickup_datetime, dropoff_datetime, pickup_locationid, dropoff_locationid
    ORDER BY valid_from GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to, copies FROM v"""
