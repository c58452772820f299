"""Column layouts of raw, staged and message records."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw yellow and green columns in each service's file order (CSV position binds to these).
YELLOW_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]
GREEN_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type", "congestion_surcharge",
]
FHV_COLUMNS = [
    "dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID",
    "DOlocationID", "SR_Flag", "Affiliated_base_number",
]

TEXT_COLUMNS = {"VendorID", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
                "dispatching_base_num", "PUlocationID", "DOlocationID", "SR_Flag", "Affiliated_base_number"}
TIME_COLUMNS = {"tpep_pickup_datetime", "tpep_dropoff_datetime", "lpep_pickup_datetime",
                "lpep_dropoff_datetime", "pickup_datetime", "dropOff_datetime"}
INT_COLUMNS = {"passenger_count", "payment_type", "trip_type"}

PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}
COLUMNS = {"yellow": YELLOW_COLUMNS, "green": GREEN_COLUMNS}


def _field(name: str, profile: str) -> T.StructField:
    if name in TEXT_COLUMNS:
        dtype: T.DataType = T.StringType()
    elif name in TIME_COLUMNS:
        dtype = T.TimestampType()
    elif name in INT_COLUMNS:
        if profile == "float":
            dtype = T.IntegerType()
        elif name == "trip_type":
            dtype = T.StringType()
        else:
            dtype = T.LongType()
    else:
        dtype = T.DoubleType() if profile == "float" else T.DecimalType(38, 9)
    return T.StructField(name, dtype, True)


def trip_schema(service: str, profile: str = "float") -> T.StructType:
    """Typed raw schema of one service.

    ``float``: integers as int, money and distance as double (the landed tables).
    ``decimal``: integers as bigint, money and distance as exact decimal(38,9).
    """
    columns = {**COLUMNS, "fhv": FHV_COLUMNS}
    if service not in columns:
        raise ValueError(f"unknown service {service!r}")
    if profile not in ("float", "decimal"):
        raise ValueError(f"unknown profile {profile!r}")
    return T.StructType([_field(c, profile) for c in columns[service]])


ZONE_SCHEMA = T.StructType([
    T.StructField("locationid", T.LongType(), True),
    T.StructField("borough", T.StringType(), True),
    T.StructField("zone", T.StringType(), True),
    T.StructField("service_zone", T.StringType(), True),
])

# Seven trip fields carried by each JSON message, as the consumer declares them.
MESSAGE_FIELDS = [
    "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
    "passenger_count", "trip_distance", "tip_amount",
]

MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
         "improvement_surcharge", "total_amount"]
