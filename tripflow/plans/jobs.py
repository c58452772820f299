"""Runnable jobs over a folder of landed tables.

Each job takes a session and the folder that holds the Parquet tables
(``zone_lookup``, ``green_trips``, ``yellow_trips``, ``fhv_trips``,
``yellow_trips_2024``, ``trip_messages``) and returns its result as a
DataFrame, without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from tripflow.functions import fingerprint_binary, fingerprint_hex
from tripflow.operators import checks
from tripflow.operators.dedup import dedup_by_key
from tripflow.plans import marts, models, profiling
from tripflow.plans.loads import file_month
from tripflow.plans.publish import ensure_namespace, publish_models
from tripflow.plans.revenue_mart import RevenueMart
from tripflow.plans.staging_views import STAGING_VIEWS
from tripflow.plans.trip_history import TripHistory
from tripflow.session import fresh_path, stored
from tripflow.sources.tables import read_table, reload_table, save_table, table_from_query, write_partitioned


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``root``."""
    return read_table(spark, root, name)


def stage_green_job(spark: SparkSession, root: str) -> DataFrame:
    return models.stage_green(table(spark, root, "green_trips"))


def stage_yellow_job(spark: SparkSession, root: str) -> DataFrame:
    return models.stage_yellow(table(spark, root, "yellow_trips"))


def stage_fhv_job(spark: SparkSession, root: str) -> DataFrame:
    return models.stage_fhv(table(spark, root, "fhv_trips"))


def zone_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return models.zone_dimension(table(spark, root, "zone_lookup"))


def trip_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return models.trip_fact(stage_green_job(spark, root), stage_yellow_job(spark, root),
                            zone_dimension_job(spark, root))


def fhv_trip_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return models.fhv_trip_dim(stage_fhv_job(spark, root), zone_dimension_job(spark, root))


def monthly_zone_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_zone_revenue(trip_fact_job(spark, root))


def quarterly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.quarterly_revenue(trip_fact_job(spark, root))


def monthly_fare_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_fare_percentiles(trip_fact_job(spark, root))


def fare_percentiles_april_2020_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_fare_percentiles(trip_fact_job(spark, root), year=2020, month=4)


def route_travel_time_p90_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.route_travel_time_p90(fhv_trip_dim_job(spark, root))


def quarterly_yoy_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return marts.quarterly_yoy_growth(quarterly_revenue_job(spark, root))


def dedup_by_key_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup_by_key(table(spark, root, "fhv_trips"), ["dispatching_base_num", "pickup_datetime"])


def row_count_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.row_count(table(spark, root, "fhv_trips"))


def zero_fare_count_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.zero_fare_count(table(spark, root, "yellow_trips_2024"))


def distinct_pickup_count_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_pickup_count(table(spark, root, "yellow_trips_2024"))


def vendors_in_range_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.vendors_in_range(table(spark, root, "yellow_trips_2024"), "2024-03-01", "2024-03-15")


def loaded_row_count_job(spark: SparkSession, root: str) -> DataFrame:
    return profiling.loaded_row_count(table(spark, root, "yellow_trips"), "yellow_tripdata_2020%")


def with_fingerprint_hex(yellow: DataFrame) -> DataFrame:
    return yellow.withColumn("unique_row_id", fingerprint_hex(
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
        "DOLocationID", "fare_amount", "trip_distance"))


def with_fingerprint_binary(yellow: DataFrame) -> DataFrame:
    return yellow.withColumn("unique_row_id", fingerprint_binary(
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"))


def fingerprint_hex_job(spark: SparkSession, root: str) -> DataFrame:
    return with_fingerprint_hex(table(spark, root, "yellow_trips"))


def fingerprint_binary_job(spark: SparkSession, root: str) -> DataFrame:
    return with_fingerprint_binary(table(spark, root, "yellow_trips"))


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_unique(fingerprint_hex_job(spark, root), "unique_row_id")


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_not_null(table(spark, root, "fhv_trips"), "dispatching_base_num")


def check_relationship_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_relationship(table(spark, root, "yellow_trips"), "DOLocationID",
                                     table(spark, root, "zone_lookup"), "locationid")


def check_accepted_values_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_accepted_values(table(spark, root, "yellow_trips"), "payment_type", range(1, 7))


# The thirteen declared checks of the published models.
DECLARED_CHECKS = [
    checks.Check("stg_green_tripdata", "tripid", "unique", "warn"),
    checks.Check("stg_green_tripdata", "tripid", "not_null", "warn"),
    checks.Check("stg_green_tripdata", "pickup_locationid", "relationships", "warn"),
    checks.Check("stg_green_tripdata", "dropoff_locationid", "relationships", "error"),
    checks.Check("stg_green_tripdata", "payment_type", "accepted_values", "warn", (1, 2, 3, 4, 5, 6)),
    checks.Check("stg_yellow_tripdata", "tripid", "unique", "warn"),
    checks.Check("stg_yellow_tripdata", "tripid", "not_null", "warn"),
    checks.Check("stg_yellow_tripdata", "pickup_locationid", "relationships", "warn"),
    checks.Check("stg_yellow_tripdata", "dropoff_locationid", "relationships", "warn"),
    checks.Check("stg_yellow_tripdata", "payment_type", "accepted_values", "warn", (1, 2, 3, 4, 5, 6)),
    checks.Check("dim_zones", "locationid", "unique", "error"),
    checks.Check("dim_zones", "locationid", "not_null", "error"),
    checks.Check("dm_monthly_zone_revenue", "revenue_monthly_total_amount", "not_null", "error"),
]


def quality_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    zones = zone_dimension_job(spark, root)
    # Several checks read the staged trips; they are staged once.
    green = stored(stage_green_job(spark, root), "staged-green")
    yellow = stored(stage_yellow_job(spark, root), "staged-yellow")
    revenue = marts.monthly_zone_revenue(models.trip_fact(green, yellow, zones))
    return {"stg_green_tripdata": green, "stg_yellow_tripdata": yellow, "dim_zones": zones,
            "dm_monthly_zone_revenue": revenue}


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    tables = quality_tables(spark, root)
    return checks.quality_report(spark, DECLARED_CHECKS, tables, parent=tables["dim_zones"])





WORK_NAMESPACE = "tripflow_work"


def staging_reload_job(spark: SparkSession, root: str) -> DataFrame:
    """Reloads a staging table with the earliest landed yellow file, then with the
    latest one; the table holds exactly the latest file's rows afterwards."""
    yellow = table(spark, root, "yellow_trips")
    name = f"{ensure_namespace(spark, WORK_NAMESPACE)}.yellow_tripdata_staging"
    bounds = yellow.agg(F.min("filename").alias("lo"), F.max("filename").alias("hi")).first()
    for file_name in (bounds.lo, bounds.hi):
        out = reload_table(yellow.where(F.col("filename") == file_name), name)
    return out


def table_from_query_job(spark: SparkSession, root: str) -> DataFrame:
    table(spark, root, "yellow_trips_2024").createOrReplaceTempView("yellow_trips_2024")
    name = f"{ensure_namespace(spark, WORK_NAMESPACE)}.yellow_tripdata_2024_copy"
    return table_from_query(spark, "SELECT * FROM yellow_trips_2024", name)


def date_partitioned_write_job(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_path(spark, "green-by-pickup-date")
    write_partitioned(table(spark, root, "green_trips"), path, "lpep_pickup_datetime", "pickup_date")
    return spark.read.parquet(path)


def clustered_write_job(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_path(spark, "yellow-2024-by-dropoff-date")
    write_partitioned(table(spark, root, "yellow_trips_2024"), path, "tpep_dropoff_datetime", "dropoff_date",
                      cluster_by=["VendorID"])
    return spark.read.parquet(path)


def landed_sources(root: str) -> dict[str, str]:
    """What SQL reads the landed tables under ``root`` from."""
    return {name: f"parquet.`{root.rstrip('/')}/{name}.parquet`" for name in STAGING_VIEWS.values()}


def publish_models_job(spark: SparkSession, root: str) -> DataFrame:
    found = publish_models(spark, landed_sources(root), target="trips_core", staging="trips_staging")
    return found.select("object_name", "kind", "namespace", "row_count")


def checked_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the models with their declared checks; what follows a failed one is held back."""
    found = publish_models(spark, landed_sources(root), "trips_core_checked", "trips_staging_checked", DECLARED_CHECKS)
    return found.select("object_name", "status", "errors", "warnings", "row_count")


def revenue_mart_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Brings the revenue mart up to date twice, first when the files up to 2019 have landed and then
    when all have, publishes it and returns what each load month changed."""
    mart = RevenueMart(spark, fresh_path(spark, "revenue-mart"))
    trips = {service: table(spark, root, f"{service}_trips") for service in ("green", "yellow")}
    zones = zone_dimension_job(spark, root)
    mart.refresh({s: rows.where(file_month(F.col("filename")) < "2020") for s, rows in trips.items()}, zones)
    mart.refresh(trips, zones)
    save_table(mart.table(), f"{ensure_namespace(spark, WORK_NAMESPACE)}.dm_monthly_zone_revenue")
    return mart.history()


def trip_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The history of all landed green and yellow trips, built month by month."""
    history = TripHistory(spark, fresh_path(spark, "trip-history"))
    history.apply({service: table(spark, root, f"{service}_trips") for service in ("green", "yellow")})
    return history.table()
