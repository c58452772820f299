"""From landed for-hire files to published travel times and the slowest dropoff zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.lookup import known_zones, with_zones
from tripflow.plans import marts, models
from tripflow.plans.loads import judged_lines, month_files, rejected_lines
from tripflow.plans.publish import ensure_namespace
from tripflow.plans.staging_views import create_view
from tripflow.schemas import FHV_COLUMNS
from tripflow.session import configure
from tripflow.sources.tables import save_table


def slowest_dropoffs(travel_times: DataFrame, zones: DataFrame) -> DataFrame:
    """Ranks the dropoff zones of each pickup zone and month by their travel time, slowest first.

    Only routes between two known zones count. Equal times share a rank; a route without a time
    has none. A group holds at most one row for each zone.
    """
    # Percentiles of whole seconds are whole tenths; rounding makes equal ones compare equal.
    p90 = F.round("p90_trip_duration", 1)
    slowest = Window.partitionBy("pickup_year", "pickup_month", "pickup_locationid").orderBy(F.col("p90_trip_duration").desc_nulls_last())
    return with_zones(travel_times.withColumn("p90_trip_duration", p90), known_zones(zones), "inner").select(
        "pickup_year", "pickup_month", "pickup_locationid", "pickup_zone", "dropoff_locationid", "dropoff_zone", "p90_trip_duration",
        F.when(F.col("p90_trip_duration").isNotNull(), F.rank().over(slowest)).cast("long").alias("slowness_rank"))


def publish_travel_times(spark: SparkSession, root: str, zones: str, target: str, staging: str) -> DataFrame:
    """Loads all for-hire files below ``root`` and publishes what follows from them.

    Each line is parsed once. ``staging`` gets the tables ``fhv_tripdata`` (accepted lines) and
    ``fhv_quarantine`` (lines with missing fields or a malformed time) and the views ``stg_fhv_tripdata`` and
    ``dim_zones``; ``target`` gets the tables ``dim_fhv_trips`` and ``fct_fhv_monthly_zone_traveltime_p90``. A rerun
    replaces them. ``zones`` is what SQL reads the zone lookup from. Returns the ranking of ``slowest_dropoffs``.
    """
    configure(spark)
    for namespace in (staging, target):
        ensure_namespace(spark, namespace)
    judged = judged_lines(spark, month_files(root, "fhv"), "fhv")
    save_table(rejected_lines(judged), f"{staging}.fhv_quarantine")
    save_table(judged.where("verdict = 'accepted'").select(*FHV_COLUMNS, F.col("file_name").alias("filename")), f"{staging}.fhv_tripdata")
    staged = create_view(spark, staging, "stg_fhv_tripdata", {"fhv_trips": f"{staging}.fhv_tripdata"})
    dim_zones = create_view(spark, staging, "dim_zones", {"zone_lookup": zones})
    trips = save_table(models.fhv_trip_dim(staged, dim_zones), f"{target}.dim_fhv_trips")
    times = save_table(marts.route_travel_time_p90(trips), f"{target}.fct_fhv_monthly_zone_traveltime_p90")
    return slowest_dropoffs(times, dim_zones)
