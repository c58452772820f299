"""Publishing the models in dependency order, and the 2024 warehouse copies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.checks import Check, quality_report
from tripflow.plans import marts, models
from tripflow.plans.staging_views import STAGING_VIEWS, create_view
from tripflow.session import configure, work_dir
from tripflow.sources.tables import save_partitioned_table, save_table

PUBLISHED_SCHEMA = ("object_name string, kind string, namespace string, status string, errors long, warnings long, "
                    "row_count long")

# The tables in the order in which they are built: what each is built from, and how.
TABLES = {
    "fact_trips": (("stg_green_tripdata", "stg_yellow_tripdata", "dim_zones"), models.trip_fact),
    "dim_fhv_trips": (("stg_fhv_tripdata", "dim_zones"), models.fhv_trip_dim),
    "dm_monthly_zone_revenue": (("fact_trips",), marts.monthly_zone_revenue),
    "fct_taxi_trips_quarterly_revenue": (("fact_trips",), marts.quarterly_revenue),
    "fct_taxi_trips_monthly_fare_p95": (("fact_trips",), partial(marts.monthly_fare_percentiles, year=2020, month=4)),
    "fct_fhv_monthly_zone_traveltime_p90": (("dim_fhv_trips",), marts.route_travel_time_p90),
}


def ensure_namespace(spark: SparkSession, name: str) -> str:
    """Creates the namespace ``name`` (stored below the work folder) if absent."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{work_dir(spark)}/namespaces/{name}'")
    return name


def publish_models(spark: SparkSession, sources: Mapping[str, str], target: str, staging: str | None = None,
                   checks: Sequence[Check] = ()) -> DataFrame:
    """Builds and publishes the ten models, each from the published form of its inputs.

    ``sources`` names what SQL reads each landed table from (see ``create_view``). Staged models and
    the zone dimension become lasting views in ``staging`` (default: ``target``), the others
    tables in ``target``; a rerun replaces them. ``checks`` run as soon as their model is built. If
    an error-level check fails, everything that is built from that model, directly or not, is
    skipped and stays as last published; the model itself and warnings hold nothing back.

    Returns one row per object: object_name, kind, namespace, status ('published' or
    'skipped'), the numbers of its failed error- and warn-level checks, and its row count (null if skipped).
    """
    configure(spark)
    views = ensure_namespace(spark, staging or target)
    ensure_namespace(spark, target)
    places = {name: ("view", views) for name in STAGING_VIEWS} | {name: ("table", target) for name in TABLES}
    # The checks of trips look ids up in the zone dimension, so that comes first.
    order = sorted(STAGING_VIEWS, key=lambda name: name != "dim_zones") + list(TABLES)
    held_back: set[str] = set()
    rows = []
    for name in order:
        kind, namespace = places[name]
        inputs, build = TABLES.get(name, ((), None))
        if held_back & set(inputs):
            held_back.add(name)
            rows.append((name, kind, namespace, "skipped", 0, 0, None))
            continue
        if build is None:
            built = create_view(spark, namespace, name, sources)
        else:
            built = save_table(build(*(spark.table(f"{places[i][1]}.{i}") for i in inputs)), f"{namespace}.{name}")
        mine = [c for c in checks if c.model == name]
        failed = [r.status for r in quality_report(spark, mine, {name: built}, spark.table(f"{views}.dim_zones")).collect()] if mine else []
        errors, warnings = failed.count("error"), failed.count("warn")
        if errors:
            held_back.add(name)
        rows.append((name, kind, namespace, "published", errors, warnings, built.count()))
    return spark.createDataFrame(rows, PUBLISHED_SCHEMA)


def warehouse_copies(spark: SparkSession, external: DataFrame, namespace: str, plain: str,
                     optimized: str) -> DataFrame:
    """Copies an external trip table into a managed table and rewrites that copy
    partitioned by dropoff date and clustered by vendor; both are replaced on
    every run. Returns the optimized copy read back."""
    configure(spark)
    ensure_namespace(spark, namespace)
    copy = save_table(external, f"{namespace}.{plain}")
    return save_partitioned_table(copy, f"{namespace}.{optimized}", "tpep_dropoff_datetime",
                                  "dropoff_date", cluster_by=["VendorID"])
