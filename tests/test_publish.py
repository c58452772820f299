"""Published views and tables, checks that hold models back, and the mart kept up by differences."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows
from tripflow.operators.checks import Check
from tripflow.plans import jobs, models
from tripflow.plans.publish import publish_models
from tripflow.plans.staging_views import STAGING_VIEWS, create_view
from tripflow.session import configure, fresh_path


@pytest.mark.parametrize("name", STAGING_VIEWS)
def test_views_equal_the_staged_models_in_a_new_session(spark, odd, name):
    spark.sql("CREATE DATABASE IF NOT EXISTS staging_views")
    create_view(spark, "staging_views", name, jobs.landed_sources(odd))
    staged = {"stg_green_tripdata": jobs.stage_green_job, "stg_yellow_tripdata": jobs.stage_yellow_job,
              "stg_fhv_tripdata": jobs.stage_fhv_job, "dim_zones": jobs.zone_dimension_job}[name](spark, odd)
    found = configure(spark.newSession()).table(f"staging_views.{name}")
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in staged.schema]
    assert rows(found.collect()) == rows(staged.collect())


def test_a_failed_check_holds_back_what_follows(spark, tiny):
    def publish(green):
        sources = jobs.landed_sources(tiny) | {"green_trips": f"parquet.`{green}`"}
        checks = [Check("stg_green_tripdata", "dropoff_locationid", "relationships", "error"),
                  Check("stg_fhv_tripdata", "SR_Flag", "not_null", "warn")]
        return {r.object_name: r for r in publish_models(spark, sources, "held_core", "held_staging", checks).collect()}

    green = spark.read.parquet(f"{tiny}/green_trips.parquet").where("CAST(DOLocationID AS INT) BETWEEN 1 AND 265")
    good, bad = fresh_path(spark, "good"), fresh_path(spark, "bad")
    green.write.parquet(good)
    green.withColumn("DOLocationID", F.when(F.monotonically_increasing_id() % 50 == 0, "999").otherwise(F.col("DOLocationID"))).write.parquet(bad)
    first = publish(good)
    assert {r.status for r in first.values()} == {"published"} and first["stg_fhv_tripdata"].warnings == 1
    second = publish(bad)
    skipped = {"fact_trips", "dm_monthly_zone_revenue", "fct_taxi_trips_quarterly_revenue", "fct_taxi_trips_monthly_fare_p95"}
    assert {name for name, r in second.items() if r.status == "skipped"} == skipped
    assert (second["stg_green_tripdata"].status, second["stg_green_tripdata"].errors) == ("published", 1)
    assert spark.table("held_core.fact_trips").count() == first["fact_trips"].row_count
