"""Plan shape: broadcast lookups, pruned scans, pushed filters, no Python in the plans."""

from __future__ import annotations

import tempfile

import pytest

from tripflow.plans import jobs, profiling
from tripflow.sources.tables import write_partitioned
from tripflow.streaming import jobs as message_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_fact_broadcasts_zones_and_never_shuffles_trips_for_them(spark, tiny):
    p = plan(jobs.trip_fact_job(spark, tiny))
    assert p.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in p


def test_dedup_limits_each_key_before_the_shuffle(spark, tiny):
    p = plan(jobs.stage_green_job(spark, tiny))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_profiling_scans_only_the_columns_used(spark, tiny):
    p = plan(jobs.distinct_pickup_count_job(spark, tiny))
    assert "ReadSchema: struct<PULocationID:int>" in p
    p = plan(jobs.zero_fare_count_job(spark, tiny))
    assert "ReadSchema: struct<fare_amount:double>" in p and "PushedFilters: [IsNotNull(fare_amount)" in p


def test_date_filter_prunes_partitions(spark, tiny):
    path = tempfile.mkdtemp(prefix="clustered-") + "/t"
    write_partitioned(jobs.table(spark, tiny, "yellow_trips_2024"), path, "tpep_dropoff_datetime", "dropoff_date",
                      ["VendorID"])
    table = spark.read.parquet(path)
    pruned = profiling.vendors_in_range(table, date_col="dropoff_date")
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan(pruned)
    plain = profiling.vendors_in_range(jobs.table(spark, tiny, "yellow_trips_2024"))
    assert sorted(map(tuple, pruned.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = ["monthly_zone_revenue_job", "quality_report_job", "route_travel_time_p90_job",
           "monthly_fare_percentiles_job", "fingerprint_hex_job", "check_relationship_job"]


@pytest.mark.parametrize("name", QUERIES)
def test_batch_plans_have_no_python(spark, tiny, name):
    p = plan(getattr(jobs, name)(spark, tiny))
    assert not any(node in p for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["route_sessions_job", "messages_to_trips_job", "trips_to_messages_job"])
def test_message_plans_have_no_python(spark, tiny, name):
    p = plan(getattr(message_jobs, name)(spark, tiny))
    assert not any(node in p for node in PYTHON_NODES)


def test_merge_reads_only_the_master_dates_the_source_touches(spark, tiny):
    from pyspark.sql import functions as F

    from tripflow.operators.merge import new_rows, source_partitions

    trips = jobs.with_fingerprint_binary(jobs.table(spark, tiny, "yellow_trips")).withColumn(
        "pickup_date", F.to_date("tpep_pickup_datetime"))
    path = tempfile.mkdtemp(prefix="master-") + "/m"
    trips.write.partitionBy("pickup_date").parquet(path)
    source = trips.where(F.col("filename").like("yellow_tripdata_2020-01%"))
    target = spark.read.parquet(path).where(source_partitions(source, ["pickup_date"]))
    p = plan(new_rows(source, target, "unique_row_id", ["pickup_date"]))
    assert "PartitionFilters: [pickup_date" in p and "INSET" in p


def test_profile_copies_agree_across_layouts(spark, tiny):
    path = tempfile.mkdtemp(prefix="copy-") + "/t"
    source = jobs.table(spark, tiny, "yellow_trips_2024")
    write_partitioned(source, path, "tpep_dropoff_datetime", "dropoff_date", ["VendorID"])
    rows = profiling.profile_copies({"plain": (source, None),
                                     "optimized": (spark.read.parquet(path), "dropoff_date")}).collect()
    assert len(rows) == 2
    assert rows[0][1:] == rows[1][1:]
    assert rows[0].total_records == source.count()
