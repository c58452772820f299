"""Table writes: reload, replace, date partitions and publishing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tripflow.plans import jobs
from tripflow.plans.publish import ensure_namespace, publish_models
from tripflow.sources.tables import reload_table, save_table, table_from_query, write_partitioned


def test_reload_truncates_before_refilling(spark):
    ensure_namespace(spark, "t_reload")
    a = spark.createDataFrame([(1, "a"), (1, "a")], "x int, f string")
    b = spark.createDataFrame([(2, "b")], "x int, f string")
    assert reload_table(a, "t_reload.s").count() == 2
    assert reload_table(a, "t_reload.s").count() == 2
    assert [tuple(r) for r in reload_table(b, "t_reload.s").collect()] == [(2, "b")]


def test_table_from_query_replaces_another_schema(spark):
    ensure_namespace(spark, "t_replace")
    save_table(spark.createDataFrame([("x",)], "other string"), "t_replace.t")
    spark.createDataFrame([(1, 2.0)], "a int, b double").createOrReplaceTempView("src_for_replace")
    out = table_from_query(spark, "SELECT * FROM src_for_replace", "t_replace.t")
    assert out.columns == ["a", "b"] and out.count() == 1


def test_each_partition_file_holds_one_date(spark, tiny):
    path = tempfile.mkdtemp(prefix="dated-") + "/g"
    green = jobs.table(spark, tiny, "green_trips")
    write_partitioned(green, path, "lpep_pickup_datetime", "pickup_date")
    back = spark.read.parquet(path)
    assert back.count() == green.count()
    assert back.where(F.col("lpep_pickup_datetime").isNull()).count() == back.where(
        F.col("pickup_date").isNull()).count()
    for d in os.listdir(path):
        if d.startswith("pickup_date="):
            day = d.split("=", 1)[1]
            part = spark.read.parquet(os.path.join(path, d))
            dates = {r[0] for r in part.select(F.to_date("lpep_pickup_datetime").cast("string")).distinct().collect()}
            assert dates == ({None} if day == "__HIVE_DEFAULT_PARTITION__" else {day})


def test_publish_reports_every_object(spark, tiny):
    sources = jobs.landed_sources(tiny)
    first = {r.object_name: (r.kind, r.namespace, r.row_count)
             for r in publish_models(spark, sources, "pub_core", "pub_staging").collect()}
    again = {r.object_name: (r.kind, r.namespace, r.row_count)
             for r in publish_models(spark, sources, "pub_core", "pub_staging").collect()}
    assert first == again and len(first) == 10
    assert first["fact_trips"] == ("table", "pub_core", jobs.trip_fact_job(spark, tiny).count())
    assert first["stg_green_tripdata"][:2] == ("view", "pub_staging")
    assert spark.table("pub_core.dm_monthly_zone_revenue").count() == first["dm_monthly_zone_revenue"][2]
