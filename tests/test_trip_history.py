"""Versions of resent trips, and the ranking of slow dropoff zones."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows
from tripflow.plans import trip_history
from tripflow.plans.fhv_travel import publish_travel_times, slowest_dropoffs
from tripflow.plans.trip_history import TripHistory
from tripflow.session import fresh_path

GREEN = ("VendorID string, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, PULocationID string, DOLocationID string, "
         "fare_amount double, total_amount double, filename string")


def _landed(spark, *sightings):
    """Made-up sightings (vendor, fare, month) of one trip for each vendor."""
    start, end = datetime(2019, 5, 31, 23, 50), datetime(2019, 6, 1, 0, 5)
    return {"green": spark.createDataFrame(
        [(v, start, end, "7", None, fare, fare, f"green_tripdata_{month}_000.csv") for v, fare, month in sightings], GREEN)}


def test_later_months_close_versions_and_months_apply_once(spark):
    trips = _landed(
        spark, ("1", 9.5, "2019-05"), ("1", 9.5, "2019-05"), ("1", 10.5, "2019-06"), ("1", 9.5, "2019-07"),  # seen again, not reopened
        (None, 4.0, "2019-05"), (None, 5.0, "2019-05"), (None, float("nan"), "2019-07"),  # side by side, then a null amount
        ("2", 8.0, "2019-05"), ("2", 8.0, "2019-07"))
    history = TripHistory(spark, fresh_path(spark, "history"))
    early = {"green": trips["green"].where(F.col("filename") < "green_tripdata_2019-06")}
    assert history.apply(early) == ["2019-05"]
    assert history.apply(trips) == ["2019-06", "2019-07"]
    assert history.apply(trips) == []
    found = {(r.vendorid, None if r.fare_amount is None else float(r.fare_amount)): (r.valid_from, r.valid_to, r.copies)
             for r in history.table().collect()}
    assert found == {
        ("1", 9.5): ("2019-05", "2019-06", 3), ("1", 10.5): ("2019-06", None, 1),
        (None, 4.0): ("2019-05", "2019-07", 1), (None, 5.0): ("2019-05", "2019-07", 1), (None, None): ("2019-07", None, 1),
        ("2", 8.0): ("2019-05", None, 2)}
    with pytest.raises(ValueError, match="2019-04"):
        history.apply(_landed(spark, ("1", 1.0, "2019-04")))


def test_months_compare_only_trips_with_several_versions(spark, monkeypatch):
    compared = []
    versions = trip_history._versions
    monkeypatch.setattr(trip_history, "_versions", lambda entries: compared.append(entries) or versions(entries))
    once = [(f"once {k}", 5.0, month) for k in range(20) for month in ("2019-05", "2019-06")]
    trips = _landed(spark, *once, ("1", 9.5, "2019-05"), ("1", 10.5, "2019-06"), ("2", 8.0, "2019-05"), ("2", float("nan"), "2019-06"))
    TripHistory(spark, fresh_path(spark, "history")).apply(trips)
    assert [{r.vendorid for r in entries.collect()} for entries in compared] == [{"1", "2"}] * 2


def test_equal_travel_times_share_a_rank(spark):
    zones = spark.createDataFrame([(1, "Queens", "A"), (2, "Bronx", "B"), (3, "Bronx", "C"), (4, "Bronx", "D"), (264, "Unknown", "NA")],
                                  "locationid long, borough string, zone string")
    times = [(1, 60.3), (2, 60.300000000000004), (3, 12.0), (4, None), (264, 99.0)]
    found = slowest_dropoffs(spark.createDataFrame(
        [(2019, 1, 1, dropoff, p90) for dropoff, p90 in times],
        "pickup_year long, pickup_month long, pickup_locationid long, dropoff_locationid long, p90_trip_duration double"), zones)
    assert {r.dropoff_zone: r.slowness_rank for r in found.collect()} == {"A": 1, "B": 1, "C": 3, "D": None}


def test_bad_for_hire_lines_go_to_the_quarantine(spark, tiny):
    landed = fresh_path(spark, "fhv")
    lines = ["base,pickup,dropoff,from,to,flag,affiliated",
             '"B1","2019-01-01 10:00:00","2019-01-01 10:10:00","7","8","",""',
             "B1,2019-01-01 11:00:00,2019-01-01 11:20:00,7,8,,,,",
             "B1,2019-01-01 12:00:00,2019-02-30 12:20:00,7,8,,",
             "B1,2019-01-01 13:00:00,"]
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    out = hadoop.Path(f"{landed}/fhv_tripdata_2019-01_000.csv")
    stream = out.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(out)
    stream.write(bytearray("\n".join(lines).encode()))
    stream.close()
    ranked = publish_travel_times(spark, landed, f"parquet.`{tiny}/zone_lookup.parquet`", "slow_core", "slow_staging")
    assert [(r.pickup_locationid, r.dropoff_locationid, r.p90_trip_duration, r.slowness_rank) for r in ranked.collect()] == [(7, 8, 1140.0, 1)]
    rejected = spark.table("slow_staging.fhv_quarantine").select("line_no", "reason")
    assert rows(rejected.collect()) == [(4, "bad_value"), (5, "missing_fields")]
    assert spark.table("slow_core.dim_fhv_trips").count() == spark.table("slow_staging.stg_fhv_tripdata").count() == 2
