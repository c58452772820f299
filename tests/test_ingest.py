"""Landed CSV reading and the insert-only loads, on small files the tests write."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripflow.operators.merge import merge_insert_only
from tripflow.plans import ingest
from tripflow.schemas import YELLOW_COLUMNS
from tripflow.sources import files

HEADER = ",".join(YELLOW_COLUMNS)


def line(vendor="1", pickup="2019-01-05 10:00:00", fare="10.5", pu="1", do="2", extra_fields=""):
    fields = [vendor, pickup, "2019-01-05 10:10:00", "1", "1.2", "1", "N", pu, do, "1", fare,
              "0.5", "0.5", "1", "0", "0.3", "12.8", "0"]
    return ",".join(fields) + extra_fields


def write(folder: str, name: str, lines: list[str], compress: bool = False) -> str:
    os.makedirs(folder, exist_ok=True)
    body = ("\n".join([HEADER, *lines]) + "\n").encode()
    path = os.path.join(folder, name + (".gz" if compress else ""))
    if compress:
        with gzip.open(path, "wb") as fh:
            fh.write(body)
    else:
        with open(path, "wb") as fh:
            fh.write(body)
    return path


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="landing-")


def test_lineage_strips_folders_and_gz(spark, landing):
    write(landing, "yellow_tripdata_2019-03_000.csv", [line(), line()], compress=True)
    got = files.landed_lines(spark, f"{landing}/*.gz").collect()
    assert [(r.filename, r.line) for r in got] == [("yellow_tripdata_2019-03_000.csv", line())] * 2


def test_file_sizes_are_bytes(spark, landing):
    path = write(landing, "yellow_tripdata_2019-03_000.csv", [line(), "é,1"])
    got = files.file_sizes(spark, f"{landing}/*.csv").first()
    assert got.size_bytes == os.path.getsize(path) and got.file_name == "yellow_tripdata_2019-03_000.csv"


def _attempt(df):
    try:
        return df.collect()
    except Exception as exc:
        assert ingest.is_malformed(exc)
        return None


# Deliberately malformed CSV lines, made up for the test: a surplus field, a short line, a bad number.
SURPLUS = line(extra_fields=",")
SHORT = ",".join(line().split(",")[:12])
BAD = line(fare="1O.50")
QUOTED_BAD = line(fare='"12,5"')


@pytest.mark.parametrize("bad,strict_ok,tolerant_ok", [
    (SURPLUS, False, True), (SHORT, False, False), (BAD, False, False), (QUOTED_BAD, False, False)])
def test_strict_and_tolerant_reads(spark, landing, bad, strict_ok, tolerant_ok):
    write(landing, "yellow_tripdata_2019-01_000.csv", [line(), bad])
    strict = _attempt(ingest.read_csv_strict(spark, f"{landing}/*", "yellow").select("VendorID"))
    tolerant = _attempt(ingest.read_csv_tolerant(spark, f"{landing}/*", "yellow").select("VendorID"))
    assert (strict is not None) == strict_ok
    assert (tolerant is not None) == tolerant_ok
    if tolerant is not None:
        assert len(tolerant) == 2


def test_clean_strict_read_types_and_quotes(spark, landing):
    write(landing, "yellow_tripdata_2019-01_000.csv", [line(fare='"12.5"'), line(vendor="", pu="")])
    rows = ingest.read_csv_strict(spark, f"{landing}/*", "yellow").collect()
    assert rows[0].fare_amount == 12.5 and rows[0].passenger_count == 1
    assert rows[1].VendorID is None and rows[1].PULocationID is None
    dec = ingest.read_csv_tolerant(spark, f"{landing}/*", "yellow").schema
    assert dec["fare_amount"].dataType.simpleString() == "decimal(38,9)"
    assert dec["payment_type"].dataType.simpleString() == "bigint"


def test_insert_only_merge(spark):
    target = tempfile.mkdtemp(prefix="target-") + "/t"
    spark.createDataFrame([(k,) for k in (0, 1, 2)], "k long").write.parquet(target)
    source = spark.createDataFrame([(2,), (7,), (7,)], "k long")
    assert merge_insert_only(spark, source, target, "k") == 2
    assert merge_insert_only(spark, source, target, "k") == 0
    assert sorted(r.k for r in spark.read.parquet(target).collect()) == [0, 1, 2, 7, 7]


def test_merge_keeps_a_table_without_success_marker(spark):
    target = tempfile.mkdtemp(prefix="target-") + "/t"
    marker = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.range(100).toDF("k").write.option(marker, "false").parquet(target)
    assert not os.path.exists(f"{target}/_SUCCESS")
    assert merge_insert_only(spark, spark.createDataFrame([(500,)], "k long"), target, "k") == 1
    assert spark.read.parquet(target).count() == 101


@pytest.mark.parametrize("header", [HEADER.lower(), ",".join(f'"{c}"' for c in YELLOW_COLUMNS), "anything"])
def test_line_one_is_the_header_whatever_it_says(spark, landing, header):
    with open(f"{landing}/yellow_tripdata_2019-01_000.csv", "w", newline="") as fh:
        fh.write(f"{header}\r\n{line()}\r\n{line()}\n")
    assert ingest.read_csv_strict(spark, f"{landing}/*", "yellow").count() == 2


# A header again and an empty line inside a file, made up for the test.
@pytest.mark.parametrize("odd", [HEADER, ""])
def test_later_lines_are_data(spark, landing, odd):
    write(landing, "yellow_tripdata_2019-01_000.csv", [line(), odd, line()])
    assert files.landed_lines(spark, f"{landing}/*").count() == 3
    assert _attempt(ingest.read_csv_strict(spark, f"{landing}/*", "yellow")) is None


def test_only_newlines_end_lines(spark, landing):
    write(landing, "yellow_tripdata_2019-01_000.csv", ["a\rb"])
    assert [r.line for r in files.landed_lines(spark, f"{landing}/*").collect()] == ["a\rb"]


def test_monthly_load_rerun_and_failure(spark, landing):
    write(landing, "yellow_tripdata_2019-01_000.csv", [line(), line(), line(fare="11")])
    write(landing, "yellow_tripdata_2019-02_000.csv", [line(), SHORT])
    master = tempfile.mkdtemp(prefix="master-") + "/m"
    assert ingest.load_month(spark, landing, "yellow", "2019-01", master) == 3
    assert ingest.load_month(spark, landing, "yellow", "2019-01", master) == 0
    with pytest.raises(ingest.MalformedLine, match="missing_fields"):
        ingest.load_month(spark, landing, "yellow", "2019-02", master)
    got = spark.read.parquet(master)
    assert got.count() == 3 and got.columns[:2] == ["unique_row_id", "filename"]


def test_decimal_master_is_partitioned_and_ignores_fare_corrections(spark, landing):
    write(landing, "yellow_tripdata_2019-01_000.csv", [line(extra_fields=",,")])
    write(landing, "yellow_tripdata_2019-02_000.csv", [line(fare="11.5")])
    master = tempfile.mkdtemp(prefix="master-") + "/m"
    assert ingest.load_month(spark, landing, "yellow", "2019-01", master, "decimal") == 1
    assert ingest.load_month(spark, landing, "yellow", "2019-02", master, "decimal") == 0
    assert any(n.startswith("pickup_date=") for n in os.listdir(master))


def test_backfill_equals_month_by_month_loads(spark, landing):
    a, b, c = line(pickup="2019-01-01 01:00:00"), line(pickup="2019-01-02 01:00:00"), line(pickup="2019-01-03 01:00:00")
    write(landing, "yellow_tripdata_2019-01_000.csv", [a, a, b])
    write(landing, "yellow_tripdata_2019-02_000.csv", [a, c])
    write(landing, "yellow_tripdata_2019-03_000.csv", [c, SHORT])
    write(landing, "yellow_tripdata_2019-04_000.csv", [line(pickup="2019-04-01 01:00:00")])
    one = tempfile.mkdtemp(prefix="m-") + "/m"
    for month in ("2019-01", "2019-02", "2019-03", "2019-04"):
        try:
            ingest.load_month(spark, landing, "yellow", month, one)
        except Exception as exc:
            assert ingest.is_malformed(exc)
    whole = tempfile.mkdtemp(prefix="m-") + "/m"
    assert ingest.backfill(spark, landing, "yellow", "2019-01", "2019-04", whole) == 5
    assert ingest.backfill(spark, landing, "yellow", "2019-01", "2019-04", whole) == 0
    key = ["filename", "tpep_pickup_datetime"]
    rows = sorted(tuple(r) for r in spark.read.parquet(whole).select(*key).collect())
    assert rows == sorted(tuple(r) for r in spark.read.parquet(one).select(*key).collect())
    assert [r[0][:23] for r in rows].count("yellow_tripdata_2019-01") == 3


def test_quarantine_sets_aside_bad_lines_and_loads_the_rest(spark, landing):
    write(landing, "yellow_tripdata_2019-01_000.csv", [line(), SHORT, BAD, SURPLUS, line()])
    masters = {"yellow": tempfile.mkdtemp(prefix="m-") + "/y", "green": tempfile.mkdtemp(prefix="m-") + "/g"}
    out = ingest.quarantine_load(spark, landing, masters, tempfile.mkdtemp(prefix="q-") + "/q")
    assert sorted((r.line_no, r.reason) for r in out.collect()) == [(3, "missing_fields"), (4, "bad_value")]
    assert spark.read.parquet(masters["yellow"]).count() == 3
    assert spark.read.parquet(masters["yellow"]).where(F.col("fare_amount").isNull()).count() == 0


def test_loads_without_files_create_an_empty_master(spark, landing):
    write(landing, "green_tripdata_2019-01_000.csv", [])
    master = tempfile.mkdtemp(prefix="m-") + "/m"
    assert ingest.load_month(spark, landing, "yellow", "2019-05", master, "decimal") == 0
    assert ingest.backfill(spark, landing, "yellow", "2019-01", "2019-12", master, "decimal") == 0
    assert ingest.read_master(spark, master, "yellow", "decimal").count() == 0


def test_registered_master_has_described_columns_and_sees_new_loads(spark, landing):
    write(landing, "yellow_tripdata_2019-01_000.csv", [line(), line(fare="9")])
    write(landing, "yellow_tripdata_2019-02_000.csv", [line(pickup="2019-02-01 08:00:00")])
    master = tempfile.mkdtemp(prefix="m-") + "/m"
    ingest.load_month(spark, landing, "yellow", "2019-01", master)
    spark.sql("CREATE DATABASE IF NOT EXISTS masters_test")
    table = ingest.register_master(spark, "masters_test.yellow_tripdata", master, "yellow")
    assert table.count() == 2
    described = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE masters_test.yellow_tripdata").collect()}
    assert described["unique_row_id"].startswith("fingerprint of the trip")
    ingest.load_month(spark, landing, "yellow", "2019-02", master)
    again = ingest.register_master(spark, "masters_test.yellow_tripdata", master, "yellow")
    assert again.count() == 3


def test_unchunked_month_files_load(spark, landing):
    write(landing, "yellow_tripdata_2021-03.csv", [line(), line(fare="8")], compress=True)
    write(landing, "yellow_tripdata_2021-031_000.csv", [line(fare="99")])
    master = tempfile.mkdtemp(prefix="m-") + "/m"
    assert ingest.load_month(spark, landing, "yellow", "2021-03", master) == 2
    got = ingest.read_master(spark, master, "yellow").collect()
    assert {r.filename for r in got} == {"yellow_tripdata_2021-03.csv"}
