"""Hand-computed cases for the column functions, checks and marts."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import (
    fingerprint_binary,
    fingerprint_hex,
    number_text,
    payment_code,
    payment_description,
    quarter_label,
    surrogate_key,
    year_bucket,
)
from tripflow.operators import checks
from tripflow.operators.dedup import dedup_by_key
from tripflow.operators.lookup import with_zones
from tripflow.plans import marts, profiling

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def test_surrogate_key_of_vendor_and_pickup(spark):
    df = spark.createDataFrame([("1", ts("2019-01-01 00:00:00"))], "v string, p timestamp")
    got = df.select(surrogate_key(("v", False), ("p", True)).alias("k")).first().k
    assert got == "3ab8fd1eb555f175255bda3bbaa60d98"
    assert got == hashlib.md5(b"1-2019-01-01 00:00:00+00").hexdigest()


def test_surrogate_key_of_null_pickup_is_stable(spark):
    df = spark.createDataFrame([("1", None), ("1", None)], "v string, p timestamp")
    keys = {r.k for r in df.select(surrogate_key(("v", False), ("p", True)).alias("k")).collect()}
    assert len(keys) == 1 and None not in keys


def test_payment_codes_and_descriptions(spark):
    df = spark.createDataFrame([(1,), (7,), (None,)], "c int")
    got = df.select(payment_code("c").alias("code"), payment_description(payment_code("c")).alias("d")).collect()
    assert [(r.code, r.d) for r in got] == [(1, "Credit card"), (7, "EMPTY"), (0, "EMPTY")]
    bad = checks.check_accepted_values(df.select(payment_code("c").alias("c")), "c", range(1, 7))
    assert sorted((r.c, r.n) for r in bad.collect()) == [(0, 1), (7, 1)]


def test_quarter_and_year_labels(spark):
    df = spark.createDataFrame([(ts("2020-04-01 00:00:00"),), (ts("2008-12-31 00:00:00"),), (None,)], "t timestamp")
    got = df.select(quarter_label("t").alias("q"), year_bucket("t").alias("y")).collect()
    assert [(r.q, r.y) for r in got] == [("Q2", "2020"), ("Q4", "UNKNOWN"), ("UNKNOWN", "UNKNOWN")]


@pytest.mark.parametrize("value,text", [
    (13.0, "13"), (0.5, "0.5"), (12.25, "12.25"), (-2.5, "-2.5"), (1e7, "10000000"),
    (1.5e-5, "0.000015"), (123456789.123, "123456789.123"), (1.0e-3, "0.001"), (2.5e10, "25000000000"),
    (-0.0, "-0"), (None, None)])
def test_number_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(number_text("x").alias("s")).first().s == text


def _trips(spark, rows):
    schema = "v string, p timestamp, d timestamp, pu string, do string, fare double, dist double"
    return spark.createDataFrame(rows, schema)


def test_fingerprint_laws(spark):
    p, d = ts("2019-01-01 10:00:00"), ts("2019-01-01 10:10:00")
    df = _trips(spark, [("1", p, d, "1", "23", 10.0, 2.0), ("1", p, d, "12", "3", 10.0, 2.0),
                        ("1", p, d, "1", "23", 11.0, 2.0), ("1", p, d, "1", "23", 10.0, 2.0)])
    cols = ("v", "p", "d", "pu", "do")
    got = df.select(fingerprint_hex(*cols, "fare", "dist").alias("h"),
                    fingerprint_hex(*cols, "fare", "dist", separator="|").alias("hs"),
                    fingerprint_binary(*cols).alias("b")).collect()
    assert got[0].h == got[1].h, "unseparated zones (1, 23) and (12, 3) collide"
    assert got[0].hs != got[1].hs, "a separator tells them apart"
    assert got[0].h != got[2].h, "a different fare changes the hex fingerprint"
    assert got[0].b == got[2].b, "the binary fingerprint ignores the fare"
    assert got[0].h == got[3].h and got[0].b == got[3].b, "repeats share fingerprints"
    expected = hashlib.md5(b"12019-01-01 10:00:002019-01-01 10:10:00123102").hexdigest()
    assert got[0].h == expected
    assert bytes(got[0].b) == hashlib.md5(b"12019-01-01 10:00:00+002019-01-01 10:10:00+00123").digest()


def test_fingerprint_null_adds_nothing(spark):
    df = _trips(spark, [(None, None, None, "5", None, 1.0, None)])
    h = df.select(fingerprint_hex("v", "p", "d", "pu", "do", "fare", "dist").alias("h")).first().h
    assert h == hashlib.md5(b"51").hexdigest()


@pytest.mark.parametrize("order", [[9.0, 5.0], [5.0, 9.0]])
def test_dedup_keeps_the_same_row_whatever_the_order(spark, order):
    rows = [("1", ts("2019-01-01 00:00:00"), f) for f in order] + [("2", None, 1.0), ("2", None, 3.0)]
    df = spark.createDataFrame(rows, "v string, p timestamp, fare double").repartition(3)
    got = sorted((r.v, r.fare) for r in dedup_by_key(df, ["v", "p"]).collect())
    assert got == [("1", 5.0), ("2", 1.0)]


def _zones(spark):
    return spark.createDataFrame(
        [(1, "Manhattan", "A"), (2, "Queens", "B"), (264, "Unknown", "NA")], "locationid long, borough string, zone string")


def test_zone_joins_inner_left_and_relationship(spark):
    trips = spark.createDataFrame([(1, 1), (1, 264), (1, 999), (1, None)],
                                  "pickup_locationid long, dropoff_locationid long")
    known = _zones(spark).where(F.col("borough") != "Unknown")
    assert with_zones(trips, known, "inner").count() == 1
    left = with_zones(trips, known, "left").collect()
    assert len(left) == 4
    assert {r.dropoff_locationid: r.dropoff_zone for r in left} == {1: "A", 264: None, 999: None, None: None}
    text = spark.createDataFrame([("1",), ("264",), ("999",), (None,), ("x",)], "DOLocationID string")
    flagged = checks.check_relationship(text, "DOLocationID", _zones(spark), "locationid").collect()
    assert [r.DOLocationID for r in flagged] == ["999"]


def test_inclusive_range_with_date_bound(spark):
    df = spark.createDataFrame([(ts("2024-03-15 00:00:00"),), (ts("2024-03-15 00:00:01"),), (ts("2024-02-29 23:59:59"),)],
                               "t timestamp")
    got = profiling.between(df, "t", "2024-03-01", "2024-03-15").collect()
    assert [r.t for r in got] == [dt.datetime(2024, 3, 15, 0, 0, 0)]


FACT = T.StructType([
    T.StructField("pickup_zone", T.StringType()), T.StructField("pickup_datetime", T.TimestampType()),
    T.StructField("service_type", T.StringType()), T.StructField("tripid", T.StringType()),
    T.StructField("passenger_count", T.LongType()), T.StructField("trip_distance", T.DecimalType(38, 9)),
    *[T.StructField(c, T.DecimalType(38, 9)) for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                                                       "ehail_fee", "improvement_surcharge", "total_amount")],
    T.StructField("payment_type_description", T.StringType()),
])


def _fact_row(service, fare, ehail, passengers=1, when="2020-04-10 10:00:00", dist=1, pay="Cash"):
    from decimal import Decimal as D

    money = [D(fare), D(0), D(0), D(0), D(0), None if ehail is None else D(ehail), D(0), D(fare)]
    return ("Zone", ts(when), service, f"{service}{fare}{when}", passengers, D(dist), *money, pay)


def test_revenue_sums_null_and_zero_fees(spark):
    fact = spark.createDataFrame([_fact_row("Green", 10, None), _fact_row("Green", 20, None, None),
                                  _fact_row("Yellow", 5, 0)], FACT)
    got = {r.service_type: r for r in marts.monthly_zone_revenue(fact).collect()}
    assert got["Green"].revenue_monthly_ehail_fee is None
    assert got["Yellow"].revenue_monthly_ehail_fee == 0
    assert got["Green"].total_monthly_trips == 2 and got["Green"].avg_monthly_passenger_count == 1.0
    assert float(got["Green"].revenue_monthly_fare) == 30.0


def test_fare_percentiles_interpolate(spark):
    fact = spark.createDataFrame([_fact_row("Green", f, None) for f in (10, 20, 30, 40, 50)]
                                 + [_fact_row("Green", 99, None, pay="Dispute"), _fact_row("Green", 0, None)], FACT)
    r = marts.monthly_fare_percentiles(fact, 2020, 4).first()
    assert (r.p97_fare, r.p95_fare, r.p90_fare) == pytest.approx((48.8, 48.0, 46.0))


def test_travel_time_percentile_ignores_nulls(spark):
    base = ts("2019-03-01 10:00:00")
    rows = [(2019, 3, 1, 2, base, base + dt.timedelta(seconds=s)) for s in (60, 120, 600)]
    rows.append((2019, 3, 1, 2, base, None))
    df = spark.createDataFrame(rows, "pickup_year long, pickup_month long, pickup_locationid long, "
                                     "dropoff_locationid long, pickup_datetime timestamp, dropoff_datetime timestamp")
    assert marts.route_travel_time_p90(df).first().p90_trip_duration == pytest.approx(504.0)


def test_year_over_year_growth(spark):
    from decimal import Decimal as D

    q = spark.createDataFrame([("2019", "Q1", "Green", D(100)), ("2020", "Q1", "Green", D(80)),
                               ("2020", "Q2", "Green", D(50)), ("UNKNOWN", "Q1", "Green", D(7))],
                              "pickup_year string, pickup_quarter string, service_type string, "
                              "quarterly_total_amount decimal(38,9)")
    got = {(r.year, r.quarter): r for r in marts.quarterly_yoy_growth(q).collect()}
    assert set(got) == {(2019, 1), (2020, 1), (2020, 2)}
    assert got[(2020, 1)].yoy_growth == pytest.approx(-20.0)
    assert got[(2020, 1)].year_quarter == "2020/Q1"
    assert got[(2020, 2)].yoy_growth is None and got[(2019, 1)].prev_year_revenue is None


def test_quality_report_statuses(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "x long")
    report = checks.quality_report(spark, [checks.Check("m", "x", "unique", "warn"),
                                           checks.Check("m", "x", "not_null", "error"),
                                           checks.Check("m", "x", "accepted_values", "warn", (1,))], {"m": df})
    got = {r.check_name: (r.failures, r.status) for r in report.collect()}
    assert got == {"unique": (1, "warn"), "not_null": (1, "error"), "accepted_values": (0, "pass")}
    with pytest.raises(checks.QualityError):
        checks.enforce(report)
