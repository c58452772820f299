"""Scalar column functions: keys, fingerprints, safe casts and labels.

All of them build Catalyst expressions, so they run inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written in place of a null part of a surrogate key, so a null pickup still hashes.
NULL_KEY_MARKER = "_surrogate_key_null_"

# Payment codes and their descriptions; any other code, null included, is 'EMPTY'.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(c: Column | str, zone_suffix: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp, optionally with ``+00`` appended."""
    text = F.date_format(_col(c), TIME_PATTERN)
    return F.concat(text, F.lit("+00")) if zone_suffix else text


def digits_to_long(c: Column | str) -> Column:
    """64-bit integer from text that is an optional minus and digits only, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("long"))


def to_decimal(c: Column | str) -> Column:
    """Exact decimal(38,9) of a number; NaN, infinities and overflow give null."""
    return _col(c).try_cast("decimal(38,9)")


def payment_code(c: Column | str) -> Column:
    """Payment code as bigint, 0 when missing."""
    return F.coalesce(_col(c).cast("long"), F.lit(0).cast("long"))


def payment_description(c: Column | str) -> Column:
    c = _col(c)
    expr = None
    for code, text in PAYMENT_DESCRIPTIONS.items():
        expr = (F.when(c == code, text) if expr is None else expr.when(c == code, text))
    return expr.otherwise("EMPTY")


def quarter_label(ts: Column | str) -> Column:
    """'Q1'..'Q4' from the month of a timestamp; 'UNKNOWN' for null."""
    return F.coalesce(F.concat(F.lit("Q"), F.quarter(_col(ts)).cast("string")), F.lit("UNKNOWN"))


def year_bucket(ts: Column | str, years: tuple[int, ...] = (2019, 2020)) -> Column:
    """The pickup year as text when it is one of ``years``, else 'UNKNOWN' (null too)."""
    y = F.year(_col(ts))
    return F.when(y.isin(*years), y.cast("string")).otherwise("UNKNOWN")


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(60_000_000.0)


def relabel_service_zone(c: Column | str) -> Column:
    """Service zone label with every 'Boro' replaced by 'Green' (case-sensitive)."""
    return F.replace(_col(c), F.lit("Boro"), F.lit("Green"))


def number_text(c: Column | str) -> Column:
    """Shortest decimal text of a double, in plain notation, without a trailing '.0'.

    Spark prints doubles the Java way (``13.0``, ``1.0E7``, ``1.5E-5``); this
    rewrites the scientific form positionally, so ``1.0E7`` gives ``10000000``
    and ``1.5E-5`` gives ``0.000015``. Null stays null.
    """
    s = _col(c).cast("string")
    sign = F.regexp_extract(s, r"^(-?)", 1)
    lead = F.regexp_extract(s, r"^-?([0-9])\.", 1)
    frac = F.regexp_extract(s, r"\.([0-9]+)E", 1)
    exp = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.concat(lead, frac)
    nfrac = F.length(frac)
    big_whole = F.concat(sign, digits, F.repeat(F.lit("0"), exp - nfrac))
    big_split = F.concat(sign, F.substring(digits, F.lit(1), exp + 1), F.lit("."),
                         F.substring(digits, exp + 2, F.lit(400)))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    sci = (F.when(exp >= nfrac, big_whole)
           .when(exp >= 0, big_split)
           .otherwise(small))
    sci = F.regexp_replace(F.regexp_replace(sci, r"(\.[0-9]*[1-9])0+$", "$1"), r"\.0*$", "")
    plain = F.regexp_replace(s, r"\.0$", "")
    return F.when(s.contains("E"), sci).otherwise(plain)


def _key_text(c: Column, is_time: bool, zone_suffix: bool) -> Column:
    return timestamp_text(c, zone_suffix) if is_time else c.cast("string")


def surrogate_key(*parts: tuple[Column | str, bool]) -> Column:
    """Hex MD5 of the parts' texts joined by '-', a null part written as a marker.

    Each part is ``(column, is_timestamp)``; timestamps are written as
    ``yyyy-MM-dd HH:mm:ss+00``.
    """
    texts = [F.coalesce(_key_text(_col(c), t, True), F.lit(NULL_KEY_MARKER)) for c, t in parts]
    return F.md5(F.concat_ws("-", *texts))


def fingerprint_hex(vendor, pickup, dropoff, pu, do, fare, distance,
                    separator: str = "") -> Column:
    """Lower-case hex MD5 of seven trip fields joined by ``separator`` (none by default).

    Times are written as ``yyyy-MM-dd HH:mm:ss``, doubles by :func:`number_text`;
    a null field adds nothing. With no separator zone pairs ('1','23') and
    ('12','3') collide, as the landed master tables expect.
    """
    parts = [
        _col(vendor).cast("string"), timestamp_text(pickup), timestamp_text(dropoff),
        _col(pu).cast("string"), _col(do).cast("string"), number_text(fare),
        number_text(distance),
    ]
    return F.md5(F.concat_ws(separator, *parts))


def fingerprint_binary(vendor, pickup, dropoff, pu, do, separator: str = "") -> Column:
    """16-byte MD5 of five trip fields; times carry ``+00``; a null field adds nothing.

    Fare, total and distance are left out, so a trip resent with a corrected
    fare keeps its fingerprint.
    """
    parts = [
        _col(vendor).cast("string"), timestamp_text(pickup, True), timestamp_text(dropoff, True),
        _col(pu).cast("string"), _col(do).cast("string"),
    ]
    return F.unhex(F.md5(F.concat_ws(separator, *parts)))
