"""Loading landed monthly trip CSV files into append-only master tables.

Two profiles, as the two master layouts require:

* ``float``: integers as int, money as double, a seven-field hex MD5
  ``unique_row_id``; any malformed line fails the month.
* ``decimal``: integers as bigint, money as decimal(38,9), a five-field
  binary MD5 ``unique_row_id``, surplus trailing fields ignored.

The decimal master is partitioned by pickup date, the float master by pickup
month, so a load compares its rows only with the master partitions it touches.

A load is one plan: scan, bind, fingerprint, anti join against the master's
keys, append. Malformed lines fail inside that plan (``raise_error`` in a
filter, which column pruning cannot remove), so nothing is appended from a
failing month. Reruns add nothing because the fingerprint decides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import fingerprint_binary, fingerprint_hex
from tripflow.operators.lookup import maybe_broadcast
from tripflow.operators.merge import ensure_path_table, merge_insert_only
from tripflow.plans.loads import (QUARANTINE_SCHEMA, REJECTED, earliest_month_rows, file_month, judged_lines,
                                  month_files, months_between, rejected_lines)
from tripflow.schemas import COLUMNS, DROPOFF, PICKUP, trip_schema
from tripflow.session import checkpointed, configure
from tripflow.sources.landed import bind_fields, data_lines, has_files, read_numbered_lines
from tripflow.sources.tables import ensure_table, with_comments

# Masters are partitioned by pickup time: the decimal master by date, the float
# master by month (fewer, larger partitions; a monthly load still touches few).
PARTITIONING = {"decimal": ("pickup_date", "date"), "float": ("pickup_month", "month")}


def partition_column(profile: str) -> str:
    return PARTITIONING[profile][0]


def _partition_value(pickup: str, profile: str):
    if PARTITIONING[profile][1] == "date":
        return F.to_date(F.col(pickup))
    return F.date_format(F.col(pickup), "yyyy-MM")


class MalformedLine(RuntimeError):
    """A landed line does not fit its service's columns."""


def read_landed(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of landed files without their header: ``file_name`` and ``line``.

    Line 1 of each file is its header, whatever it says; every other line is data.
    """
    numbered = read_numbered_lines(spark, paths)
    # The text hangs on the line number, so no later check of it is moved before the numbering.
    text = F.when(F.col("line_no") > 1, F.col("line"))
    return data_lines(numbered.withColumn("line", text)).select("file_name", "line")


def _fail_on(bound: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Rows of ``bound``; evaluation fails on the first row whose reason is in ``reasons``."""
    msg = F.concat(F.lit("malformed landed line ("), F.col("reason"), F.lit(") in "),
                   F.col("file_name"), F.lit(": "), F.col("line"))
    guard = F.when(F.col("line").isNotNull() & F.col("reason").isin(*reasons), F.raise_error(msg)).otherwise(F.lit(True))
    return bound.where(guard.cast("boolean"))


def strict_rows(lines: DataFrame, service: str, profile: str = "float",
                allow_extra: bool = False) -> DataFrame:
    """Typed rows of data lines (with ``file_name``), failing on any malformed line.

    Every line is checked even if the caller reads few columns: the check is a
    filter over all fields. ``allow_extra`` forgives surplus trailing fields.
    """
    bound = bind_fields(lines, service, profile, keep=("file_name", "line"))
    reasons = ["missing_fields", "bad_value"] + ([] if allow_extra else ["extra_fields"])
    return _fail_on(bound, reasons).drop("__fields", "reason", "line")


def read_csv_strict(spark: SparkSession, paths, service: str) -> DataFrame:
    """Headed CSV files of one service bound by position to the float profile;
    any line with a wrong field count or an unparsable value fails the load."""
    return strict_rows(read_landed(spark, paths), service, "float").drop("file_name")


def read_csv_tolerant(spark: SparkSession, paths, service: str) -> DataFrame:
    """Headed CSV files bound to the decimal profile; surplus trailing fields are
    ignored, short lines and unparsable values fail the scan."""
    return strict_rows(read_landed(spark, paths), service, "decimal", allow_extra=True).drop("file_name")


def with_master_key(rows: DataFrame, service: str, profile: str) -> DataFrame:
    """``unique_row_id`` and ``filename`` first, then the service's columns, then the
    pickup date or month the master is partitioned by (equal fingerprints share it)."""
    p, d = PICKUP[service], DROPOFF[service]
    if profile == "float":
        key = fingerprint_hex("VendorID", p, d, "PULocationID", "DOLocationID", "fare_amount",
                              "trip_distance")
    else:
        key = fingerprint_binary("VendorID", p, d, "PULocationID", "DOLocationID")
    return rows.select(key.alias("unique_row_id"), F.col("file_name").alias("filename"),
                       *COLUMNS[service], _partition_value(p, profile).alias(partition_column(profile)))


def load_month(spark: SparkSession, root: str, service: str, month: str, master_path: str,
               profile: str = "float") -> int:
    """Loads one service-month of landed files under ``root`` into the master table.

    Creates the master when absent; appends only rows whose fingerprint the
    master lacks (repeats inside the month all go in); a malformed line fails
    the month and leaves the master unchanged. Returns the rows appended.
    """
    parts = [partition_column(profile)]
    paths = month_files(root, service, [month])
    if not has_files(spark, paths):
        ensure_path_table(_empty_master(spark, service, profile), master_path, parts)
        return 0
    lines = read_landed(spark, paths)
    rows = strict_rows(lines, service, profile, allow_extra=(profile == "decimal"))
    keyed = with_master_key(rows, service, profile)
    try:
        return merge_insert_only(spark, keyed, master_path, "unique_row_id", parts)
    except Exception as exc:
        if is_malformed(exc) and not isinstance(exc, MalformedLine):
            raise MalformedLine(f"{service} {month}: {_first_line(exc)}") from exc
        raise


def _first_line(exc: BaseException) -> str:
    text = str(exc)
    start = text.find("malformed landed line")
    return text[start:].splitlines()[0] if start >= 0 else text.splitlines()[0]


def _empty_master(spark: SparkSession, service: str, profile: str) -> DataFrame:
    empty = spark.createDataFrame([], trip_schema(service, profile)).withColumn("file_name", F.lit(""))
    return with_master_key(empty, service, profile)


def _append_months(spark: SparkSession, accepted: DataFrame, service: str, master_path: str, profile: str) -> int:
    """Adds judged lines to a master as if month by month in calendar order."""
    keyed = with_master_key(accepted, service, profile).withColumn("load_month", file_month(F.col("filename")))
    fresh = earliest_month_rows(keyed).drop("load_month")
    return merge_insert_only(spark, fresh, master_path, "unique_row_id", [partition_column(profile)], stored=True)


def backfill(spark: SparkSession, root: str, service: str, first: str, last: str,
             master_path: str, profile: str = "float") -> int:
    """Loads the months ``first``..``last`` (``yyyy-MM``) as if loaded one by one
    in calendar order, in a single plan.

    A month with a malformed line adds nothing and the others still load. For
    every fingerprint absent from the master at the start, all rows from the
    earliest month carrying it go in; later months add none. Returns the rows
    appended; a rerun appends 0.
    """
    fatal = [*REJECTED, *([] if profile == "decimal" else ["extra_fields"])]
    judged = judged_lines(spark, month_files(root, service, months_between(first, last)), service, profile, fatal)
    failed = judged.where("verdict = 'rejected'").select("load_month").distinct()
    good = judged.where("verdict = 'accepted'").join(maybe_broadcast(failed), "load_month", "left_anti")
    return _append_months(spark, good, service, master_path, profile)


def quarantine_load(spark: SparkSession, root: str, masters: Mapping[str, str],
                    quarantine_path: str) -> DataFrame:
    """Loads every landed line under ``root`` without failing on malformed ones.

    Each line other than a file's header is judged against its service's
    float-profile columns: 'missing_fields' if it has too few fields, else
    'bad_value' if a field within the schema's width does not parse; surplus
    trailing fields alone are accepted. Rejected lines are written to the
    quarantine table with file name, line number and reason; accepted lines
    are loaded as if month by month in calendar order into
    ``masters[service]`` with the float profile's fingerprint and
    insert-only rules. Returns the quarantine table read back.
    """
    rejected = spark.createDataFrame([], QUARANTINE_SCHEMA)
    for service, master_path in masters.items():
        judged = judged_lines(spark, month_files(root, service), service)
        _append_months(spark, judged.where("verdict = 'accepted'"), service, master_path, "float")
        rejected = rejected.unionByName(rejected_lines(judged))
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def is_malformed(exc: BaseException) -> bool:
    """True when ``exc`` is the failure of a load on a malformed landed line."""
    return isinstance(exc, MalformedLine) or "malformed landed line" in str(exc)


def load_or_nothing(rows: DataFrame, schema) -> DataFrame:
    """Evaluates a strict load once; its rows, or an empty table when any line is
    malformed (the load as a whole failed and returns nothing)."""
    spark = rows.sparkSession
    try:
        return checkpointed(rows)
    except Exception as exc:
        if not is_malformed(exc):
            raise
        return spark.createDataFrame([], schema)


def master_schema(service: str, profile: str = "float") -> T.StructType:
    """Columns of a master table: ``unique_row_id``, ``filename``, the service's columns
    and the partition column (``pickup_date`` or ``pickup_month``)."""
    key = T.StringType() if profile == "float" else T.BinaryType()
    return T.StructType([T.StructField("unique_row_id", key), T.StructField("filename", T.StringType()),
                         *trip_schema(service, profile).fields,
                         T.StructField(partition_column(profile),
                                       T.DateType() if profile == "decimal" else T.StringType())])


def read_master(spark: SparkSession, path: str, service: str, profile: str = "float") -> DataFrame:
    """The master table at ``path`` with its declared columns (also when it is still empty)."""
    cols = ["unique_row_id", "filename", *COLUMNS[service]]
    return spark.read.schema(master_schema(service, profile)).parquet(path).select(*cols)


# How the text of a landed field becomes a value of each type.
READ_AS = {"string": "text as landed", "int": "whole number", "bigint": "whole number", "double": "decimal number",
           "decimal(38,9)": "exact decimal number", "timestamp": "UTC time from yyyy-MM-dd HH:mm:ss"}


def master_comments(service: str, profile: str) -> dict[str, str]:
    """A description of every column of a master table."""
    fields = {f.name: f"{READ_AS[f.dataType.simpleString()]}; null if empty" for f in trip_schema(service, profile).fields}
    used = "vendor, times and zones" + (", fare and distance" if profile == "float" else "")
    return fields | {"unique_row_id": f"fingerprint of the trip: MD5 of its {used}", "filename": "landed file that the row comes from",
                     partition_column(profile): f"{PARTITIONING[profile][1]} of the pickup; the table is partitioned by it"}


def register_master(spark: SparkSession, name: str, path: str, service: str, profile: str = "float") -> DataFrame:
    """Registers a master table in the catalog (typed, described, partitioned) if absent;
    loads keep appending to ``path`` and the registration picks up new partitions."""
    schema = with_comments(master_schema(service, profile), master_comments(service, profile))
    return ensure_table(spark, name, schema, path, [partition_column(profile)],
                        f"{service} trips loaded from landed monthly files")
