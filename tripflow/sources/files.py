"""File-level sources: lineage, sizes, inferred CSV globs and the zone seed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import ZONE_SCHEMA
from tripflow.session import configure
from tripflow.sources.landed import base_name


def with_filename(df: DataFrame, name: str = "filename") -> DataFrame:
    """Stamps each row with the base name of its source file, without '.gz'."""
    return df.withColumn(name, base_name(F.col("_metadata.file_path")))


def landed_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``filename`` and ``line`` for every data line of the landed text files.

    The header line of each file is left out; gzip files are decompressed on
    read (one task per gzip file, as gzip cannot be split).
    """
    from tripflow.plans.ingest import read_landed

    return read_landed(spark, paths).select(F.col("file_name").alias("filename"), "line")


def file_sizes(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per matched file: ``file_name`` (base name) and ``size_bytes``.

    Reads file listings only: the binary-file source skips file contents when
    the content column is not selected.
    """
    configure(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.format("binaryFile").load(paths)
            .select(F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
                    F.col("length").cast("long").alias("size_bytes")))


def read_csv_inferred(spark: SparkSession, globs: Mapping[str, str | Sequence[str]]) -> dict[str, DataFrame]:
    """One table per named glob of headed (optionally gzip) CSV files, with column
    types inferred from the data. Inference reads the files once more."""
    configure(spark)
    return {name: spark.read.csv(g if isinstance(g, str) else list(g), header=True, inferSchema=True)
            for name, g in globs.items()}


def inferred_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: its name, inferred column types and row count (a distributed count)."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields))
            .alias("inferred_columns"),
            "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The quoted, headed zone lookup CSV with a declared schema.

    Only an empty field is null, so the literal texts 'NA' and 'N/A' stay
    values; names keep their exact case and spacing.
    """
    configure(spark)
    return (spark.read.schema(ZONE_SCHEMA).option("header", True).option("quote", '"')
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("mode", "FAILFAST").csv(path))
