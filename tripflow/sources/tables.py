"""Reading the landed Parquet tables, and table-level writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.session import configure


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under the folder ``root``."""
    configure(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_parquet_glob(spark: SparkSession, *globs: str) -> DataFrame:
    """Every row of every Parquet file matched by the wildcards, as one table."""
    configure(spark)
    return spark.read.parquet(*globs)


def with_date(df: DataFrame, ts: str, name: str) -> DataFrame:
    """Adds ``name``, the UTC calendar date of ``ts``."""
    return df.withColumn(name, F.to_date(F.col(ts)))


def _laid_out(df: DataFrame, ts: str, date_col: str, cluster_by: Sequence[str]) -> DataFrame:
    """Range-partitioned on (date, cluster columns, timestamp), then sorted.

    Range partitioning samples the keys, so a date holding a large share of
    the rows is split over several tasks (several files of that one date)
    instead of landing in one task, and each file covers a narrow range of
    the cluster columns.
    """
    dated = with_date(df, ts, date_col)
    within = [*cluster_by, *([] if ts in cluster_by else [ts])]
    return dated.repartitionByRange(date_col, *within).sortWithinPartitions(date_col, *within)


def save_partitioned_table(df: DataFrame, name: str, ts: str, date_col: str,
                           cluster_by: Sequence[str] = ()) -> DataFrame:
    """Creates or replaces the managed table ``name`` partitioned by the date of
    ``ts`` and sorted by ``cluster_by`` inside each date; see :func:`write_partitioned`."""
    (_laid_out(df, ts, date_col, cluster_by).write.mode("overwrite")
     .option("overwriteSchema", "true").partitionBy(date_col).saveAsTable(name))
    return df.sparkSession.table(name)


def write_partitioned(df: DataFrame, path: str, ts: str, date_col: str,
                      cluster_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Stores ``df`` partitioned by the calendar date of ``ts`` (null dates in the
    null partition); every stored file holds one date only. With ``cluster_by``
    the rows of each file are sorted by those columns, which keeps Parquet
    min/max statistics narrow for filters on them.
    """
    _laid_out(df, ts, date_col, cluster_by).write.mode(mode).partitionBy(date_col).parquet(path)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Creates or replaces the managed table ``name`` from ``df``, schema included."""
    spark = df.sparkSession
    df.write.mode("overwrite").option("overwriteSchema", "true").saveAsTable(name)
    return spark.table(name)


def reload_table(df: DataFrame, name: str) -> DataFrame:
    """Empties the existing table ``name`` and refills it with ``df`` (same columns).

    ``INSERT OVERWRITE`` replaces the table's whole content in one write, so
    it holds exactly this load afterwards; the table is created when absent.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.limit(0).write.saveAsTable(name)
    df.write.insertInto(name, overwrite=True)
    return spark.table(name)


def table_from_query(spark: SparkSession, query: str, name: str) -> DataFrame:
    """Creates or replaces the managed table ``name`` from the result of SQL ``query``."""
    configure(spark)
    return save_table(spark.sql(query), name)


def with_comments(schema: T.StructType, comments: dict[str, str]) -> T.StructType:
    """``schema`` with a description attached to the named columns."""
    return T.StructType([
        T.StructField(f.name, f.dataType, f.nullable,
                      {**(f.metadata or {}), "comment": comments[f.name]} if f.name in comments else f.metadata)
        for f in schema.fields])


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                 partition_by: Sequence[str] = (), description: str | None = None) -> DataFrame:
    """Registers the Parquet table ``name`` at ``path`` with its typed, described columns
    if the catalog does not have it; an existing table is left alone.

    Column descriptions travel as field comments (``DESCRIBE TABLE`` shows them).
    """
    configure(spark)
    if not spark.catalog.tableExists(name):
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}"
            + (f" COMMENT '{f.metadata['comment']}'" if f.metadata and "comment" in f.metadata else "")
            for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        comment = f" COMMENT '{description}'" if description else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} LOCATION '{path}'{comment}")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)
