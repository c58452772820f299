"""Insert-only merge into an append-only Parquet table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import checkpointed


def new_rows(source: DataFrame, target: DataFrame, key: str | Sequence[str],
             partition_by: Sequence[str] = ()) -> DataFrame:
    """Source rows whose key is absent from the target; rows sharing a new key all stay.

    A left anti join: the target contributes only its key columns, so at scale
    only keys are shuffled. When the target is partitioned by a column derived
    from the key (the pickup date of a fingerprinted trip), that column joins
    too, null-safely, which lets dynamic partition pruning skip target
    partitions the source does not touch. A null key never matches.
    """
    keys = [key] if isinstance(key, str) else list(key)
    t = target.select(*[F.col(c).alias(f"__t_{c}") for c in [*partition_by, *keys]])
    cond = [source[c] == t[f"__t_{c}"] for c in keys]
    cond += [source[c].eqNullSafe(t[f"__t_{c}"]) for c in partition_by]
    return source.join(t, cond, "left_anti")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# At most this many distinct partition values are listed to prune the target.
PRUNE_VALUE_LIMIT = 10_000


def source_partitions(source: DataFrame, partition_by: Sequence[str], limit: int = PRUNE_VALUE_LIMIT) -> Column:
    """A filter for the partition values present in the source.

    The distinct values (pickup dates of one load: a few dozen) are listed on
    the Spark driver only when there are at most ``limit`` of them; the filter then
    prunes target partitions at planning time, so a monthly load reads the
    master's matching dates instead of its whole history. Beyond the limit
    it lets everything through.
    """
    values = source.select(*partition_by).distinct().limit(limit + 1).collect()
    if len(values) > limit:
        return F.lit(True)
    if len(partition_by) == 1:
        c = partition_by[0]
        present = [row[c] for row in values if row[c] is not None]
        cond = F.col(c).isin(present)
        return cond | F.col(c).isNull() if len(present) < len(values) else cond
    cond = F.lit(False)
    for row in values:
        match = F.lit(True)
        for c in partition_by:
            match = match & (F.col(c).isNull() if row[c] is None else F.col(c) == F.lit(row[c]))
        cond = cond | match
    return cond


def ensure_path_table(source: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Creates an empty Parquet table with ``source``'s columns at ``path`` if absent.

    Whatever stands at ``path`` counts as the table, and nothing there is ever removed.
    """
    if table_exists(source.sparkSession, path):
        return
    writer = source.limit(0).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def merge_insert_only(spark: SparkSession, source: DataFrame, target_path: str, key: str | Sequence[str],
                      partition_by: Sequence[str] = (), stored: bool = False) -> int:
    """Appends to the Parquet table at ``target_path`` every source row whose key is
    absent there; never updates. Creates the (empty) table when absent.
    Returns the number of rows appended, so a rerun of the same source
    appends 0.

    The source is stored once, unless ``stored`` says that it comes from stored rows; the
    new rows go straight from it into the target, whose files are listed before the write. A source
    that fails while being evaluated appends nothing. Rows with one key share a file, so
    an interrupted write leaves no key half loaded.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ensure_path_table(source, target_path, partition_by)
    if not stored:
        source = checkpointed(source)
    touched = source_partitions(source, partition_by) if partition_by else F.lit(True)

    def target() -> DataFrame:
        return spark.read.schema(source.schema).parquet(target_path).where(touched)

    before = target()
    size = before.count()
    fresh = new_rows(source, before, keys, partition_by)
    if partition_by:
        # Range-partitioned on (partition columns, key): each partition value lands
        # in few tasks (few files), while a hot value is still split by key ranges.
        fresh.repartitionByRange(*partition_by, *keys).write.mode("append").partitionBy(*partition_by).parquet(target_path)
    else:
        fresh.repartition(*keys).write.mode("append").parquet(target_path)
    return target().count() - size
