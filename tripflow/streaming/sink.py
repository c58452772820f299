"""A keyed table that micro-batches upsert into, safely across restarts.

Each micro-batch writes its rows into its own ``batch_id`` partition with
dynamic partition overwrite, so a batch replayed after a failure replaces
its earlier attempt instead of adding to it. Reading resolves every key to
the row of the latest batch that delivered it (merge on read). Compacting folds the
batches so far into a base beside the table; readers then take the base and later batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.merge import table_exists
from tripflow.sources.runs import RunLog

BATCH_COLUMN = "batch_id"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Stores one micro-batch's rows as partition ``batch_id`` (replacing an earlier attempt)."""
    (rows.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def upsert_writer(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function upserting into the keyed table at ``path``.

    Inside one batch a key keeps the row delivered last, so the stored batch
    holds each key once.
    """
    keys = list(keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        values = [c for c in batch.columns if c not in keys]
        one = (batch.withColumn("__order", F.monotonically_increasing_id())
               .groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("__order")).alias("__v"))
               .select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values]))
        write_batch(one, path, batch_id)

    return write


def bases(spark: SparkSession, path: str) -> RunLog:
    """The compacted forms of the keyed table at ``path``, each marked with its last batch."""
    return RunLog(spark, f"{path.rstrip('/')}-bases")


def _stored(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    """Rows of the latest base and of the batches after it, with their batch."""
    if schema is not None and BATCH_COLUMN not in schema.fieldNames():
        schema = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    if schema is not None and not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    batches = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    latest = bases(spark, path).entries()[-1:]
    if not latest:
        return batches
    base = bases(spark, path).read("rows", batches.schema, latest)
    return base.unionByName(batches.where(F.col(BATCH_COLUMN) > latest[0].mark))


def _latest(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    values = [c for c in stored.columns if c not in keys]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The keyed table: for each key, the row delivered by the latest batch.

    One aggregation keyed like the table, with partial aggregation, so a key
    delivered many times costs one partial row per task. With ``schema``, a table that
    has no batch yet is an empty one.
    """
    return _latest(_stored(spark, path, schema), keys).drop(BATCH_COLUMN)


def last_batch(spark: SparkSession, path: str, schema=None) -> int | None:
    """The latest batch that delivered a row."""
    return _stored(spark, path, schema).agg(F.max(BATCH_COLUMN)).first()[0]


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema=None) -> None:
    """Folds all batches so far into a new base, so that reading costs as much as there are keys.

    The stream may go on meanwhile: batches after the folded ones stay on top of the base,
    and one that is replayed after a failure, being in the base, changes nothing.
    """
    last = last_batch(spark, path, schema)
    if last is None or [e.mark for e in bases(spark, path).entries()[-1:]] == [last]:
        return
    bases(spark, path).add(last, rows=_latest(_stored(spark, path, schema).where(F.col(BATCH_COLUMN) <= last), keys))
