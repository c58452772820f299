"""Incremental line deduplication that can take documents back.

An index holds, for every line, which documents have it. It consists of exact reference
tables, to which each run appends, and of cuckoo filters, one for each shard of the lines.
A line that its filter lacks is new, which needs no look at the tables; since most lines of
a corpus are unique, only the few others are counted exactly. A removed document
lowers the counts, and a line that nobody has any more leaves its filter.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.cuckoo import Cuckoo
from tripflow.llm.text import chunks, documents_of, own_id, public_id
from tripflow.operators.merge import table_exists
from tripflow.session import configure, fresh_path

LEAST_CHARS = 10
SHARD_LINES = 150_000
# What the rows of a shard do to its filter, in this order.
STORED, MISSED, REMOVED, NEW = range(4)


def line_key(line: bytes) -> bytes | None:
    """What lines are compared by: 16 bytes of a hash of the line without outer white space
    and with A-Z lower-cased; None for lines that are too short to be dropped."""
    line = line.strip().lower()
    if len(line) < LEAST_CHARS or len(line) < 4 * LEAST_CHARS and len(line.decode(errors="replace")) < LEAST_CHARS:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def _references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different line of a chunk, with the sorted ids of the documents that have it."""
    for batch in chunks(batches):
        held: dict[bytes, set[int]] = {}
        for i, text in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
            for line in text.split(b"\n"):
                if key := line_key(line):
                    held.setdefault(key, set()).add(i)
        yield pa.record_batch([pa.array(held, pa.binary()), pa.array([sorted(x) for x in held.values()], pa.list_(pa.int64()))], ["key", "ids"])


def _hashes(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines that their shard's filter may have had already, and each shard's new filter."""
    def out(shard: int, keys: pa.Array, state: bytes | None = None) -> pa.RecordBatch:
        n = len(keys) if state is None else 1
        return pa.record_batch([pa.array([shard] * n, pa.int32()), keys if state is None else pa.nulls(1, pa.binary()), pa.array([state] * n, pa.binary())], ["shard", "key", "filter"])

    current, known = -1, Cuckoo()
    for batch in batches:
        place = np.asarray(batch.column("shard")).astype(np.int64) * 4 + np.asarray(batch.column("action"))
        edges = [0, *(np.flatnonzero(np.diff(place)) + 1), batch.num_rows]
        for a, b in zip(edges, edges[1:], strict=False):
            if a == b:
                continue
            shard, action = divmod(int(place[a]), 4)
            keys = batch.column("key").slice(a, b - a)
            if shard != current:
                if current >= 0:
                    yield out(current, keys, bytes(known))
                current, known = shard, Cuckoo()
            if action == STORED:
                known = Cuckoo(keys[0].as_py())
            elif action == MISSED:
                known.add(_hashes(keys))
            elif action == REMOVED:
                known.remove(_hashes(keys))
            else:
                hashes = _hashes(keys)
                seen = known.has(hashes)
                # Of equal lines in this batch, the first is the new one.
                _, first = np.unique(hashes, return_index=True)
                again = np.ones(len(hashes), bool)
                again[first] = False
                known.add(hashes[~seen & ~again])
                yield out(shard, keys.filter(pa.array(seen | again)))
    if current >= 0:
        yield out(current, pa.nulls(0, pa.binary()), bytes(known))


class LineIndex:
    """The lines of a growing and shrinking set of documents, stored in the folder ``path``.

    Each run writes a folder of its own and counts once the log lists it, so a run that
    fails changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = configure(spark), path.rstrip("/")

    def _runs(self) -> list:
        if not table_exists(self.spark, f"{self.path}/log"):
            return []
        return self.spark.read.parquet(f"{self.path}/log").orderBy("run").collect()

    def _read(self, runs: list, part: str, schema: str) -> DataFrame:
        folders = [f"{self.path}/{r.folder}/{part}" for r in runs]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _live(self, runs: list) -> DataFrame:
        """``key`` and ``ids`` of all references that stand; a key may have several rows."""
        rows = self._read(runs, "references", "key binary, ids array<long>, n long")
        if not any(r.removes for r in runs):
            return rows.select("key", "ids")
        counts = rows.select("key", F.explode("ids").alias("id"), "n").groupBy("key", "id").agg(F.sum("n").alias("n"))
        return counts.where("n > 0").select("key", F.array("id").alias("ids"))

    def _commit(self, runs: list, folder: str, references: DataFrame, removed: DataFrame | None = None) -> None:
        """Stores the references of a run, passes them by the filters and lists the run in the log."""
        at = f"{self.path}/{folder}"
        references.write.parquet(f"{at}/references")
        mine = self.spark.read.parquet(f"{at}/references")
        shards = runs[0].shards if runs else mine.count() // SHARD_LINES + 1
        shard = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")
        rows = self._read(runs[-1:], "probed", "shard int, key binary, filter binary").where("filter IS NOT NULL").select("shard", F.lit(STORED).alias("action"), F.col("filter").alias("key"))
        rows = rows.union(self._read(runs[-1:], "missed", "key binary").select(shard, F.lit(MISSED), "key"))
        changes = mine.select(shard, F.lit(NEW), "key") if removed is None else removed.select(shard, F.lit(REMOVED), "key")
        rows = rows.union(changes).repartition(shards, "shard").sortWithinPartitions("shard", "action")
        rows.mapInArrow(_probe, "shard int, key binary, filter binary").write.parquet(f"{at}/probed")
        # A new line that a filter took for another one is not in it yet: the next run adds it.
        seen = self.spark.read.parquet(f"{at}/probed").where("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("seen"))
        known = self._live(runs).join(seen, "key", "left_semi").select("key").distinct()
        total = mine.join(seen, "key", "left_semi").groupBy("key").agg(F.count("*").alias("total"))
        missed = seen.join(total, "key").where("seen = total").join(known, "key", "left_anti").select("key")
        missed.write.parquet(f"{at}/missed")
        entry = [(len(runs), folder, shards, removed is not None)]
        self.spark.createDataFrame(entry, "run int, folder string, shards int, removes boolean").coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def add(self, docs: DataFrame) -> LineIndex:
        """Adds the lines of ``docs``."""
        rows = documents_of(docs).select("id", "text").mapInArrow(_references, "key binary, ids array<long>")
        self._commit(self._runs(), f"run-{uuid.uuid4().hex}", rows.withColumn("n", F.lit(1).cast("long")))
        return self

    def remove(self, docs: DataFrame) -> LineIndex:
        """Takes back the lines of the documents whose doc_id (for a null one, text) ``docs`` has."""
        runs, folder = self._runs(), f"run-{uuid.uuid4().hex}"
        gone = docs.select(own_id().alias("id")).distinct()
        all_rows = self._read(runs, "references", "key binary, ids array<long>, n long").select("key", F.explode("ids").alias("id"), "n")
        counts = all_rows.join(gone, "id", "left_semi").groupBy("key", "id").agg(F.sum("n").alias("n")).where("n > 0")
        left = self._live(runs).select("key", F.explode("ids").alias("id")).join(gone, "id", "left_anti")
        removed = counts.select("key").distinct().join(left, "key", "left_anti")
        self._commit(runs, folder, counts.select("key", F.array("id").alias("ids"), (-F.col("n")).alias("n")), removed)
        return self

    def repeated(self) -> DataFrame:
        """``key`` and ``id`` of every line that a document has after another one with a smaller id.

        Only lines that a filter had already, or that several documents of one chunk
        share, are counted in the reference tables.
        """
        runs = self._runs()
        live = self._live(runs)
        seen = self._read(runs, "probed", "shard int, key binary, filter binary").where("key IS NOT NULL").select("key")
        shared = self._read(runs, "references", "key binary, ids array<long>, n long").where("size(ids) > 1").select("key")
        live.join(seen.union(shared).distinct(), "key", "left_semi").write.parquet(path := fresh_path(self.spark, "shared-lines"))
        rows = self.spark.read.parquet(path)
        owner = rows.groupBy("key").agg(F.min(F.array_min("ids")).alias("owner"))
        return rows.join(owner, "key").select("key", F.explode(F.filter("ids", lambda i: i > F.col("owner"))).alias("id"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Every document of the index without the lines that a document with a smaller doc_id has.

        Lines are what \\n splits; they are compared without white space at their ends
        and with A-Z lower-cased, and need ten characters. Returns doc_id, n_lines, n_dropped,
        kept_sha256 and ``kept``, the other lines joined by \\n. A null or empty text is one
        empty line; null doc_ids come last; rows that repeat a doc_id count as one document
        and are each returned.
        """
        gone = self.repeated().groupBy("id").agg(F.collect_set("key").alias("gone"))

        def run(batches):
            for batch in chunks(batches):
                rows = []
                for text, own in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("gone").to_pylist(), strict=True):
                    lines = text.split(b"\n")
                    if own:
                        own = set(own)
                        kept = [line for line in lines if line_key(line) not in own]
                        rows.append((len(lines), len(lines) - len(kept), text := b"\n".join(kept), hashlib.sha256(text).hexdigest()))
                    else:
                        rows.append((len(lines), 0, text, hashlib.sha256(text).hexdigest()))
                n, dropped, kept, sha = zip(*rows, strict=True)
                yield pa.record_batch([batch.column("id"), pa.array(n, pa.int64()), pa.array(dropped, pa.int64()), pa.array(sha, pa.string()), pa.array(kept, pa.binary()).cast(pa.string())],
                                      ["id", "n_lines", "n_dropped", "kept_sha256", "kept"])

        rows = documents_of(docs).select("id", "text").join(gone, "id", "left")
        return rows.mapInArrow(run, "id long, n_lines long, n_dropped long, kept_sha256 string, kept string").select(public_id(), "n_lines", "n_dropped", "kept_sha256", "kept")
