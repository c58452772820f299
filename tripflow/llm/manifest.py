"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

The rows of a source are the leaves of a tree, in the order of their doc_id, and the roots
of all sources are the leaves of a last one. Sixteen consecutive nodes have one parent. On
each level, columns of fixed lag and lead hold a node's siblings; the first child of a run
sees the whole run and makes the parent. Positions come from range partitions and their
sizes, so a source of any size is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.components import stored
from tripflow.session import configure

FAN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf() -> Column:
    """The hash of a row: of each field its size in bytes, a colon and the value, or - for a null."""
    values = [F.col(c).cast("string") for c in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds each node's ``position`` in its ``tree`` and the tree's ``size``."""
    laid = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    laid = stored(laid.withColumn("mark", F.monotonically_increasing_id()), "leaves").withColumn("part", F.shiftright("mark", 33))
    parts = laid.groupBy("tree", "part").agg(F.min("mark").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return laid.join(parts, ["tree", "part"]).withColumn("position", F.col("mark") + F.col("shift")).drop("mark", "part", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds ``up``, the parent's position, and the hashes of the siblings ``before`` and ``after`` a node."""
    nodes = nodes.withColumn("up", F.expr(f"position div {FAN}")).withColumn("slot", F.col("position") % FAN)
    length = F.least(F.lit(FAN), F.col("size") - F.col("up") * FAN)
    run = Window.partitionBy("tree", "up").orderBy("position")
    before = [F.when(F.col("slot") >= k, F.lag("hash", k).over(run)) for k in range(FAN - 1, 0, -1)]
    after = [F.when(F.col("slot") + k < length, F.lead("hash", k).over(run)) for k in range(1, FAN)]
    return nodes.withColumns({name: F.concat(*(F.coalesce(c, F.lit("")) for c in hashes)) for name, hashes in (("before", before), ("after", after))})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, level by level; a tree ends on the level where it has one node."""
    levels = [leaves]
    while not (open_ := levels[-1].where("size > 1")).isEmpty():
        first = _with_siblings(open_.select("tree", "position", "size", "hash")).where("slot = 0")
        levels.append(stored(first.select("tree", F.col("up").alias("position"), F.ceil(F.col("size") / FAN).alias("size"), F.sha2(F.concat("hash", "after"), 256).alias("hash")), "level"))
    return levels


def _with_paths(level: DataFrame, above: DataFrame | None, roots: DataFrame) -> DataFrame:
    """Adds ``path``, the siblings from a node up to the last root, and the columns of ``roots``.

    ``roots`` has the path of each tree's root, ``above`` the next level with its paths.
    """
    done = level.where("size = 1").join(roots, "tree")
    if above is None:
        return done
    told = above.select("tree", F.col("position").alias("up"), *(c for c in roots.columns if c != "tree"))
    nodes = _with_siblings(level.where("size > 1")).join(told, ["tree", "up"])
    return done.unionByName(nodes.withColumn("path", F.concat(F.array(F.struct("before", "after")), "path")).select(done.columns))


def _upper(levels: list[DataFrame], roots: DataFrame) -> DataFrame | None:
    """The nodes above the leaves' parents down to these, with their paths; None if all leaves are roots."""
    above = None
    for level in reversed(levels[1:]):
        above = stored(_with_paths(level, above, roots), "paths")
    return above


def _keyed(docs: DataFrame, name: str) -> DataFrame:
    """Each row's hash as ``name``, under a key that tells rows apart: the doc_id (for a null
    one, the hash) and, where it repeats, a number in the order of the hashes."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), leaf().alias(name))
    rows = rows.withColumn("key", F.coalesce(F.col("doc_id").cast("string"), name))
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy(name)))


class Manifest:
    """The trees over the rows of ``docs``, stored in the session's shared work folder.

    A null in any field has a hash of its own; rows without a doc_id come first in their
    source, equal rows are leaves side by side. An empty table has no leaves and no root.
    """

    def __init__(self, docs: DataFrame):
        configure(docs.sparkSession)
        rows = stored(_keyed(docs, "hash"), "rows")
        # Trees are named so that a null source sorts first.
        rows = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
        self.leaves = _numbered(rows, "doc_id", "hash")
        levels = _levels(self.leaves)
        ends = [level.where("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash") for level in levels]
        subroots = ends[0]
        for more in ends[1:]:
            subroots = subroots.union(more)
        sources = _levels(_numbered(subroots, "name"))
        self.root = sources[-1].select("tree", F.array().cast("array<struct<before:string,after:string>>").alias("path"), F.col("hash").alias("root"))
        tops = _with_paths(sources[0], _upper(sources, self.root), self.root)
        self.subroots = stored(tops.select(F.col("name").alias("tree"), "path", F.col("hash").alias("subroot"), "root"), "subroots")
        self.upper = _upper(levels, self.subroots)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Whether each row of the manifest is unchanged in ``docs``.

        Returns doc_id, leaf, subroot, root, proof_sha256 (the hash of all siblings from the
        leaf to the root), folded_root, which the row as it is in ``docs`` gives with
        these siblings, and verified. A row that ``docs`` lacks has no folded_root.
        """
        given = _keyed(docs, "claimed").select("key", "copy", "claimed")
        rows = _with_paths(self.leaves.join(given, ["key", "copy"], "left"), self.upper, self.subroots)
        siblings = F.array_join(F.transform("path", lambda p: F.concat(p["before"], p["after"])), "")
        folded = F.aggregate("path", F.col("claimed"), lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]), 256))
        rows = rows.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
        return rows.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
