"""Finding every window of a text sequence that occurs elsewhere in a corpus.

A window's least n-gram hash names a group, so equal windows always meet in one group.
Consecutive windows of a text with the same group travel as one stretch, which is a
few hundredths of all windows. A group whose stretches are all equal is settled by their
order alone; only groups with different stretches need their content, one copy of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.text import PrefixHash, chunks, documents_of, mix, whole_windows
from tripflow.session import configure, fresh_path

# A place is a position and, in the low bits, part of the text's fingerprint, which tells
# rows apart that repeat a doc_id with another text.
VERSION_BITS = 22
WINDOWS_AT_ONCE = 200_000


@dataclass(frozen=True)
class Sequence:
    """What a text is a sequence of, and how long its windows are."""
    elements: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]  # all values in a row, and each text's first one
    width: int
    gram: int
    # For stretches of one group: which windows equal a preceding one. Takes all values,
    # each window's start in them and its rank (id, place), and returns each window's least equal rank.
    earliest: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    within_document: bool  # whether an earlier start in the same document counts


def stretches(values: np.ndarray, first: np.ndarray, width: int, gram: int):
    """start, number of windows, group and content hash of each stretch."""
    starts = whole_windows(first, width)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = PrefixHash(values)
    grams = low = mix(hashes.windows(gram))
    reach, span = 1, width - gram + 1
    while reach < span:
        step = min(reach, span - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    low = low[starts]
    new = np.append(True, (np.diff(starts) != 1) | (low[1:] != low[:-1]))
    document = np.searchsorted(first, starts, "right")
    new[1:] |= document[1:] != document[:-1]
    # Where a window begins with its least n-gram, the next one's is another; so equal
    # windows of one text never share a stretch.
    new[1:] |= grams[starts[:-1]] == low[:-1]
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(starts)))
    start = starts[begin]
    return start, count, low[begin], mix(hashes.slices(start, start + count + width - 1) + count.astype(np.uint64))


def _longs(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64, copy=False).view(np.int64))


def repeated(docs: DataFrame, kind: Sequence, joined: Callable[[DataFrame], DataFrame] = lambda copies: copies) -> DataFrame:
    """``id``, ``version``, ``start`` and ``n`` of runs of windows that occur earlier in the
    corpus (a smaller id or, if that counts, an earlier start), for rows of :func:`documents_of`.

    ``joined`` may make fewer, longer runs of the stretches that go as a whole (``content``, ``id``, ``place``, ``n``).
    """
    spark = configure(docs.sparkSession)

    def cut(batches):
        for batch in chunks(batches):
            values, first = kind.elements(batch.column("text"))
            start, count, group, content = stretches(values, first, kind.width, kind.gram)
            document = np.searchsorted(first, start, "right") - 1
            ids, fp = (np.asarray(batch.column(c)) for c in ("id", "fp"))
            place = (start - first[document]) << VERSION_BITS | fp[document] & (1 << VERSION_BITS) - 1
            # Copies inside a chunk are settled here, so a very common passage sends one row a
            # chunk to its group. Settled rows are spread over groups of their own.
            owner = ids[document]
            order = np.lexsort((place, owner, content))
            new = np.append(True, content[order[1:]] != content[order[:-1]])[:len(order)]
            model = np.empty(len(order), np.int64)
            model[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            settled = model != np.arange(len(model)) if kind.within_document else owner != owner[model]
            group = np.where(settled, mix(content + place.astype(np.uint64) + owner.astype(np.uint64)), group)
            yield pa.record_batch([_longs(group), _longs(content), pa.array(owner), pa.array(place), pa.array(count, pa.int32()), pa.array(settled)], ["group", "content", "id", "place", "n", "settled"])

    rows = docs.mapInArrow(cut, "group long, content long, id long, place long, n int, settled boolean")
    group, equal = Window.partitionBy("group"), Window.partitionBy("group", "content")
    rows = (rows.withColumn("first", F.min(F.struct("id", "place")).over(equal))
            .withColumn("size", F.count("*").over(group)).where("size > 1 OR settled")
            .withColumn("mixed", F.min("content").over(group) != F.max("content").over(group)))
    rows.write.parquet(path := fresh_path(spark, "stretches"))
    rows = spark.read.parquet(path)
    later = F.col("id") > F.col("first.id")
    if kind.within_document:
        later = later | (F.col("place") > F.col("first.place"))
    later = later | F.col("settled")
    whole = joined(rows.where(later).select("content", "id", "place", "n")).select("id", "place", F.lit(0).alias("skip"), "n")

    # One copy of each different stretch in the mixed groups; others in its document share its fate.
    models = rows.where("mixed").where(~later)
    wanted = models.groupBy("id").agg(F.collect_list(F.struct("group", "place", "n")).alias("wanted"))

    def contents(batches):
        for batch in chunks(batches):
            values, first = kind.elements(batch.column("text"))
            ids, fp = (np.asarray(batch.column(c)) for c in ("id", "fp"))
            lists = batch.column("wanted")
            own, fields = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths())), lists.flatten()
            groups, places, counts = (np.asarray(fields.field(k)) for k in range(3))
            same = places & (1 << VERSION_BITS) - 1 == fp[own] & (1 << VERSION_BITS) - 1
            own, groups, places, counts = own[same], groups[same], places[same], counts[same]
            start = first[own] + (places >> VERSION_BITS)
            parts = [values[a:b].tobytes() for a, b in zip(start, start + counts + kind.width - 1, strict=True)]
            yield pa.record_batch([pa.array(groups), pa.array(ids[own]), pa.array(places), pa.array(counts, pa.int32()), pa.array(parts, pa.binary())], ["group", "id", "place", "n", "values"])

    def compare(batches):
        for table in _whole_groups(batches):
            yield from _compared(table, kind)

    pieces = docs.join(wanted, "id").mapInArrow(contents, "group long, id long, place long, n int, values binary")
    partial = pieces.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "id long, place long, skip int, n int")
    mask = (1 << VERSION_BITS) - 1
    return whole.unionByName(partial).select("id", F.col("place").bitwiseAND(F.lit(mask)).alias("version"), (F.shiftright("place", VERSION_BITS) + F.col("skip")).alias("start"), "n")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about WINDOWS_AT_ONCE windows, or of one larger group, that end where a group ends."""
    held: list[pa.RecordBatch] = []
    windows, last = 0, None
    for batch in batches:
        groups, total = np.asarray(batch.column("group")), np.append(0, np.cumsum(batch.column("n")))
        cuts = np.flatnonzero(np.append(last != groups[:1], groups[1:] != groups[:-1]))
        start = 0
        while windows + total[-1] - total[start] > WINDOWS_AT_ONCE:
            open_ = cuts[cuts >= start + (not held)]
            if not len(open_):
                break
            fitting = open_[windows + total[open_] - total[start] <= WINDOWS_AT_ONCE]
            end = int(fitting[-1] if len(fitting) else open_[0])
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held, windows, start = [], 0, end
        held.append(batch.slice(start))
        windows, last = windows + int(total[-1] - total[start]), groups[-1:]
    if held:
        yield pa.Table.from_batches(held)


def _compared(table: pa.Table, kind: Sequence) -> Iterator[pa.RecordBatch]:
    """The runs of each stretch's windows that equal an earlier window of its group."""
    table = table.combine_chunks()
    ids, places, counts, groups = (np.asarray(table.column(c)) for c in ("id", "place", "n", "group"))
    if not len(ids):
        return
    raw = b"".join(table.column("values").to_pylist())
    values = np.frombuffer(raw, kind.elements(pa.array([""]))[0].dtype)
    sizes = counts + kind.width - 1
    begin = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(ids)), counts)
    skip = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    # Ranks in corpus order: by document, then by place.
    place = (places[row] >> VERSION_BITS) + skip
    order = np.lexsort((place, ids[row]))
    rank = np.empty(len(row), np.int64)
    rank[order] = np.arange(len(row))
    least = kind.earliest(values, begin[row] + skip, rank)
    other = order[least]
    gone = least < rank if kind.within_document else ids[row][other] < ids[row]
    edge = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
    cut = np.flatnonzero((row[1:] != row[:-1]) & gone[1:] & gone[:-1]) + 1
    a, b = np.sort(np.append(np.flatnonzero(edge == 1), cut)), np.sort(np.append(np.flatnonzero(edge == -1), cut))
    yield pa.record_batch([pa.array(ids[row[a]]), pa.array(places[row[a]]), pa.array(skip[a], pa.int32()), pa.array(b - a, pa.int32())], ["id", "place", "skip", "n"])


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Each document with ``spans``, the list of its runs (null: none)."""
    return docs.join(spans.groupBy("id").agg(F.collect_list(F.struct("version", "start", "n")).alias("spans")), "id", "left")


def covered(batch: pa.RecordBatch, first: np.ndarray, width: int) -> np.ndarray:
    """Which of all elements lie in a window of the documents' spans."""
    lists = batch.column("spans")
    own = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
    version, start, n = (np.asarray(lists.flatten().field(k)).astype(np.int64) for k in range(3))
    same = version == np.asarray(batch.column("fp"))[own] & (1 << VERSION_BITS) - 1
    begin = first[own[same]] + start[same]
    change = np.zeros(int(first[-1]) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + n[same] + width - 1, -1)
    return np.cumsum(change[:-1]) > 0


def documents_with_repeats(docs: DataFrame, kind: Sequence, joined: Callable[[DataFrame], DataFrame] = lambda copies: copies) -> DataFrame:
    rows = documents_of(docs)
    return with_spans(rows, repeated(rows, kind, joined))
