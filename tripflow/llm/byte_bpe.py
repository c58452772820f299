"""Byte-level BPE encoding and decoding with a public rank table.

Text is split as the table's split pattern asks, without a regular expression: every
code point gets a class from a table, one symbol per position also says what follows
it, and a small automaton turns symbols into token-piece starts. Its transition functions compose
associatively, so states of all positions come from a blocked scan over arrays. Pieces go
through a bounded cache to byte-pair merging, which merges the pieces missing from the
cache together, in arrays.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import PrefixHash, chunks, documents_of, mix, public_id

RANKS_FILE = "byte_bpe_50k.tiktoken"
CACHED_PIECES = 400_000
LONG_PIECE = 1000

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
# Unicode White_Space.
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Symbols: the classes, an apostrophe before a one- or two-letter ending, and white space
# that more white space or the end follows, or that is the last before other text.
QUOTE1, QUOTE2, MORE_WHITE, LAST_BLANK, LAST_WHITE = 4, 5, 6, 7, 8
# States: what the piece that holds the position before may go on with.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_WHITE, AFTER_BLANK, ONE_LEFT, TWO_LEFT = range(8)
STATES = 8


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a piece starts, for each symbol and state."""
    to, cut = np.zeros((9, STATES), np.uint8), np.ones((9, STATES), bool)
    for symbol, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS), (QUOTE1, IN_OTHERS), (QUOTE2, IN_OTHERS)):
        to[symbol] = run
        cut[symbol, [run, AFTER_BLANK]] = False
    for symbol, left in ((QUOTE1, ONE_LEFT), (QUOTE2, TWO_LEFT)):
        fresh = cut[symbol]
        to[symbol, fresh] = left
    to[LETTER, ONE_LEFT], to[LETTER, TWO_LEFT] = FRESH, ONE_LEFT
    cut[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    to[MORE_WHITE], to[LAST_BLANK], to[LAST_WHITE] = IN_WHITE, AFTER_BLANK, FRESH
    cut[MORE_WHITE, IN_WHITE] = False
    return to, cut


TO, CUT = _transitions()
# A document's first code point meets the fresh state whatever came before; padding changes nothing.
START, PADDING = 9, 18
TO = np.vstack([TO, np.repeat(TO[:, :1], STATES, 1), np.arange(STATES, dtype=np.uint8)[None]])
CUT = np.vstack([CUT, np.ones((9, STATES), bool), np.zeros((1, STATES), bool)])


def _closure() -> tuple[np.ndarray, np.ndarray]:
    """Every function that compositions of the transition functions give, and for each of
    them and each symbol the number of their composition. Number 0 is the identity."""
    found, then = {tuple(range(STATES)): 0}, []
    for function in (functions := list(found)):
        row = []
        for symbol in TO.tolist():
            joined = tuple(symbol[state] for state in function)
            if joined not in found:
                found[joined] = len(functions)
                functions.append(joined)
            row.append(found[joined])
        then.append(row)
    return np.array(functions, np.uint8), np.array(then, np.uint8)


FUNCTIONS, THEN = _closure()


@lru_cache(1)
def code_point_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE] = SPACE
    return table


def symbols(points: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The automaton's input for code points; ``last`` marks each document's last one."""
    kind = code_point_classes()[points]
    out = kind.copy()
    follows = np.append(kind[1:], SPACE)
    follows[last] = SPACE
    white = kind == SPACE
    before_text = white & (follows != SPACE)
    out[white] = MORE_WHITE
    out[before_text] = np.where(points[before_text] == 32, LAST_BLANK, LAST_WHITE)
    quotes = np.flatnonzero((points == 39) & ~last)
    if len(quotes):
        padded = np.append(points, [0, 0])
        one, two = padded[quotes + 1], np.where(last[np.minimum(quotes + 1, len(last) - 1)], 0, padded[quotes + 2])
        out[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE1
        pairs = ((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        out[quotes[pairs]] = QUOTE2
    return out


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the pieces start, for the code points of documents that begin at ``first``.

    The scan treats consecutive blocks side by side: composing each block's transition
    functions gives one function per block, a scan over those gives each block's first
    state, and a second sweep gives the state everywhere.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    begins = np.zeros(n, bool)
    begins[first[first < n]] = True
    width = max(16, int(np.sqrt(n)))
    rows = -(-n // width)
    step = np.full(rows * width, PADDING, np.uint8)
    step[:n] = symbols(points, np.append(begins[1:], True)) + begins * np.uint8(START)
    step = np.ascontiguousarray(step.reshape(rows, width).T)
    composed = np.zeros(rows, np.uint8)
    for symbol in step:
        composed = THEN[composed, symbol]
    state, states = FRESH, np.empty(rows, np.uint8)
    for row, function in enumerate(composed):
        states[row] = state
        state = FUNCTIONS[function, state]
    cuts = np.empty((width, rows), bool)
    for k, symbol in enumerate(step):
        cuts[k] = CUT[symbol, states]
        states = TO[symbol, states]
    return np.flatnonzero(cuts.T.reshape(-1)[:n])


class Coder:
    """Encodes and decodes by one rank table."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        self.text = {rank: str(rank) for rank in self.tokens}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(self.ranks[token[:i]] << 32) | self.ranks[token[i:]]: rank for token, rank in self.ranks.items()
                 for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.cache: dict[bytes, tuple[int, ...]] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's joined token, or a number above all ranks."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], 1 << 40)

    def merge(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Byte-pair merging: the lowest-ranked pair of a piece first, the leftmost of equal ones."""
        short = iter(self._merge_together([piece for piece in pieces if len(piece) < LONG_PIECE]))
        return [next(short) if len(piece) < LONG_PIECE else self._merge_long(piece) for piece in pieces]

    @cached_property
    def _joined(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.merged.tolist(), strict=True))

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """One piece, by a heap of its pairs and links between neighbours: its time grows little faster than its length."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        n, joined = len(ids), self._joined
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(joined[key], k, key) for k in range(n - 1) if (key := ids[k] << 32 | ids[k + 1]) in joined]
        heapify(heap)
        while heap:
            rank, k, key = heappop(heap)
            right = after[k]
            # A pair that a merge has changed since is passed over.
            if right >= n or ids[k] < 0 or ids[k] << 32 | ids[right] != key:
                continue
            ids[k], ids[right] = rank, -1
            after[k] = right = after[right]
            if right < n:
                before[right] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < n and (key := ids[left] << 32 | ids[after[left]]) in joined:
                    heappush(heap, (joined[key], left, key))
        return tuple(token for token in ids if token >= 0)

    def _merge_together(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Many short pieces at once: every round merges one pair of each."""
        if not pieces:
            return []
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.append(self._rank(ids[:-1], ids[1:]), 1 << 40)
        rank[np.append(owner[1:] != owner[:-1], True)] = 1 << 40
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank, first)
            runs = np.diff(np.append(first, len(ids)))
            going = np.repeat(best < 1 << 40, runs)
            if not going.all():
                done.append((owner[~going], ids[~going]))
                ids, owner, rank, best, runs = ids[going], owner[going], rank[going], best[best < 1 << 40], runs[best < 1 << 40]
                if not len(ids):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, runs))
            hits = hits[np.append(True, owner[hits[1:]] != owner[hits[:-1]])]
            ids[hits] = rank[hits]
            keep = np.ones(len(ids), bool)
            keep[hits + 1] = False
            at = hits - np.arange(len(hits))
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            for left in (at, at - 1):  # the pairs that the merge changed
                left = left[left >= 0]
                right = np.minimum(left + 1, len(ids) - 1)
                joined = (right > left) & (owner[left] == owner[right])
                rank[left] = np.where(joined, self._rank(ids[left], ids[right]), 1 << 40)
        owners, found = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owners, kind="stable")
        bounds = np.searchsorted(owners[order], np.arange(len(pieces) + 1)).tolist()
        flat = found[order].tolist()
        return [tuple(flat[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's bounds in them."""
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        first = np.cumsum([0, *map(len, texts)])
        starts = piece_starts(points, first[:-1])
        # Byte positions, so that pieces are cut from the UTF-8 text.
        sizes = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        raw = joined.encode("utf-8", "surrogatepass")
        ids, counts = self._pieces(raw, np.append(np.append(0, np.cumsum(sizes))[starts], len(raw)))
        return ids, np.append(0, np.cumsum(counts))[np.searchsorted(starts, first)]

    def _pieces(self, raw: bytes, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and each piece's number of ids. Equal pieces are looked up once."""
        if len(edges) < 2:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        data, start, size = np.frombuffer(raw, np.uint8), edges[:-1], np.diff(edges)
        key = mix(PrefixHash(data).slices(start, edges[1:]) + size.astype(np.uint64))
        _, kept, which = np.unique(key, return_index=True, return_inverse=True)
        twin = np.repeat(start[kept][which] - start, size)
        if (size[kept][which] != size).any() or (data[np.arange(len(data)) + twin] != data).any():
            kept = which = np.arange(len(start))  # two different pieces share a hash: look up each piece
        pieces = [raw[a:b] for a, b in zip(start[kept].tolist(), edges[1:][kept].tolist(), strict=True)]
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        found = list(map(self.cache.get, pieces))
        if new := [k for k, ids in enumerate(found) if ids is None]:
            rest = []
            for k in new:
                if (rank := self.ranks.get(pieces[k])) is None:
                    rest.append(k)
                else:
                    found[k] = (rank,)
            for k, ids in zip(rest, self.merge([pieces[k] for k in rest]), strict=True):
                found[k] = ids
            self.cache.update((pieces[k], found[k]) for k in new)
        each = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int64, int(each.sum()))
        counts = each[which]
        shift = (np.cumsum(each) - each)[which] - (np.cumsum(counts) - counts)
        return flat[np.arange(int(counts.sum())) + np.repeat(shift, counts)], counts

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def starts(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where each id's bytes start in its own text."""
        ends = np.append(0, np.cumsum(self.sizes[ids]))
        return ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds))


_coders: dict[str, Coder] = {}


def coder(path: str) -> Coder:
    """The coder of a rank file, made once per process."""
    if path not in _coders:
        _coders[path] = Coder(path)
    return _coders[path]


def _shipped(docs: DataFrame, ranks: str | None) -> str:
    """Gives every executor the rank file (under 1 MB) and returns its base name."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id, ``ids`` and ``starts`` (each id's byte offset) of every document's whole text.

    A null text is an empty one and has no ids; repeated rows are each encoded; other
    columns are ignored. ``ranks`` is the path of a rank file; by default the 50k table
    in the folder TOKENIZER_DIR.
    """
    name = _shipped(docs, ranks)

    def run(batches):
        own = coder(SparkFiles.get(name))
        for batch in chunks(batches):
            ids, bounds = own.encode(batch.column("text").to_pylist())
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x, pa.int32())) for x in (ids, own.starts(ids, bounds))]
            yield pa.record_batch([batch.column("id"), *lists], ["id", "ids", "starts"])

    return documents_of(docs).select("id", "text").mapInArrow(run, "id long, ids array<int>, starts array<int>").select(public_id(), "ids", "starts")


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id and ``text`` (bytes, exactly those encoded) of rows with ``ids``; null ids give empty bytes."""
    name = _shipped(encoded, ranks)

    def run(batches):
        own = coder(SparkFiles.get(name))
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array([own.decode(x) for x in batch.column("ids").to_pylist()], pa.binary())], ["doc_id", "text"])

    rows = encoded.select(F.col("doc_id").cast("long"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(run, "doc_id long, text binary")


def round_trip_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encodes and decodes every text and returns digests of both results.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256`` (of the decoded bytes). The ids never leave the task, so
    the result stays small whatever the texts' length.
    """
    name = _shipped(docs, ranks)

    def run(batches):
        own = coder(SparkFiles.get(name))
        for batch in chunks(batches):
            counts, ids_sha, text_sha = [], [], []
            flat, bounds = own.encode(batch.column("text").to_pylist())
            for a, b in zip(bounds, bounds[1:], strict=False):
                ids = flat[a:b].tolist()
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(" ".join(map(own.text.__getitem__, ids)).encode()).hexdigest())
                text_sha.append(hashlib.sha256(own.decode(ids)).hexdigest())
            yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                                  ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (documents_of(docs).select("id", "text")
            .mapInArrow(run, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .select(public_id(), "n_tokens", "ids_sha256", "decoded_sha256"))
