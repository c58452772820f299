"""Personal data in texts: e-mail and IP addresses, card and phone numbers, and secret keys.

Exact rules find the written forms that can be stated. A character tagger (bidirectional
LSTM with CRF transitions) trained on labelled spans adds spans that the rules miss, such
as phone numbers without a country prefix, and alone finds secret keys. It reads overlapping windows; where
windows overlap, each character takes its tag from the window it stands deepest in.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tagger import Tagger
from tripflow.llm.text import chunks, documents_of, public_id

KINDS = ("email", "ip", "card", "phone", "secret")  # the rules find all but the last
SECRET = KINDS.index("secret")
WIDTH, STRIDE = 96, 48
# Input classes: single signs that matter, then digits, lower-case, upper-case, other white space, the rest.
SIGNS = "@.-+() _%,:\"="
DIGIT, LOWER, UPPER, BLANK, REST = range(len(SIGNS), len(SIGNS) + 5)
SYMBOLS = REST + 1

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_KEY_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_SIGN = np.zeros(128, bool)
_LOCAL_SIGN[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"]] = True

Span = tuple[int, int, int]  # start, end (code points, exclusive), index in KINDS


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def rule_spans(text: str) -> list[Span]:
    """The spans that the exact rules find, in time linear in the text's length."""
    found: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and (c := ord(text[start - 1])) < 128 and _LOCAL_SIGN[c]:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            done = m.end()
            found.append((start, done, 0))
        else:
            done = at + 1
        at = text.find("@", done)
    found += [(m.start(), m.end(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start() and 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((m.start(), m.end(), 2))
    if "+" in text:
        found += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.full(257, REST, np.uint8)
    table[48:58], table[97:123], table[65:91], table[9:14] = DIGIT, LOWER, UPPER, BLANK
    table[[ord(c) for c in SIGNS]] = np.arange(len(SIGNS))
    table[0xC0:257] = LOWER
    return table[np.minimum(points, 256)]


def _windows(x: np.ndarray) -> np.ndarray:
    """Starts of the overlapping windows that hold a digit or an at sign; the kinds looked for have one."""
    marks = np.flatnonzero((x == DIGIT) | (x == 0))
    near = np.unique(marks // STRIDE)
    return np.unique(np.concatenate([near, near[near > 0] - 1])) * STRIDE if len(marks) else marks


def _cut(x: np.ndarray, starts: np.ndarray, fill: int) -> np.ndarray:
    padded = np.append(x, np.full(WIDTH, fill, x.dtype))
    return padded[starts[:, None] + np.arange(WIDTH)]


def labelled_windows(docs: DataFrame, limit: int = 800) -> tuple[np.ndarray, np.ndarray]:
    """At most ``limit`` training windows with and as many without labelled spans.

    The labels are the rules' spans. Windows are chosen by a hash of their text, so the
    sample does not depend on the order of rows.
    """
    def run(batches):
        for batch in chunks(batches):
            keys, xs, ys = [], [], []
            for text in batch.column("text").to_pylist():
                x = _classes(text)
                y = np.zeros(len(x), np.uint8)
                for start, end, kind in rule_spans(text):
                    y[start:end] = kind + 1
                starts = _windows(x)
                for start, own, tags in zip(starts.tolist(), _cut(x, starts, BLANK), _cut(y, starts, 0), strict=True):
                    keys.append(int.from_bytes(hashlib.blake2b(text[start:start + WIDTH].encode("utf-8", "surrogatepass"), digest_size=7).digest()))
                    xs.append(own.tobytes())
                    ys.append(tags.tobytes())
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(xs, pa.binary()), pa.array(ys, pa.binary())], ["h", "x", "y"])

    rows = documents_of(docs).where(F.col("text").rlike("[0-9@]")).select("text").mapInArrow(run, "h long, x binary, y binary")
    none = F.col("y") == F.lit(bytes(WIDTH))
    kept = [r for part in (rows.where(~none), rows.where(none)) for r in part.orderBy("h", "x").limit(limit).toLocalIterator()]
    x, y = (np.frombuffer(b"".join(r[k] for r in kept), np.uint8).reshape(-1, WIDTH).astype(np.int64) for k in ("x", "y"))
    return x, y


def without_prefix(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copies of the windows with phone numbers in which the country prefix is text, so
    that the tagger learns the number's own shape."""
    rows = (y == 4).any(1)
    x, y = x[rows].copy(), y[rows].copy()
    for own, tags in zip(x, y, strict=True):
        for plus in np.flatnonzero((own == SIGNS.index("+")) & (tags == 4)):
            end = plus + 1
            while end < WIDTH and own[end] == DIGIT:
                end += 1
            own[plus:end], tags[plus:end] = LOWER, 0
            if end < WIDTH and own[end] == SIGNS.index(" "):
                tags[end] = 0
    return x, y


def unlabelled_keys(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which windows have an unlabelled word that goes from digits to letters or back three times or more.

    It may be a key, which the rules don't label, so such a window is no example of plain text.
    """
    digit, letter = (x == DIGIT) & (y == 0), ((x == LOWER) | (x == UPPER)) & (y == 0)
    change = np.pad((digit[:, 1:] & letter[:, :-1]) | (letter[:, 1:] & digit[:, :-1]), ((0, 0), (1, 0)))
    total = np.cumsum(change, axis=1)
    before = np.maximum.accumulate(np.where(digit | letter, 0, total), axis=1)
    return (total - before >= 3).any(1)


def with_secrets(x: np.ndarray, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Copies of windows with a random key of 20 to 64 signs written into each, at any place, also across an end.

    Keys are hexadecimal in one case, or mix digits with letters of both cases; half are
    quoted. Their labels need no text that holds real secrets.
    """
    r = np.random.default_rng(seed)
    x, y = x.copy(), np.zeros_like(x)
    for own, tags in zip(x, y, strict=True):
        size = int(r.integers(20, 65))
        shares = ((10, 6, 0), (10, 0, 6), (10, 26, 26), (10, 26, 26))[r.integers(4)]
        key = r.choice([DIGIT, LOWER, UPPER], size, p=np.array(shares) / sum(shares))
        start = int(r.integers(8 - size, WIDTH - 8))
        a, b = max(start, 0), min(start + size, WIDTH)
        own[a:b], tags[a:b] = key[a - start:b - start], SECRET + 1
        around = SIGNS.index('"') if r.random() < 0.5 else SIGNS.index(" ")
        if a == start and a > 0:
            own[a - 1] = around
        if b == start + size and b < WIDTH:
            own[b] = around
    return x, y


def train(docs: DataFrame, limit: int = 800) -> Tagger | None:
    """A tagger trained on the labelled windows of ``docs``; None when no text has a labelled span."""
    x, y = labelled_windows(docs, limit)
    sure = ~unlabelled_keys(x, y)
    x, y = x[sure], y[sure]
    if not y.any():
        return None
    more_x, more_y = without_prefix(x, y)
    plain = x[~y.any(1)]
    keys_x, keys_y = with_secrets(plain if len(plain) else x)
    return Tagger(SYMBOLS, len(KINDS) + 1).fit(np.vstack([x, more_x, keys_x]), np.vstack([y, more_y, keys_y]))


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The spans that the tagger reads in whole texts."""
    classes = [_classes(t) for t in texts]
    starts = [_windows(x) for x in classes]
    if not (total := sum(map(len, starts))):
        return [[] for _ in texts]
    cut = np.vstack([_cut(x, s, BLANK) for x, s in zip(classes, starts, strict=True)]).astype(np.int64)
    tags = np.vstack([tagger.decode(cut[k:k + 2048]) for k in range(0, total, 2048)])
    depth = np.minimum(np.arange(WIDTH), np.arange(WIDTH)[::-1])
    out, row = [], 0
    for x, own in zip(classes, starts, strict=True):
        merged, deepest = np.zeros(len(x) + WIDTH, np.int64), np.full(len(x) + WIDTH, -1)
        for start in own.tolist():
            here = slice(start, start + WIDTH)
            # A text's own ends are no window edges.
            room = np.where(np.arange(WIDTH) < WIDTH // 2, WIDTH, depth) if start == 0 else depth
            better = room > deepest[here]
            merged[here] = np.where(better, tags[row], merged[here])
            deepest[here] = np.maximum(room, deepest[here])
            row += 1
        merged = np.concatenate([[0], merged[:len(x)], [0]])
        edge = np.flatnonzero(np.diff(merged))
        out.append([(int(a), int(b), int(merged[a + 1]) - 1) for a, b in zip(edge, edge[1:], strict=False) if merged[a + 1]])
    return out


def _whole_key(text: str, start: int, end: int) -> tuple[int, int]:
    """The run of letters, digits, underscores and hyphens around a part of a key."""
    while start > 0 and text[start - 1] in _KEY_SIGNS:
        start -= 1
    while end < len(text) and text[end] in _KEY_SIGNS:
        end += 1
    return start, end


def _plausible(text: str, span: Span) -> bool:
    """Whether a tagged span has what its kind cannot do without."""
    own = text[span[0]:span[1]]
    if span[2] == SECRET:
        return 20 <= len(own) <= 512 and set(own) <= _KEY_SIGNS and len(own) // 16 <= len(_digits(own)) < len(own) - 3
    digits = len(_digits(own))
    return (re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", own) is not None, re.fullmatch(r"\d{1,3}(\.\d{1,3}){3}", own) is not None,
            12 <= digits <= 19 and _luhn(_digits(own)), 9 <= digits <= 15 and re.fullmatch(r"(?!\d{4}-\d\d-\d\d)[+(]?[0-9][0-9 ().-]+[0-9]", own) is not None)[span[2]]


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the rules' spans, and these with the tagger's further ones."""
    out = []
    for text, more in zip(texts, tagged_spans(texts, tagger) if tagger else [[] for _ in texts], strict=True):
        base = rule_spans(text)
        taken, done = base, 0
        for start, end, kind in more:
            if kind == SECRET:
                # Parts of one key are one span. Digits inside it may look like a number of another kind.
                if start >= done:
                    start, done = _whole_key(text, start, end)
                    if _plausible(text, (start, done, kind)) and not any(a < done and start < b and (a < start or b > done) for a, b, _ in base):
                        taken = [*taken, (start, done, kind)]
                continue
            # A number is never cut; beyond 20 more digits it is none of the kinds.
            start -= len(re.search("[0-9]*$", text[max(0, start - 20):start])[0]) if "0" <= text[start] <= "9" else 0
            end += len(re.match("[0-9]*", text[end:end + 20])[0]) if "0" <= text[end - 1] <= "9" else 0
            while start < end and text[start].isspace():
                start += 1
            while end > start and text[end - 1] in " .,-(":
                end -= 1
            if _plausible(text, (start, end, kind)) and not any(a < end and start < b for a, b, _ in base):
                taken = [*taken, (start, end, kind)]
        out.append((base, sorted(taken, key=lambda s: (s[0], s[2]))))
    return out


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def find(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """doc_id, the rules' and all ``spans`` (arrays of kind, start, end) of every whole text.

    A null or empty text has no spans; repeated rows each get theirs; columns other than
    doc_id and text are ignored.
    """
    return _mapped(docs, tagger, "base array<struct<kind:string,start:long,end:long>>, spans array<struct<kind:string,start:long,end:long>>",
                   lambda text, base, spans: tuple([{"kind": KINDS[k], "start": a, "end": b} for a, b, k in own] for own in (base, spans)))


def digests(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Counts by kind and a checksum of the rules' spans, and all spans of personal data as
    text; then the secret keys likewise, and how many spans there are in all."""
    def row(text, base, spans):
        kinds = [k for _, _, k in base]
        secrets = [s for s in spans if s[2] == SECRET]
        return (*(kinds.count(k) for k in range(SECRET)), hashlib.sha256(_written(base).encode()).hexdigest(),
                _written([s for s in spans if s[2] != SECRET]), _written(secrets), len(spans))

    return _mapped(docs, tagger, ", ".join(f"n_{k} long" for k in KINDS[:SECRET]) + ", base_sha256 string, spans string, secrets string, n_found long", row)


def redact(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in angle brackets, and
    ``n_chars``, if there is such a column, counted anew. All rows and columns stay; a null text stays null."""
    schema, fields = docs.schema, docs.columns

    def run(batches):
        for batch in chunks(batches):
            texts = batch.column("text").to_pylist()
            for k, (text, (_, spans)) in enumerate(zip(texts, all_spans([t or "" for t in texts], tagger), strict=True)):
                done, parts = 0, []
                for start, end, kind in spans:
                    if start >= done:
                        parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
                    done = max(done, end)
                if spans:
                    texts[k] = "".join([*parts, text[done:]])
            yield batch.set_column(fields.index("text"), batch.schema.field("text"), pa.array(texts, batch.schema.field("text").type))

    out = docs.mapInArrow(run, schema)
    return out.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in fields else out


def _mapped(docs: DataFrame, tagger: Tagger | None, columns: str, row) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # a few thousand weights

    def run(batches):
        for batch in chunks(batches):
            texts = batch.column("text").to_pylist()
            rows = [row(t, *s) for t, s in zip(texts, all_spans(texts, shared.value), strict=True)]
            yield rows, batch.column("id")

    schema = f"id long, {columns}"
    names = docs.sparkSession.createDataFrame([], schema).columns
    kinds = docs.sparkSession.createDataFrame([], schema).schema

    def arrow(batches):
        from pyspark.sql.pandas.types import to_arrow_schema
        fields = to_arrow_schema(kinds)
        for rows, ids in run(batches):
            yield pa.record_batch([ids, *(pa.array(list(c), fields.field(n).type) for n, c in zip(names[1:], zip(*rows, strict=True), strict=True))], names)

    return documents_of(docs).select("id", "text").mapInArrow(arrow, schema).select(public_id(), *names[1:])


def found_by_rules_and_tagger(docs: DataFrame) -> DataFrame:
    """Trains the tagger on the rules' spans in ``docs`` and digests what both find."""
    return digests(docs, train(docs))
