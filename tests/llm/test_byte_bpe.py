"""Token ids against the public tokenizer library, and exact round trips."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import tiktoken

from tests.llm.conftest import table
from tripflow.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_match_the_public_library():
    coder = byte_bpe.coder(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    r = random.Random(5)
    signs = "a b's'tc'll've'r e\n\t\r   é漢字١٢½²'''\"!?-+_0129😀\x00\x1c\u0107ß"
    texts = ["", "'", "''s", " 's", "don't  ", "'s's'tis", "a" * 1200, " ab" + "".join(r.choice("etaoin") for _ in range(5000)), "-=" * 700] + ["".join(r.choice(signs) for _ in range(r.randint(0, 60))) for _ in range(3000)]
    ids, bounds = coder.encode(texts)
    for text, a, b in zip(texts, bounds, bounds[1:], strict=False):
        assert ids[a:b].tolist() == public.encode_ordinary(text)
        assert coder.decode(ids[a:b].tolist()) == text.encode()


def test_round_trip_of_odd_rows(spark, odd_rows):
    docs = table(spark, odd_rows)
    encoded = byte_bpe.encode(docs)
    back = sorted((str(r.doc_id), bytes(r.text)) for r in byte_bpe.decode(encoded).collect())
    assert back == sorted((str(i), (t or "").encode()) for i, t in odd_rows)
    row = encoded.where("doc_id = 4").first()
    assert row.starts[0] == 0 and list(row.starts) == sorted(row.starts) and len(row.starts) == len(row.ids)
    assert not byte_bpe.encode(docs.limit(0)).collect()


def test_a_word_of_a_million_letters_ends():
    coder = byte_bpe.coder(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    word = "".join(random.Random(1).choices("etaoinshr", k=1_000_000))
    ids, _ = coder.encode([word])
    assert coder.decode(ids.tolist()) == word.encode()


def test_digests_of_whole_texts(spark, odd_rows):
    coder = byte_bpe.coder(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})

    def digest(text):
        ids = public.encode_ordinary(text)
        return len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(text.encode()).hexdigest()

    rows = [(i, t) for i, t in odd_rows if len(t or "") < 200_000]
    found = byte_bpe.round_trip_digests(table(spark, rows)).collect()
    assert sorted((r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found) == sorted(digest(t or "") for _, t in rows)
