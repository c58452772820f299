"""The whole preparation of a small table of documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import table
from tripflow.session import fresh_path


def test_pipeline_keeps_clean_documents_and_drops_the_others(spark, odd_rows):
    r = random.Random(2)
    words = ["river", "market", "letter", "window", "garden", "number", "summer", "people", "little", "answer", "paper", "story"]

    def text(n):
        return " ".join(r.choice(words) + str(r.randrange(30)) for _ in range(n))

    clean = [(100 + k, text(60)) for k in range(12)]
    item = text(30)
    # Made-up near copies, a leaked benchmark item and an address.
    rows = [*clean, (200, clean[0][1] + " again"), (201, clean[0][1]), (202, f"{text(10)} {item} {text(10)}"), (203, text(40) + " mail a.b@mail.example.com"), *odd_rows]
    folder = fresh_path(spark, "tables")
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert found >= {i for i, _ in clean} | {203}
    assert not found & {1, 2, 3, 200, 201, 202}
