"""Trained operators: held-out accuracy on the small tables, and defined results for odd rows."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import table
from tests.conftest import data_root
from tripflow.llm import decontaminate, language, pii, quality_model, quality_rules, toxicity


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.read.parquet(f"{data_root()}/sf0.01/labels.parquet")


def share(df, right) -> float:
    return df.agg(F.avg(right.cast("double"))).first()[0]


def test_languages_of_held_out_documents(docs):
    found = language.identified_with_held_out(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert share(found, F.col("lang") == F.col("lang_pred")) > 0.97


def test_a_language_of_few_texts_in_many_copies_is_learnt(spark):
    # Made-up languages: one has five texts in 1,000 copies each, the other 200 different ones.
    few = spark.range(5000).selectExpr("id AS doc_id", "concat('zuk ozak kuzo zokku ', repeat('uzk ', int(id % 5))) AS text", "'few' AS lang")
    many = spark.range(200).selectExpr("10000 + id AS doc_id", "concat('mile alem lima elami ', repeat('mel ', int(id))) AS text", "'many' AS lang")
    docs = few.unionByName(many)
    found = language.identify(docs, language.train(docs, per_language=10)).join(docs.select("doc_id", "lang"), "doc_id")
    assert share(found, F.col("lang") == F.col("lang_pred")) == 1
    assert language.train(few, per_language=10).languages == ("few",)


def test_quality_follows_the_labels_it_never_saw(docs, labels):
    found = quality_model.score(docs, quality_model.train(docs)).withColumnRenamed("quality", "found").join(labels, "doc_id")
    assert share(found.where("quality = 1"), F.col("kept")) > 0.97
    assert share(found.where("quality = 0"), F.col("kept")) < 0.7


def test_toxic_documents_stand_out(docs, labels):
    model = toxicity.train(docs, labels)
    found = toxicity.grade(docs, model).withColumnRenamed("toxic", "found").join(labels, "doc_id")
    assert share(found.where("toxic = 0"), F.col("found")) < 0.02
    assert share(found.where("toxic = 1"), F.col("found")) > 0.5
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()


def test_unseen_forms_of_an_insult_are_toxic(spark):
    # "grumpf" is a made-up insult; every document has a form of its own.
    rows = [(k, f"some plain words {'grumpf' if k % 3 == 0 else 'gentle'}{k}x stand here") for k in range(600)]
    marks = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(400)], "doc_id long, toxic int")
    docs = table(spark, rows)
    found = toxicity.grade(docs, toxicity.train(docs, marks)).where("doc_id >= 400").collect()
    assert {r.doc_id for r in found if r.toxic} == {k for k in range(400, 600) if k % 3 == 0}


def test_quality_rules_count_exactly(spark, overlapping, odd_rows):
    rows = [*overlapping, *((1000 + k, t) for k, (_, t) in enumerate(odd_rows)), (2000, "a # b\na # b\n\n \nc | d\n" + "x y z u v w " * 3)]
    found = quality_rules.judge(table(spark, rows), spark.createDataFrame([(1,), (None,)], "doc_id long")).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = {w for w in windows if windows.count(w) > 1} if len(words) < 2000 else set(windows)
        again = {j for k, w in enumerate(windows) if w in often for j in range(k, k + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_edited_benchmark_passages_are_found(spark):
    item = [f"word{k}" for k in range(40)]
    edited = [w if k % 7 else "changed" for k, w in enumerate(item)]
    other = " ".join(f"other{k}" for k in range(500))
    rows = [(1, f"{other} {' '.join(item).upper()}! {other}"), (2, f"{other} {' '.join(edited)} {other}"), (3, other), (4, None), (5, " ".join(item[:9]))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontaminate.contaminated(table(spark, rows), items).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7] == 1 > found[2, 7] > 0.6
    assert {r.doc_id for r in decontaminate.without_contaminated(table(spark, rows), items).collect()} == {3, 4, 5}
    assert not decontaminate.contaminated(table(spark, rows), items.limit(0)).collect()


def test_no_edit_hides_a_benchmark_passage(spark):
    # Made-up items and edits; the scores are those of the alignment, whatever other copies the corpus has.
    item = [f"word{k}" for k in range(40)]
    other = " ".join(f"other{k}" for k in range(50))
    edits = {
        1: (item, 1),
        2: ([w if k % 5 != 4 else "changed" for k, w in enumerate(item)], 25 / 40),
        3: ([w if k % 6 != 5 else "changed" for k, w in enumerate(item)], 28 / 40),
        4: ([w if k % 4 != 3 else "changed" for k, w in enumerate(item)], 21 / 40),
        5: ([w for k, w in enumerate(item) if k % 5 != 4], 25 / 40),
        6: ([x for k, w in enumerate(item) for x in ([w, "added"] if k % 2 else [w])], 21 / 40),
        7: ([*item[:20], *["added"] * 15, *item[20:]], 25 / 40),
    }
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    for chosen in (edits, {k: edits[k] for k in (2, 3, 4)}):
        rows = [(k, f"{other} {' '.join(edited)} {other}") for k, (edited, _) in chosen.items()]
        found = {r.doc_id: r.score for r in decontaminate.contaminated(table(spark, rows), items).collect()}
        assert found == pytest.approx({k: score for k, (_, score) in chosen.items()})


def test_short_benchmark_items_match_unchanged_copies(spark):
    # Made-up questions of five and three words.
    items = spark.createDataFrame([(1, "What is the tallest hill?"), (2, "Who was it?")], "item_id long, text string")
    rows = [(1, "He asked: what is the tallest hill? Nobody knew."), (2, "what is the smallest hill"), (3, "who was it"), (4, "hill tallest the is what")]
    assert [tuple(r) for r in decontaminate.contaminated(table(spark, rows), items).collect()] == [(1, 1, 1.0)]
    assert {r.doc_id for r in decontaminate.without_contaminated(table(spark, rows), items).collect()} == {2, 3, 4}


def test_quotes_from_anywhere_in_a_long_benchmark_item_are_found(spark):
    item = [f"word{k}" for k in range(300)]
    rows = [(k, f"before it {' '.join(item[k:k + 48])} after it") for k in range(253)]
    rows.append((1000, " ".join(item[50:140])))
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontaminate.contaminated(table(spark, rows), items).collect()}
    assert set(found) == {k for k, _ in rows} and found[1000] > 0.9


def test_personal_data(spark, docs):
    # Made-up addresses and numbers.
    text = "mail a.b+c@mail.example.com or call +1 (017) 555-7713, from 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 é."
    tagger = pii.train(docs)
    rows = {r.doc_id: r for r in pii.find(table(spark, [(1, text), (2, None), (3, "call me at (123) 555-7713 today thanks a lot")]), tagger).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in rows[1].base] == [
        ("email", "a.b+c@mail.example.com"), ("phone", "+1 (017) 555-7713"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert rows[2].spans == []
    assert rows[3].base == [] and [(s.kind, s.start, s.end) for s in rows[3].spans] == [("phone", 11, 25)]
    redacted = pii.redact(table(spark, [(1, text), (2, None)]), tagger).orderBy("doc_id").collect()
    assert redacted[0].text.startswith("mail <EMAIL> or call <PHONE>, from <IP> not") and redacted[1].text is None


def test_secret_keys_are_found_without_labelled_ones(spark, docs):
    # Made-up keys of two kinds between real texts; every other text gets one.
    r = random.Random(9)
    plain = [t.text[:300] for t in docs.where("length(text) > 300 AND NOT text RLIKE '[0-9a-fA-F]{20}'").orderBy("doc_id").limit(200).collect()]
    keys = ["".join(r.choice(("0123456789abcdef", string.ascii_letters + string.digits)[k % 4 == 0]) for _ in range(r.choice([24, 32, 40]))) for k in range(200)]
    texts = [f'{t} key = "{key}" {t}' if k % 2 == 0 else t for k, (t, key) in enumerate(zip(plain, keys, strict=True))]
    tagger = pii.train(docs)
    found = {row.doc_id: [texts[row.doc_id][s.start:s.end] for s in row.spans if s.kind == "secret"] for row in pii.find(table(spark, list(enumerate(texts))), tagger).collect()}
    assert sum(found[k] == [keys[k]] for k in range(0, 200, 2)) >= 95
    assert sum(bool(found[k]) for k in range(1, 200, 2)) == 0
    one = table(spark, [(1, texts[2]), (2, None)])
    assert keys[2] not in pii.redact(one, tagger).where("doc_id = 1").first().text
    digest = {row.doc_id: row for row in pii.digests(one, tagger).collect()}
    start = texts[2].index(keys[2])
    assert digest[1].secrets == f"secret:{start}:{start + len(keys[2])}" and "secret" not in digest[1].spans
    assert (digest[2].n_found, digest[2].secrets, digest[2].spans) == (0, "", "")


def test_odd_rows_have_defined_results(spark, odd_rows):
    docs, none = table(spark, odd_rows), table(spark, odd_rows).limit(0)
    marks = spark.createDataFrame([(1, 0), (None, 1)], "doc_id long, toxic int")
    for train, apply in ((language.train, language.identify), (quality_model.train, quality_model.score), (pii.train, pii.find), (lambda d: toxicity.train(d, marks), toxicity.grade)):
        found = apply(docs, train(docs)).collect()
        assert len(found) == len(odd_rows)
        assert not apply(none, train(none)).collect()
        assert len(apply(docs, train(none)).collect()) == len(odd_rows)
    assert {r.lang_pred for r in language.identify(docs, language.train(docs)).where("doc_id IN (1, 2, 3)").collect()} == {"und"}
