"""Odd rows for the operators on documents: nulls, empty and repeated rows, clashing columns, empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgercast.llm import decontamination, license_scan, line_dedup, near_duplicates, packing, quality, toxicity
from ledgercast.llm.common import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, score double, key string, doc long"
PASSAGE = "\n".join(" ".join(f"word{i}x{j}" for j in range(20)) for i in range(4))
LONG = " ".join(f"w{i}" for i in range(30_000))
ROWS = [(1, PASSAGE + "\nfirst", "en", 0.5, "k", 9), (2, "opening\n" + PASSAGE, None, None, None, None),
        (2, "opening\n" + PASSAGE, None, None, None, None), (3, None, "en", 0.1, "k", 1), (4, "", None, None, None, None),
        (None, "no id here\n\n" + PASSAGE, "de", None, None, None), (5, LONG, "en", None, None, None),
        (6, " \n\t", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_repeated_lines_go_and_the_first_copy_stays(docs):
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "removed_lines"]
    texts = {(r.doc_id, r.text): r.removed_lines for r in found.collect()}
    # null ids come first in the order of documents, so their copy is the one that stays
    assert texts == {(None, "no id here\n\n" + PASSAGE): 0, (1, "first"): 4, (2, "opening"): 4, (3, None): 0, (4, ""): 0,
                     (5, LONG): 0, (6, " \n\t"): 0}
    assert found.count() == len(ROWS)


def test_near_duplicates_of_odd_rows(docs, spark):
    close = spark.createDataFrame([(7, LONG + " end"), (8, LONG.upper())], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs.select("doc_id", "text").union(close))
    classes = sorted(((r.doc_id, r.class_id) for r in found.collect()), key=str)
    assert classes == sorted([(1, 1), (2, 1), (2, 1), (3, 3), (4, 4), (None, 1), (5, 5), (6, 6), (7, 5), (8, 5)], key=str)
    assert near_duplicates.one_of_each(docs).columns == docs.columns


def test_one_row_of_each_group_stays(docs, spark):
    rows = docs.select("doc_id", "text")
    close = spark.createDataFrame([(5, LONG + " end"), (None, "alone without an id"), (None, "alone without an id")], rows.schema)
    kept = near_duplicates.one_of_each(rows.union(rows).union(close)).collect()
    assert sorted((r.doc_id for r in kept), key=str) == sorted([1, 3, 3, 4, 4, 5, 6, 6, None], key=str)


def test_copies_meet_through_their_original(spark):
    """Each copy has another word changed: all are like the original, but not like each other."""
    words = [f"word{i}" for i in range(120)]
    rows = [(i, " ".join([*words[:3 * i], "changed" + str(i), *words[3 * i + 1:]])) for i in range(40)]
    found = near_duplicates.near_duplicates(spark.createDataFrame([*rows, (40, " ".join(words))], "doc_id long, text string"))
    assert {r.class_id for r in found.collect()} == {0}


def test_packing_places_every_token_once(docs):
    path = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, capacity=256).toPandas()
    spans = rows.sort_values("start")
    for _, pieces in spans[spans.doc_id == 5].groupby("doc_id"):
        assert (pieces.length.cumsum() - pieces.length == pieces.start).all() and pieces.length.sum() == pieces.doc_tokens.iloc[0]
    order = rows.sort_values(["sequence_id", "offset"])
    assert (order.groupby("sequence_id").length.cumsum() - order.length == order.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 256
    assert (rows.doc_id == 3).sum() == 1 and rows.doc_id.isna().any()


def test_word_by_word_ids_equal_those_of_whole_texts():
    tokens = packing.WordTokenizer(tokenizer_file("word_bpe_49k.json"), end_id=1)
    texts = ["", "It's 12 O’Brien x ΣΑΣ <|endoftext|> I'Ll", "a\x1cb\x85c é e\u0301 İ 漢字²", PASSAGE]
    whole = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in tokens.encode(texts)] == [[*e.ids, 1] for e in whole]


def test_templates_find_questions_with_other_values(spark):
    # the questions and names are made up for the test
    question = "A farmer named Tom has 12 apples and gives Tom the younger 5 apples before he walks 3 km home with the rest."
    changed = question.replace("Tom", "Ann").replace("12", "40").replace(" 5 ", " 9 ").replace(" 3 ", " 7 ")
    mixed = question.replace("named Tom", "named Ann")  # one name stands for two
    bench = spark.createDataFrame([(1, question), (1, question), (2, None), (3, "too short")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Intro. " + question), (2, "Intro. " + changed + " More."), (3, mixed), (4, None), (5, ""),
                                  (6, "too short")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in decontamination.find_leaks(docs, bench, min_share=0.9).collect()}
    assert found == {(1, 1, False), (2, 1, True), (6, 3, False)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()} >= {4, 5}


def test_one_clash_of_values_costs_its_windows_only(spark):
    # the question is made up for the test
    question = ("A farmer has 12 apples in the old red barn behind his house and puts 5 apples into a basket for the long way "
                "to the market where he sells them to a friend who gives him 5 coins and a loaf of bread in return")
    texts = {1: question.replace("12", "7").replace(" 5 apples", " 7 apples").replace(" 5 coins", " 7 coins"),  # two values become one
             2: question.replace("12", "5"), 3: question.replace("5 coins", "9 coins")}
    bench = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(spark.createDataFrame([*texts.items()], "doc_id long, text string"), bench).collect()}
    assert {i: (r.changed, r.share == 1) for i, r in found.items()} == {1: (True, True), 2: (True, True), 3: (False, False)}


def test_licences_by_sentence_order(spark):
    mit = license_scan.SENTENCES["mit-grant"][0].replace("and associated", "and\nassociated")
    condition = license_scan.SENTENCES["mit-condition"][0]
    rows = [(1, f"Title\n{mit}\n\n{condition}"), (2, f"{condition}\n{mit}"), (3, None), (4, ""),
            (5, "prose\nReleased under the MIT License.\nmore"), (6, "# SPDX-License-Identifier: MIT\nimport x")]
    found = license_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.licences[0].licence, r.licences[0].sentences) for r in found.collect()} == {
        (1, "MIT", 2), (5, "MIT", 1), (6, "MIT", 1)}


def test_reserved_rights_and_other_licences(spark):
    # the notices are made up for the test
    texts = {"All-rights-reserved": ["prose\nAll rights reserved.\nmore", "(c) 2020 Someone, all rights reserved\nmore"],
             "MPL-2.0": ["/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */"],
             "CC-BY-SA-4.0": ["prose\nReleased under CC BY-SA 4.0.\nmore"],
             **{tag: [f"# SPDX-License-Identifier: {tag}\nimport x"] for tag in ("LGPL-3.0", "AGPL-3.0", "GPL-2.0", "BSD-3-Clause")}}
    rows = spark.createDataFrame([(licence, text) for licence, some in texts.items() for text in some], "wanted string, text string")
    found = license_scan.scan_licences(rows).collect()
    assert len(found) == rows.count() and all([x.licence for x in r.licences] == [r.wanted] for r in found)


def test_scores_of_odd_rows(docs, spark):
    # insults are made up for the test; "blorp" marks the toxic documents
    good = [(i, f"A quiet sentence about item {i}. Another calm one follows.") for i in range(40)]
    bad = [(100 + i, f"A quiet sentence about item {i}. You are a blorp!! Go.") for i in range(40)]
    texts = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality"), (F.col("doc_id") >= 100).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(texts, labels)
    rows = texts.select("doc_id", toxicity.toxicity_score("text", model).alias("p"), toxicity.toxic_sentences("text", model).alias("s"),
                        "text").collect()
    assert all((r.p >= 0.5) == (r.doc_id >= 100) for r in rows)
    assert all("blorp" in r.text[r.s[0].start:r.s[0].end] for r in rows if r.doc_id >= 100)
    graded = quality.train_quality(texts, labels)
    assert all((r.p >= 0.3) == (r.doc_id < 100) for r in texts.select("doc_id", quality.quality_score("text", graded).alias("p")).collect())
    odd = docs.select(toxicity.toxicity_score("text", model).alias("t"), quality.quality_score("text", graded).alias("q")).collect()
    assert all(0 <= r.t <= 1 and 0 <= r.q <= 1 for r in odd) and len(odd) == len(ROWS)
    none = toxicity.train_toxicity(texts, labels.limit(0))
    assert texts.select(toxicity.toxicity_score("text", none).alias("t")).agg(F.max("t")).first()[0] < 0.5


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert line_dedup.remove_repeated_lines(empty).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert packing.pack_documents(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert decontamination.find_leaks(empty, bench).count() == 0
    assert license_scan.scan_licences(empty).count() == 0
