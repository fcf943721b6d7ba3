"""Rows that once went wrong: spaces taken for words, changed questions that open with a name, and clashing columns."""

from __future__ import annotations

import pytest

from ledgercast.llm import decontamination, line_dedup, near_duplicates

APPLES = ("Tom has 12 apples and gives 5 apples to a friend at school. Tom keeps the other apples in a large basket "
          "near the kitchen door. How many apples does Tom have left?")


def leaks(spark, texts: dict[int, str], items: list[str]) -> dict[int, tuple]:
    documents = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(documents, benchmark).collect()
    assert decontamination.without_leaks(documents, benchmark).count() == len(texts.keys() - {r.doc_id for r in found})
    return {r.doc_id: (r.item_id, round(r.share, 2), r.changed) for r in found}


def test_names_that_open_sentences_can_change(spark):
    found = leaks(spark, {
        1: APPLES.replace("Tom", "Maria").replace("12", "31"),
        2: APPLES.replace("Tom", "Mary Ann"),  # two names for one
        3: "Before it. " + APPLES,
        4: APPLES.replace("apples", "bicycles").replace("gives", "sells").replace("basket", "garage"),
    }, [APPLES])
    assert found == {1: (0, 1.0, True), 2: (0, 1.0, True), 3: (0, 1.0, False)}


def test_short_items_match_as_whole_sentences(spark):
    found = leaks(spark, {1: "Try this one. What is 7 times 8? Think.", 2: "What is 7 times 9?", 3: "I know what is 7 times 8 and more.",
                          4: "what is 7 times 8", 5: ""}, ["What is 7 times 8?"])
    assert found == {1: (0, 1.0, False), 4: (0, 1.0, False)}


@pytest.mark.parametrize("gap", [" " * 60, "\t" * 60])
def test_short_rows_with_wide_gaps_stay(spark, gap):
    table = f"total{gap}12"
    prose = " ".join(f"word{i}" for i in range(55)).replace(" ", "\t")
    rows = [(1, f"{table}\n{prose}"), (2, f"{table}\nother"), (3, f"mine\n{prose}")]
    out = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == {1: rows[0][1], 2: rows[1][1], 3: "mine"}


def test_columns_with_the_names_of_helper_columns(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    columns = ["_doc", "_key", "_Deleted", "_row", "_all", "_number", "_row_"]
    rows = [(1, prose, *columns), (2, f"{prose}\nnew", *columns)]
    df = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in columns))
    assert sorted(map(tuple, line_dedup.remove_repeated_lines(df).drop("removed_lines").collect())) == [rows[0], (2, "new", *columns)]
    assert list(map(tuple, near_duplicates.one_of_each(df).collect())) == [rows[0]]
