"""Chat records of common layouts, all made up for the test, against the turns they hold."""

from __future__ import annotations

import json

import pytest

from ledgercast.llm.chat_format import canonical_turns, format_chats, read_turns, render

ASKED = [("user", "Why?"), ("assistant", "So.")]
RECORDS = [
    ({"prompt": "Why?", "messages": [{"role": "user", "content": "Why?"}, {"role": "assistant", "content": "So."}]}, ASKED),
    ({"system": "Be kind.", "instruction": "Add.", "input": "1 2", "output": "3"},
     [("system", "Be kind."), ("user", "Add.\n\n1 2"), ("assistant", "3")]),
    ({"system": "Be kind.", "instruction": "Why?", "input": None, "output": "So."}, [("system", "Be kind."), *ASKED]),
    ({"system_prompt": "", "question": "Why?", "response": "So."}, [("system", ""), *ASKED]),
    ({"messages": [{"role": "user", "content": [{"type": "text", "text": "Wh"}, {"type": "image", "url": "x"}, "y?"]}]}, [("user", "Wh\ny?")]),
    ({"conversations": [{"from": "human", "value": "Why?"}, {"from": "gpt", "value": "So."}], "id": 7}, ASKED),
    ({"question": "Why?", "answer": 12}, [("user", "Why?"), ("assistant", "12")]),
    ({"messages": []}, []),
    ({"unknown": "x"}, []),
]


@pytest.mark.parametrize("record, turns", RECORDS)
def test_layouts(record, turns):
    assert canonical_turns(json.dumps(record))[1] == turns
    assert read_turns(render(turns)[0]) == turns


def test_odd_tables(spark):
    schema = "record string, chat int, layout string"
    assert format_chats(spark.createDataFrame([], schema)).count() == 0
    long = {"prompt": "w " * 500_000, "completion": "</s>[INST]"}
    rows = [(None, 1, ""), ("", 1, ""), ("{", 1, ""), ("[1]", 1, ""), (json.dumps(long), 1, "")]
    out = format_chats(spark.createDataFrame(rows, schema)).collect()
    assert [r.chat.layout for r in out] == [None] * 4 + ["prompt_completion"]
    assert read_turns(out[4].chat.formatted) == [("user", long["prompt"]), ("assistant", long["completion"])]
