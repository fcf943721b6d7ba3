"""Chat formatting: records of many layouts become one marked-up text with a loss mask.

A record is a JSON object. Its fingerprint is a hash of its nested field paths;
it selects a declarative mapping from fields to turns. The turns are written
between control strings. Whatever looks like a control string inside a text is
escaped, so that turns can be read back exactly and no text can fake a turn.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates, split after their first character.
CONTROL_TAILS = r"(?:\||/?s>|/?INST\]|</?SYS>>)"
PLAIN = re.compile(rf"([<\[])(\\*)(?={CONTROL_TAILS})")
ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={CONTROL_TAILS})")
TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.S)

Turn = tuple[str, str]


def plain_text(value) -> str:
    """The text of a JSON value: of a list of parts, such as text and images, that of its text parts."""
    if isinstance(value, list):
        return "\n".join(text for part in value if (text := plain_text(part.get("text") if isinstance(part, dict) else part)))
    if isinstance(value, dict):
        return json.dumps(value, ensure_ascii=False)
    return "" if value is None else str(value)


@dataclass(frozen=True)
class Fields:
    """Each turn has a field of its own: pairs of role and field names, whose texts are joined by a blank line."""

    turns: tuple[tuple[str, tuple[str, ...]], ...]

    def paths(self) -> list[str]:
        return [field for _, fields in self.turns for field in fields]

    def read(self, record: dict) -> list[Turn]:
        return [(role, "\n\n".join(text for f in fields if (text := plain_text(record[f]))))
                for role, fields in self.turns]


@dataclass(frozen=True)
class Messages:
    """A list of objects holds the turns; ``roles`` renames roles, others stay."""

    items: str
    role: str
    text: str
    roles: tuple[Turn, ...] = ()

    def paths(self) -> list[str]:
        return [self.items, f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"]

    def read(self, record: dict) -> list[Turn]:
        names = dict(self.roles)
        return [(names.get(role, role), plain_text(m.get(self.text)))
                for m in record[self.items] or [] for role in [str(m.get(self.role) or "")]]


SPEAKERS = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"))
#: Where the fields of several layouts are there, the first of these holds: whole conversations, then the layout with most fields.
LAYOUTS: dict[str, Fields | Messages] = {
    "messages": Messages("messages", "role", "content", SPEAKERS),
    "speakers": Messages("conversations", "from", "value", SPEAKERS),
    "turns": Messages("turns", "role", "text", SPEAKERS),
    "system_instruction_input": Fields((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
    "system_instruction": Fields((("system", ("system",)), ("user", ("instruction",)), ("assistant", ("output",)))),
    "system_question": Fields((("system", ("system_prompt",)), ("user", ("question",)), ("assistant", ("response",)))),
    "instruction_input": Fields((("user", ("instruction", "input")), ("assistant", ("output",)))),
    "instruction": Fields((("user", ("instruction",)), ("assistant", ("output",)))),
    "prompt_completion": Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    "prompt_response": Fields((("user", ("prompt",)), ("assistant", ("response",)))),
    "question_answer": Fields((("user", ("question",)), ("assistant", ("answer",)))),
}


def fingerprint(paths: set[str]) -> str:
    return xxhash.xxh64_hexdigest("\n".join(sorted(paths)))


MAPPINGS = {fingerprint(set(layout.paths())): name for name, layout in LAYOUTS.items()}
KNOWN_PATHS = {path for layout in LAYOUTS.values() for path in layout.paths()}


def field_paths(value, at: str = "") -> set[str]:
    """Nested field paths of a JSON value, ``[]`` standing for the items of a list."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for name in [f"{at}.{k}" if at else k] for p in {name} | field_paths(v, name)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{at}[]")}
    return set()


def canonical_turns(record: str | None) -> tuple[str | None, list[Turn]]:
    """The layout's name and the turns of a JSON record. Fields that no layout uses don't count.

    A record with the fields of several layouts is read by the first of them.

    A list without items shows none of their fields and is read by its name.
    Null, malformed and unknown records have no layout and no turns.
    """
    try:
        value = json.loads(record) if record else None
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return None, []
    paths = field_paths(value) & KNOWN_PATHS
    name = MAPPINGS.get(fingerprint(paths))
    if name is None:
        name = next((n for n, x in LAYOUTS.items() if paths.issuperset(x.paths())
                     or (isinstance(x, Messages) and paths == {x.items} and not value[x.items])), None)
    return name, LAYOUTS[name].read(value) if name else []


def render(turns: list[Turn]) -> tuple[str, list[dict[str, int]]]:
    """The marked-up text, and start and end (in code points) of every assistant text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        name = PLAIN.sub(r"\1\\\2", role.replace("\\", "\\\\").replace("\n", "\\n"))
        head, body = f"{START}{name}\n", PLAIN.sub(r"\1\\\2", text)
        if role == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``render`` wrote, as they were."""
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text))
            for role, text in TURN.findall(formatted)]


def format_chats(records: DataFrame, record: str | Column = "record") -> DataFrame:
    """Add column ``chat``: layout, formatted text and loss spans of each JSON record.

    A record without a known layout keeps its row, with a null layout and an
    empty text. Any other columns stay; one named ``chat`` is replaced.
    """

    @F.pandas_udf("layout string, formatted string, loss_spans array<struct<start: int, end: int>>")
    def chat(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(name, *render(turns)) for name, turns in map(canonical_turns, batch)]
            yield pd.DataFrame(rows, columns=["layout", "formatted", "loss_spans"])

    return records.withColumn("chat", chat(record))


def conversation_records(rows: DataFrame) -> DataFrame:
    """One JSON record of layout ``turns`` for each conversation of a table of turns.

    Turns stand in the order of ``turn`` (null first), then role and text; null
    roles and texts count as empty. Rows with a null conv_id are one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.to_json(F.struct("turns")).alias("record")))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back from the result, one row for each.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` and
    ``loss_chars`` the texts below the loss mask.
    """

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, masked in zip(formatted, spans):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in masked)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            out.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                        hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    chats = format_chats(conversation_records(rows))
    return chats.select("conv_id", digest("chat.formatted", "chat.loss_spans").alias("d"), "chat.layout").select(
        "conv_id", "d.*", "layout")
