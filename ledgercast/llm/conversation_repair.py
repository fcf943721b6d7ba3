"""Cheapest repair of conversations: which turns to keep, delete, give another role or add.

A repaired conversation has an optional system turn and then user and assistant
turns in pairs, or nothing at all. Each turn is a symbol of its role and fault.
Re-Pair replaces frequent pairs of symbols by rules, and each rule has one
min-plus transfer matrix: from every state before its turns to every state after
them the least cost, with the edits as a rope. The matrix of a rule is the product
of its two parts' matrices, so what conversations have in common is solved once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The state is the role of the last turn so far. A turn of any other role must change.
START, SYSTEM, USER, ASSISTANT = range(4)
OTHER = 0
NAMES = {USER: "user", ASSISTANT: "assistant"}
FAULTS = ["blank", "duplicate", "truncated"]
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
WHITE = r"\x20\x09-\x0D"
RULE_LIMIT = 20_000
# An added turn and the deletion of a system turn lead from any state to what another state could do at best.
LEAD = COSTS["I"] + COSTS["D"]

Rope = str | tuple
Ends = dict[int, tuple[int, Rope]]  # state after some turns -> least cost, and the edits that lead there


def flat(rope: Rope) -> str:
    """The letters of a rope."""
    out, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            todo += reversed(part)
    return "".join(out)


def comes_first(one: Rope, other: Rope) -> bool:
    """Whether a rope of the same turns has the lesser letters. Equal parts are skipped."""
    todo = [(one, other)]
    while todo:
        a, b = todo.pop()
        if a is b:
            continue
        if isinstance(a, str) or isinstance(b, str):
            a, b = flat(a), flat(b)
            if a != b:
                return a < b
        else:
            todo += [(a[1], b[1]), (a[0], b[0])]
    return False


def offer(ends: Ends, state: int, cost: int, rope: Rope) -> None:
    """Keep the cheaper way to a state; of equally cheap ones that with the lesser letters."""
    known = ends.get(state)
    if known is None or cost < known[0] or (cost == known[0] and comes_first(rope, known[1])):
        ends[state] = (cost, rope)


def next_role(state: int) -> int:
    """The role that an added or changed turn gets."""
    return ASSISTANT if state == USER else USER


def turn_matrix(role: int, fault: int) -> list[Ends]:
    """All ways to edit one turn, with turns added before it, from each state."""
    rows = []
    for state in range(4):
        ends: Ends = {}
        for added in range(3):
            edits, cost = "I" * added, COSTS["I"] * added
            offer(ends, state, cost + COSTS["D"], edits + "D")
            if fault < 2:  # blank and repeated turns have to go
                offer(ends, next_role(state), cost + COSTS["R"] + fault, edits + "R")
                if role == next_role(state) or (role == SYSTEM and state == START):
                    offer(ends, role, cost + fault, edits + "K")
            state = next_role(state)
        rows.append(ends)
    return rows


def follow(ends: Ends, matrix: list[Ends]) -> Ends:
    """The ends after some more turns."""
    out: Ends = {}
    for state, (cost, rope) in ends.items():
        for after, (more, edits) in matrix[state].items():
            offer(out, after, cost + more, (rope, edits))
    return out


class RepairGrammar:
    """Transfer matrices of turns and of the pairs that Re-Pair finds in sequences of turns."""

    def __init__(self):
        self.matrices = [turn_matrix(code // 3, code % 3) for code in range(12)]
        self.rules: dict[tuple[int, int], int] = {}

    def rule(self, left: int, right: int) -> int:
        """The symbol of a pair; a new one gets its matrix from those of its parts."""
        if (left, right) not in self.rules:
            self.rules[left, right] = len(self.matrices)
            self.matrices.append([follow({s: (0, "")}, self.matrices[left]) for s in range(4)])
            self.matrices[-1] = [follow(ends, self.matrices[right]) for ends in self.matrices[-1]]
        return self.rules[left, right]

    def compress(self, sequences: list[list[int]]) -> list[list[int]]:
        """Replace the most frequent pair of neighbours in all sequences until no pair occurs twice."""
        if len(self.matrices) > RULE_LIMIT:
            self.__init__()
        symbols = np.array([x for codes in sequences for x in (*codes, -1)], np.int64)
        while True:
            pairs = np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] << 32 | symbols[1:], -1)
            found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
            if not len(found) or counts.max() < 2:
                break
            pair = int(found[counts.argmax()])
            at = np.flatnonzero(pairs == pair)
            if pair >> 32 == pair & 0xFFFFFFFF:  # in a run of one symbol, every second pair from the left
                place = np.arange(len(at))
                begins = np.maximum.accumulate(np.where(np.append(True, np.diff(at) > 1), place, 0))
                at = at[(place - begins) % 2 == 0]
            symbols[at] = self.rule(pair >> 32, pair & 0xFFFFFFFF)
            symbols = np.delete(symbols, at + 1)
        ends = np.flatnonzero(symbols < 0)
        return [part[:-1].tolist() for part in np.split(symbols, ends + 1)[:-1]]


def close(ends: Ends) -> str:
    """The edits of the cheapest repair, with the turns added at the end."""
    added = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
    return min((cost + COSTS["I"] * len(added[state]), flat(rope) + added[state]) for state, (cost, rope) in ends.items())[1]


class Repairer:
    """Repairs conversations from turns that arrive in order, in batches.

    A conversation that goes on in the next batch is settled as far as all
    cheapest ways agree, so one of any length needs little memory.
    """

    def __init__(self):
        self.grammar, self.known = RepairGrammar(), {}
        self.ends: Ends = {START: (0, "")}
        self.rows: list[tuple] = []  # turns without an edit so far
        self.state, self.step, self.conversation = START, 0, None

    def apply(self, edits: str) -> Iterator[tuple]:
        """The repaired turns of some edits: conversation, step, edit, turn, fault, given role, role and text."""
        turns = iter(self.rows)
        for edit in edits:
            turn, given, text, fault, code = (None, None, "", None, 0) if edit == "I" else next(turns)
            role = given
            if edit == "D":
                role = text = None
            else:
                self.state = code // 3 if edit == "K" else next_role(self.state)
                role = given if edit == "K" else NAMES[self.state]
            yield self.conversation[0], self.step, edit, turn, fault, given, role, text
            self.step += 1
        self.rows = list(turns)

    def finish(self) -> Iterator[tuple]:
        if self.conversation:
            yield from self.apply(close(self.ends))
        self.ends, self.state, self.step, self.conversation = {START: (0, "")}, START, 0, None

    def settle(self) -> Iterator[tuple]:
        least = min(cost for cost, _ in self.ends.values())
        ways = {state: (cost, flat(rope)) for state, (cost, rope) in self.ends.items() if cost <= least + LEAD}
        agreed = commonprefix([edits for _, edits in ways.values()]).rstrip("I")
        self.ends = {state: (cost, edits[len(agreed):]) for state, (cost, edits) in ways.items()}
        yield from self.apply(agreed)

    def repair(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        """Repaired turns from (conversation, turn, role, text, fault, code) rows; the last conversation stays open."""
        pieces = [(key, [row[1:] for row in turns]) for key, turns in groupby(rows, lambda row: row[:1])]
        codes = [tuple(row[-1] for row in turns) for _, turns in pieces]
        fresh = list(dict.fromkeys(c for c in codes if c not in self.known))
        symbols = dict(zip(fresh, self.grammar.compress(fresh)))
        if len(self.known) > RULE_LIMIT:
            self.known.clear()
        for (key, turns), code in zip(pieces, codes):
            if self.conversation != key:
                yield from self.finish()
                self.conversation = key
            begins = not self.rows and self.step == 0
            if begins and code in self.known:
                self.ends = self.known[code]
            else:
                for symbol in symbols.get(code, code):
                    self.ends = follow(self.ends, self.grammar.matrices[symbol])
                if begins:
                    self.known[code] = self.ends
            self.rows += turns
        yield from self.settle()


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns with their first fault and the code of role and fault, one conversation after the other, in order."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(f"[^{WHITE}]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), "truncated"))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    level = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    # all sorts below use this one exchange
    return (rows.repartition("conv_id").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
            .select("conv_id", "turn", "role", "text", "fault", (role * 3 + level).alias("code"))
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each edit of the cheapest repair, in order within each conversation.

    ``turns`` has conv_id, turn, role and text. Turns count by number, unnumbered
    ones first; turns of one number by role and text. A turn's first fault counts:
    blank, duplicate (same role and text earlier on) or truncated (no end mark).
    Edits: K keeps a turn (cost 0), R makes it a user's or assistant's (2), D deletes
    it (3; blank and duplicate turns have to go), I adds an empty one (2); a truncated
    turn that stays costs 1 more. Of equally cheap repairs the one with the
    alphabetically least edits is taken.

    Columns: conv_id, step (from 0), edit, turn, fault, given_role (null where
    added), role and text after the repair (null where deleted). Null roles and
    texts count as empty. An empty table gives none.
    """
    types = dict(turns.dtypes)
    schema = (f"conv_id {types['conv_id']}, step long, edit string, turn {types['turn']}, fault string, "
              "given_role string, role string, text string")
    empty = turns.sparkSession.createDataFrame([], schema)
    columns = pa.schema([(f.name, kind) for f, kind in zip(empty.schema, map(arrow_type, empty.dtypes))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairer = Repairer()
        for batch in batches:
            yield record(repairer.repair(zip(*(c.to_pylist() for c in batch.columns))), columns)
        yield record(repairer.finish(), columns)

    return with_faults(turns).mapInArrow(run, schema)


def arrow_type(column: tuple[str, str]) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}[column[1]]


def record(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


SUMMARY = ["gaps", *FAULTS, "illegal", "cost"]


class Summary:
    """What the edits of one conversation add up to."""

    def __init__(self, conversation):
        self.conversation, self.audit, self.digest = conversation, [], hashlib.sha256()
        self.counts = dict.fromkeys(SUMMARY, 0)
        self.first = self.last = self.given = None
        self.turns = self.repaired = 0

    def add(self, edit, turn, fault, given, role, text) -> None:
        self.audit.append(edit)
        self.counts["cost"] += COSTS[edit] + (fault == "truncated" and edit != "D")
        if fault:
            self.counts[fault] += 1
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if given is not None:
            self.counts["illegal"] += self.given is not None and self.given + given[:1] not in ("su", "ua", "au")
            self.given = given[:1]
        if role is not None:
            self.digest.update(f"{chr(10) * (self.repaired > 0)}{role}:{text}".encode())
            self.repaired += 1

    def row(self) -> tuple:
        if self.turns:
            self.counts["gaps"] = self.last - self.first + 1 - self.turns
        return self.conversation, *self.counts.values(), "".join(self.audit), self.digest.hexdigest()


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`, whose order it needs.

    gaps: missing turn numbers; blank, duplicate, truncated: turns by fault;
    illegal: neighbouring turns whose roles do not follow each other; cost; audit:
    all edits; repaired_sha256: digest of the repaired ``role:text`` lines.
    """
    kind = dict(repaired.dtypes)["conv_id"]
    names = ["conv_id", *SUMMARY, "audit", "repaired_sha256"]
    columns = pa.schema(list(zip(names, [arrow_type(("", kind)), *[pa.int64()] * len(SUMMARY), pa.string(), pa.string()])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conversation, step, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if step == 0:
                    done += [current.row()] if current else []
                    current = Summary(conversation)
                current.add(*edit)
            yield record(done, columns)
        yield record([current.row()] if current else [], columns)

    counts = ", ".join(f"{name} long" for name in SUMMARY)
    return repaired.mapInArrow(run, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")
