"""Repairs against a search through all edits, over made-up conversations with faults."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

from ledgercast.llm.conversation_repair import Repairer, repair_conversations, summarise_repairs

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def fault_of(turns: list[tuple], i: int) -> str | None:
    _, role, text = turns[i]
    if not re.search(r"[^\x20\x09-\x0D]", text):
        return "blank"
    if (role, text) in [t[1:] for t in turns[:i]]:
        return "duplicate"
    return None if text.strip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"


def cheapest(turns: list[tuple], faults: list) -> tuple[int, str, list]:
    """Try every edit of every turn with up to two turns added at each place."""
    ways = [(0, "", [])]
    for (_, role, text), fault in zip([*turns, (None, None, None)], [*faults, "end"]):
        longer = []
        for cost, audit, out in ways:
            for added in ([], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]):
                base = (cost + 2 * len(added), audit + "I" * len(added), [*out, *((r, "") for r in added)])
                if fault == "end":
                    longer.append(base)
                    continue
                longer.append((base[0] + 3, base[1] + "D", base[2]))
                if fault in ("blank", "duplicate"):
                    continue
                for new in dict.fromkeys([role, "user", "assistant"]):
                    edit = "K" if new == role else "R"
                    longer.append((base[0] + COSTS[edit] + (fault == "truncated"), base[1] + edit, [*base[2], (new, text)]))
        # a beginning that can't be continued is no way
        ways = [w for w in longer if re.fullmatch("s?(ua)*u?", "".join(r[:1] or "?" for r, _ in w[2]))]
    return min(w for w in ways if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in w[2])))


def made_up(seed: int, conversations: int) -> list[tuple]:
    pick = random.Random(seed)
    rows = []
    for conversation in range(conversations):
        for turn in range(pick.randrange(0, 5)):
            text = pick.choice(["", " \n", "Yes.", "No", "Why? ", f"Say {turn}.", f"and {turn}"])
            role = pick.choice(["user", "user", "assistant", "assistant", "system", "tool", ""])
            rows.append((conversation, pick.choice([turn, turn, turn + 2, None]), role, text))
    return rows


def test_repairs_are_the_cheapest(spark):
    rows = made_up(5, 120)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    got = {r.conv_id: r for r in summarise_repairs(repair_conversations(df)).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], r[3]))
    for conversation, group in groupby(ordered, lambda r: r[0]):
        turns = [r[1:] for r in group]
        faults = [fault_of(turns, i) for i in range(len(turns))]
        cost, audit, repaired = cheapest(turns, faults)
        row = got.pop(conversation)
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        numbers = {t[0] for t in turns} - {None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    assert not got


def test_batches_make_no_difference():
    pick = random.Random(2)
    turns = [(pick.randrange(3), i, pick.choice(["user", "assistant"]), f"{i}", None, 0) for i in range(600)]
    turns = [(*t[:5], {"user": 6, "assistant": 9}[t[2]] + pick.randrange(3)) for t in sorted(turns)]

    def run(size: int) -> list:
        repairer = Repairer()
        out = [row for i in range(0, len(turns), size) for row in repairer.repair(turns[i:i + size])]
        assert len(repairer.rows) < size + 20  # a long conversation is settled as it goes
        return out + list(repairer.finish())

    assert run(7) == run(600) == run(1)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, fault int, step int, copy int"
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, None, None, 1, 1, 1), (None, 0, "user", "Hi.", 1, 1, 1), (2, 0, "user", "x" * 2_000_000 + ".", 1, 1, 1),
            (2, 0, "user", "x" * 2_000_000 + ".", 1, 1, 1)]
    out = {r.conv_id: r for r in summarise_repairs(repair_conversations(spark.createDataFrame(rows, schema))).collect()}
    assert (out[1].audit, out[None].audit, out[2].audit, out[2].duplicate) == ("D", "KI", "KDI", 1)
