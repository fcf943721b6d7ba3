"""Benchmark decontamination by templates: questions are found again when their numbers and names have changed.

Numbers, names and units become typed placeholders; what is left of a text is a
sequence of template words. Every window of template words of the benchmark is
hashed, and documents are probed with their own windows. Where windows meet, the
values behind the placeholders are compared: they may differ, but each value of
the benchmark item must stand for the same value throughout the passage. Windows
that hold another value in its place don't count; the others do.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.common import WordCache

NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:%|st|nd|rd|th)?")
NUMBER_WORDS = frozenset("one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty "
                         "hundred thousand million".split())
UNITS = frozenset("mm cm m km in ft yd mi mg g kg t lb oz ml l s min h hr ms hz khz mhz w kw v j kj n pa c f k "
                  "metres meters metre meter miles mile inches inch feet foot yards grams gram kilograms litres liters "
                  "seconds second minutes minute hours hour days day weeks week months month years year dollars dollar "
                  "euros euro cents cent pounds pound degrees percent".split())
#: Words that open sentences and are no names.
OPENERS = frozenset("a after all also an and any are as at before both but by can could did do does during each every few find for "
                    "from given had has have he her his how i if in is it its let many more most my no not of on or our out over "
                    "she should since so some such than that the their then there these they this those through to under until "
                    "use was we were what when where which while who whose why will with would you your".split())
EDGES = ".,;:!?\"'()[]{}<>*_-–—…“”‘’«»"
#: The low bits of a word's code: it may be a name; it ends a sentence. Placeholders have codes of their own.
CAPITAL, STOP, FLAGS = 1, 2, 3
NAME, VALUE, UNIT = 4, 8, 12
FACTOR = 0x9E3779B97F4A7C15


def word_code(word: str) -> int:
    """64-bit code of a word in a template; only the flags (0 or STOP) for one without letters and digits."""
    core = word.strip(EDGES)
    stop = STOP if word.rstrip("\"')]”’»")[-1:] in (".", "!", "?", ":") else 0
    lower = core.lower()
    if not core:
        return stop
    if NUMBER.fullmatch(core) or lower in NUMBER_WORDS:
        return VALUE | stop
    if lower in UNITS and core == lower:
        return UNIT | stop
    capital = CAPITAL if core[0].isupper() and core[1:] == lower[1:] and len(core) > 1 and lower not in OPENERS else 0
    return (xxhash.xxh64_intdigest(lower) | 16) & ~FLAGS | capital | stop


def template(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Template words and the places of their words. ``starts`` are the places at which texts begin.

    A capitalised word is a name, unless it is one of the OPENERS. Names that follow
    each other within a sentence are one.
    """
    words = codes & ~np.uint64(FLAGS)
    words = np.where(codes & CAPITAL > 0, np.uint64(NAME), words)
    goes_on = np.zeros(len(codes), bool)
    goes_on[1:] = (words[1:] == NAME) & (words[:-1] == NAME) & (codes[:-1] & STOP == 0)
    goes_on[starts[starts < len(codes)]] = False
    kept = np.flatnonzero((words > 0) & ~goes_on)
    return words[kept], kept


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """A hash of every ``window`` words that follow each other."""
    hashes = np.zeros(max(0, len(words) - window + 1), np.uint64)
    for i in range(window if len(hashes) else 0):
        hashes = (hashes ^ words[i:i + len(hashes)]) * np.uint64(FACTOR)
        hashes ^= hashes >> np.uint64(29)
    return hashes


@dataclass(frozen=True)
class BenchmarkIndex:
    """Sorted window hashes of some benchmark items, each with its item and place; and the items' words."""

    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    item_ids: list
    words: list[list[str]]
    window: int
    short: dict[int, dict[int, list[tuple[int, list[str]]]]]  # items below a window, by number of words and hash

    @staticmethod
    def build(item_ids: list, texts: list[str], window: int) -> BenchmarkIndex:
        words, found, short = [], [], defaultdict(lambda: defaultdict(list))
        for n, text in enumerate(texts):
            split = text.split()
            codes = np.array([word_code(w) for w in split], np.uint64)
            plain = codes & ~np.uint64(FLAGS)
            said = [split[i].strip(EDGES).lower() for i in np.flatnonzero(plain)]
            template_words, places = template(codes, np.zeros(1, int))
            words.append([split[i].strip(EDGES).lower() for i in places])
            hashes = window_hashes(template_words, window)
            if said and not len(hashes):
                short[len(said)][int(window_hashes(plain[plain > 0], len(said))[0])].append((n, said))
            found.append((hashes, np.full(len(hashes), n), np.arange(len(hashes))))
        hashes, items, places = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.uint64) for i in range(3))
        order = np.argsort(hashes, kind="stable")
        return BenchmarkIndex(hashes[order], items[order], places[order], item_ids, words, window, short)

    def matches(self, texts: list[str], code_of: WordCache, min_share: float) -> list[list[dict]]:
        """Of each text, the items found in it, each with the share of its windows, and whether values differ."""
        split = [text.split() for text in texts]
        sizes = np.array([len(s) for s in split], int)
        ends = np.cumsum(sizes)
        flat = [w for s in split for w in s]
        codes = np.fromiter(map(code_of.__getitem__, flat), np.uint64, len(flat))
        words, places = template(codes, ends - sizes)
        hashes = window_hashes(words, self.window)
        first = np.searchsorted(self.hashes, hashes)
        hits = np.flatnonzero(self.hashes[np.minimum(first, len(self.hashes) - 1)] == hashes) if len(self.hashes) else []
        text_of = np.searchsorted(ends, places, "right")
        lines: dict[tuple[int, int, int], list[int]] = defaultdict(list)  # places in the item by text, item and shift
        for at in hits:
            if text_of[at] == text_of[at + self.window - 1]:
                for entry in range(first[at], np.searchsorted(self.hashes, hashes[at], "right")):
                    lines[text_of[at], self.items[entry], at - self.places[entry]].append(self.places[entry])
        covered: dict[tuple[int, int], set[int]] = defaultdict(set)
        changed: set[tuple[int, int]] = set()
        for (text, item, shift), found in lines.items():
            held = Counter(i for start in found for i in range(start, start + self.window))
            slots = {i: (int(words[i + shift]), self.words[item][i], flat[places[i + shift]].strip(EDGES).lower())
                     for i in held if words[i + shift] <= UNIT}
            votes: dict[tuple[int, str], Counter] = defaultdict(Counter)
            for i, (kind, value, other) in slots.items():
                votes[kind, value][other] += held[i]
            # each value stands for the one that most windows hold in its place, if in doubt for itself
            stands = {key: max(n, key=lambda other: (n[other], other == key[1])) for key, n in votes.items()}
            clashes = {i for i, (kind, value, other) in slots.items() if stands[kind, value] != other}
            kept = [start for start in found if clashes.isdisjoint(range(start, start + self.window))]
            if kept:
                covered[text, item].update(kept)
                if any(slots[i][1] != slots[i][2] for start in kept for i in range(start, start + self.window) if i in slots):
                    changed.add((text, item))
        out: list[list[dict]] = [[] for _ in texts]
        for text, item in sorted(self._short_items(flat, codes, ends)):
            out[text].append({"item_id": self.item_ids[item], "share": 1.0, "changed": False})
        for (text, item), found in sorted(covered.items()):
            share = len(found) / (len(self.words[item]) - self.window + 1)
            if share >= min_share:
                out[text].append({"item_id": self.item_ids[item], "share": share, "changed": (text, item) in changed})
        return out


    def _short_items(self, flat: list[str], codes: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """Texts and items below a window that stand in them word for word, from a sentence's begin to a sentence's end."""
        found, plain = set(), codes & ~np.uint64(FLAGS)
        places = np.flatnonzero(plain)
        text_of = np.searchsorted(ends, places, "right")
        last = np.append(text_of[1:] != text_of[:-1], True)[:len(places)] | (codes[places] & STOP > 0)
        first = np.append(True, last[:-1])[:len(places)]
        for n, items in self.short.items():
            hashes = window_hashes(plain[places], n)
            whole = first[:len(hashes)] & last[n - 1:] & (text_of[:len(hashes)] == text_of[n - 1:])
            for at in np.flatnonzero(whole & np.isin(hashes, np.array(list(items), np.uint64))):
                said = [flat[i].strip(EDGES).lower() for i in places[at:at + n]]
                found.update((int(text_of[at]), item) for item, words in items[int(hashes[at])] if words == said)
        return found


def benchmark_indexes(benchmark: DataFrame, window: int = 8, block_chars: int = 32_000_000) -> Iterator[BenchmarkIndex]:
    """Indexes of the whole benchmark, each over at most about ``block_chars`` characters of items.

    Texts given twice under one id count once. Items of fewer than ``window``
    words match only word for word and as whole sentences. Null texts match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("text").isNotNull()).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield BenchmarkIndex.build([r.item_id for r in rows], [r.text for r in rows], window)


def leaked_items(text: str | Column, index: BenchmarkIndex, min_share: float = 0.5) -> Column:
    """Array of (item_id, share, changed): the items of which a text holds ``min_share`` of the windows or more.

    ``changed`` says that values behind placeholders differ. Null and empty texts hold none.
    """

    @F.pandas_udf("array<struct<item_id: long, share: double, changed: boolean>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        code_of = WordCache(word_code)
        for texts in batches:
            out: list[list[dict]] = []
            for first in range(0, len(texts), 512):
                out += index.matches([t or "" for t in texts.iloc[first:first + 512]], code_of, min_share)
            yield pd.Series(out, dtype=object)

    return find(text)


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 8, min_share: float = 0.5) -> DataFrame:
    """One row (doc_id, item_id, share, changed) for each benchmark item that a document holds.

    Documents without a leak have no row; repeated rows have theirs each.
    """
    found = None
    for index in benchmark_indexes(benchmark, window):
        part = (documents.select("doc_id", leaked_items("text", index, min_share).alias("leaks"))
                .select("doc_id", F.inline("leaks")))
        found = part if found is None else found.union(part)
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 8, min_share: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark item, all their columns unchanged."""
    for index in benchmark_indexes(benchmark, window):
        documents = documents.where(F.size(leaked_items("text", index, min_share)) == 0)
    return documents
