"""Harmonic packing of tokenised documents into sequences of a fixed capacity.

Lengths fall into reciprocal classes: class m holds pieces of more than
capacity / (m + 1) and at most capacity / m tokens, and each of its sequences
takes exactly m of them. A document is cut so that nearly all of it lies in
pieces that fill their class to the last token: whole sequences first, then the
largest capacity / m that still fits, and so on; what is left is so short that
its class wastes little. Workers cut and number their pieces on their own. A
running total of the workers' counts, one row for each worker and class, turns
those numbers into places in the sequences.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgercast.llm.common import WordCache, checkpointed

PIECES = {"doc_id": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long",
          "worker": "int", "kind": "int", "place": "long"}
PLAN = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
UNUSUAL = regex.compile(r"[\x00-\x08\x0e-\x1f\x7f-\x9f]")  # libraries differ on which of these are white space
CHUNK_CHARS = 1_000_000


class WordTokenizer:
    """Token ids of many texts at once, encoding each distinct word a single time.

    For byte-level tokenizers that lower-case text, cut it into words by one
    pattern and encode each word on its own. The words' ids come from the
    tokenizer's own model; texts with unusual spaces or added tokens, such as an
    end mark, go through it whole.
    """

    def __init__(self, path: str, end_id: int, limit: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        kinds = [x["type"] for x in parts["normalizer"]["normalizers"] + parts["pre_tokenizer"]["pretokenizers"]]
        if kinds != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]:
            raise ValueError(f"{path}: not a lower-casing byte-level tokenizer with a split pattern")
        self.added = [t["content"] for t in parts["added_tokens"]]
        self.words_of = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        others = [b for b in range(256) if b not in plain]
        self.byte_names = {b: 256 + i for i, b in enumerate(others)}
        self.end_id, self.limit = end_id, limit
        self._forget()

    def _forget(self) -> None:
        # the empty word, which no text holds, stands for a text's end
        self.ids, self.starts, self.fresh = np.array([self.end_id], "<u4"), np.array([0, 1]), []
        self.number = WordCache(self._number, 1 << 62)
        self.number[""] = 0

    def _number(self, word: str) -> int:
        self.fresh.append(word)
        return len(self.number)

    def _learn(self) -> None:
        encode, names, ids, ends = self.tokenizer.model.tokenize, self.byte_names, array("I"), array("q")
        for word in self.fresh:
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(names)
            ids.extend([t.id for t in encode(letters)])
            ends.append(len(ids))
        self.starts = np.append(self.starts, self.starts[-1] + np.array(ends))
        self.ids = np.append(self.ids, np.array(ids, "<u4"))
        self.fresh = []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text and ``end_id``, as little-endian 32-bit numbers."""
        if len(self.number) > self.limit:
            self._forget()
        words: list[str] = []
        ends, unusual = [], {}
        for i, text in enumerate(texts):
            if UNUSUAL.search(text) or any(token in text for token in self.added):
                unusual[i] = np.array([*self.tokenizer.encode(text, add_special_tokens=False).ids, self.end_id], "<u4")
            else:  # each letter is lower-cased by itself, also a sigma at a word's end
                words += self.words_of(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())
            words.append("")
            ends.append(len(words))
        numbers = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        if self.fresh:
            self._learn()
        first = self.starts[numbers]
        lengths = self.starts[numbers + 1] - first
        until = np.cumsum(lengths)
        ids = self.ids[np.repeat(first - until + lengths, lengths) + np.arange(until[-1] if len(until) else 0)]
        found = np.split(ids, until[np.array(ends, int) - 1][:-1]) if texts else []
        return [unusual.get(i, x) for i, x in enumerate(found)]


def chunks(texts: pd.Series, chars: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of a batch with about ``chars`` characters each, one text at least."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield slice(first, i + 1)
            first, size = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def cut_lengths(tokens: int, capacity: int, tail: int) -> list[int]:
    """Lengths of a document's pieces. Only a last one of ``tail`` tokens or fewer can fall short of its class."""
    lengths = [capacity] * (tokens // capacity)
    left = tokens % capacity
    while left > tail:
        lengths.append(capacity // -(-capacity // left))  # the largest capacity / m that fits
        left -= lengths[-1]
    return lengths + [left] * (left > 0)


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each length, longest first, each where it first fits."""
    used: list[int] = []
    at, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        s = next((s for s, n in enumerate(used) if n + lengths[i] <= capacity), len(used))
        if s == len(used):
            used.append(0)
        at[i], offsets[i] = s, used[s]
        used[s] += lengths[i]
    return at, offsets


def cut_documents(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int, tail: int) -> DataFrame:
    """Pieces of all documents, numbered by worker and class."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, worker, placed = WordTokenizer(tokenizer_path, end_id), TaskContext.get().partitionId(), {}
        for rows in batches:
            for part in chunks(rows.text):
                out: dict[str, list] = {c: [] for c in PIECES}
                for doc_id, ids in zip(rows.doc_id[part], tokenizer.encode(rows.text[part].tolist())):
                    start = 0
                    for length in cut_lengths(len(ids), capacity, tail):
                        kind = capacity // length
                        place = placed[kind] = placed.get(kind, -1) + 1
                        row = (doc_id, start, length, zlib.crc32(ids[start:start + length]), len(ids), worker, kind, place)
                        for column, value in zip(out.values(), row):
                            column.append(value)
                        start += length
                yield pd.DataFrame(out).astype({"doc_id": "Int64"})

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, ", ".join(f"{c} {t}" for c, t in PIECES.items()))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   tail: int = 64) -> DataFrame:
    """The packing plan: one row for each piece of a document, with its place.

    Columns: doc_id, start, length (the piece, in tokens of its document),
    ids_crc32 (checksum of its ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset (where it lies, without gaps). Every token lies in
    exactly one piece. Null texts count as empty and hold the end token alone;
    repeated rows are packed each on their own; a null doc_id stays null.
    """
    pieces = checkpointed(cut_documents(documents, tokenizer_path, capacity, end_id, tail))
    counts = pieces.groupBy("kind", "worker").agg(F.count("*").alias("n"))
    by_kind = Window.partitionBy("kind")
    before = by_kind.orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.select("kind", "worker", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
                           F.sum("n").over(by_kind).alias("total"))
    number = F.col("first") + F.col("place")
    full = number < F.col("total") - F.col("total") % F.col("kind")
    placed = (pieces.join(totals, ["kind", "worker"]).withColumn("full", full)
              .withColumn("sequence_id", F.floor(number / F.col("kind")) * (capacity + 1) + F.col("kind")))
    within = Window.partitionBy("sequence_id").orderBy("worker", "place")
    offset = F.sum("length").over(within) - F.col("length")
    packed = placed.where("full").withColumn("offset", offset).select(PLAN)

    def fit_rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True)
        at, offsets = first_fit(rows.length.tolist(), capacity)
        yield rows.assign(sequence_id=np.array(at, np.int64) * (capacity + 1), offset=np.array(offsets, np.int64))[PLAN]

    # fewer than m pieces of each class m miss a full sequence: some thousands at most, whatever the input
    rest = placed.where(~F.col("full")).select(PLAN[:-2]).repartition(1)
    types = {**PIECES, "sequence_id": "long", "offset": "long"}
    return packed.unionByName(rest.mapInPandas(fit_rest, ", ".join(f"{c} {types[c]}" for c in PLAN)))
