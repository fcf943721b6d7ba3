"""SentencePiece encoding and decoding of whole tables, in vectorised merge rounds.

The symbols of many words lie in one flat array. In each round every word finds
its best pair of neighbours and merges it, and words without a pair are taken
out, until none is left. Each distinct word is merged once; texts are then put
together from their words' ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgercast.llm.common import WordCache
from ledgercast.llm.packing import chunks

SPACE = "▁"  # stands for a space inside pieces
LONG_WORD = 48
NEVER = np.int64(1 << 40)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + length]``, one after the other."""
    until = np.cumsum(lengths)
    return values[np.repeat(starts - until + lengths, lengths) + np.arange(until[-1] if len(until) else 0)]


class PieceDecoder:
    """Texts of ids, as the library gives them for a BPE model with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.first_byte, n = model.piece_to_id("<0x00>"), model.get_piece_size()
        if not model.is_byte(self.first_byte):
            raise ValueError(f"{path}: not a model with byte fallback")
        plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) for i in range(n)]
        texts = [model.id_to_piece(i).replace(SPACE, " ").encode() if plain[i] else b"" for i in range(n)]
        texts[self.first_byte:self.first_byte + 256] = [bytes([b]) for b in range(256)]
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.byte_counts = np.array([len(t) for t in texts])
        self.byte_starts = np.cumsum(self.byte_counts) - self.byte_counts

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each array of ids, without the space put in front. Broken byte sequences become U+FFFD."""
        flat = np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64)
        data = gather(self.bytes, self.byte_starts[flat], self.byte_counts[flat]).tobytes()
        sizes = np.append(0, np.cumsum(self.byte_counts[flat]))
        ends = sizes[np.cumsum([len(x) for x in ids], dtype=int)].tolist()
        return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip([0, *ends], ends)]


class PieceEncoder:
    """Ids of texts, as the library gives them for the same model.

    For BPE models with byte fallback that leave texts as they are, but for a
    space put in front. Merging goes by score, then from left to right.
    """

    def __init__(self, path: str, limit: int = 100_000):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.first_byte, n, self.limit = model.piece_to_id("<0x00>"), model.get_piece_size(), limit
        if model.normalize(" ﬁ  a ") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}a{SPACE}" or not model.is_byte(self.first_byte):
            raise ValueError(f"{path}: not a model with byte fallback that keeps texts as they are")
        self.ids_of = {model.id_to_piece(i).replace(SPACE, " "): i for i in range(n)
                       if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        # letters without a piece stay below zero until the end: -1 - code point
        self.letters = -1 - np.arange(0x110000, dtype=np.int32)
        for name, i in self.ids_of.items():
            if len(name) == 1:
                self.letters[ord(name)] = i
        self.rank = np.unique([-model.get_score(i) for i in range(n)], return_inverse=True)[1]
        self._learn_pairs()
        self._forget()

    def _learn_pairs(self) -> None:
        """All pairs of pieces that make a piece, and where words can be cut without losing one."""
        pairs, rank, ids = {}, self.rank, self.ids_of
        self.in_turn = np.zeros(len(rank), bool)  # pieces after which a better pair can appear: merged one at a time
        self.neighbours = set()
        for name, whole in ids.items():
            self.neighbours.update(map("".join, zip(name, name[1:])))
            for cut in range(1, len(name)):
                left, right = ids.get(name[:cut]), ids.get(name[cut:])
                if left is not None and right is not None:
                    pairs[left * len(rank) + right] = whole
                    self.in_turn[[part for part in (left, right) if rank[part] >= rank[whole]]] = True
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        if any(a != " " and b == " " for a, b in self.neighbours):
            raise ValueError("pieces reach over the spaces between words")
        run = max((name for name in ids if not name.strip(" ")), key=len)
        # spaces rank last and fill up the longest piece from the left, so only the end of a run can touch a word
        fills = all(rank[ids[name]] == rank.max() for name in ids if not name.strip(" "))
        if not fills or self.merge_words([run * 3])[0].tolist() != [ids[run]] * 3:
            raise ValueError("runs of spaces do not fill up from the left")
        self.spaced_words = re.compile(f" ({run[1:]}(?= )| *[^ ]*)").findall

    def _forget(self) -> None:
        self.number = WordCache(self._number, 1 << 62)
        self.fresh, self.ids, self.starts = [], np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _number(self, word: str) -> int:
        self.fresh.append(word)
        return len(self.number)

    def _words(self, text: str) -> list[str]:
        """The words of a text, each without the one space that it begins with, also the first."""
        text = text.replace(SPACE, " ")
        return self.spaced_words(" " + text) if "  " in text or text[0] == " " else text.split(" ")

    def _parts(self, word: str) -> list[str]:
        """A long word, cut between letters that stand side by side in no piece."""
        parts, first = [], 0
        for i in range(1, len(word)):
            if word[i - 1:i + 1] not in self.neighbours:
                parts.append(word[first:i])
                first = i
        return [*parts, word[first:]]

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair makes, -1 if none."""
        keys = left * len(self.rank) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ids[at], -1)

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each word has."""
        symbols = self.letters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)].astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        made, rank = np.full(len(symbols), -1, np.int64), np.full(len(symbols), NEVER)
        stale, done = np.arange(len(symbols)), []
        while len(symbols):
            # look up the pairs that the last round has changed; each is kept at its left symbol
            right = np.minimum(stale + 1, len(symbols) - 1)
            found = self._pairs(symbols[stale], symbols[right])
            found[(word[stale] != word[right]) | (stale == right)] = -1
            made[stale], rank[stale] = found, np.where(found >= 0, self.rank[found], NEVER)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(begins, len(word)))
            best = np.minimum.reduceat(rank, begins)
            over = np.repeat(best == NEVER, sizes)
            done.append((word[over], symbols[over]))
            chosen = np.flatnonzero((rank == np.repeat(best, sizes)) & ~over)
            first = np.append(True, word[chosen[1:]] != word[chosen[:-1]])[:len(chosen)]
            chosen = chosen[first | ~self.in_turn[made[chosen]]]
            # of pairs that overlap, as in "aaa", take every second one from the left
            apart = np.append(True, np.diff(chosen) > 1)[:len(chosen)]
            place = np.arange(len(chosen))
            chosen = chosen[(place - np.maximum.accumulate(np.where(apart, place, 0))) % 2 == 0]
            symbols[chosen] = made[chosen]
            keep = ~over
            keep[chosen + 1] = False
            moved = np.cumsum(keep)[chosen] - 1
            symbols, word, made, rank = symbols[keep], word[keep], made[keep], rank[keep]
            stale = np.append(moved, np.maximum(moved - 1, 0))
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._with_bytes(word[order], symbols[order], len(words))

    def _with_bytes(self, word: np.ndarray, symbols: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Letters without a piece become the ids of their bytes."""
        if (symbols < 0).any():
            codes, which = np.unique(-1 - symbols[symbols < 0], return_inverse=True)
            spelled = [chr(c).encode() for c in codes]
            counts = np.ones(len(symbols), np.int64)
            counts[symbols < 0] = np.array([len(s) for s in spelled])[which]
            filled = np.repeat(symbols, counts)
            filled[filled < 0] = np.frombuffer(b"".join(spelled[i] for i in which), np.uint8) + np.int64(self.first_byte)
            word, symbols = np.repeat(word, counts), filled
        return symbols.astype(np.int32), np.bincount(word, minlength=n)

    def _learn(self) -> None:
        parts = [self._parts(" " + w) if len(w) > LONG_WORD else [" " + w] for w in self.fresh]
        ids, counts = self.merge_words([p for word in parts for p in word])
        ends = np.cumsum([len(p) for p in parts]) - 1
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(counts)[ends])
        self.ids = np.append(self.ids, ids)
        self.fresh = []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; none for an empty one."""
        if len(self.number) > self.limit:
            self._forget()
        words, ends = [], []
        for text in texts:
            words += self._words(text) if text else []
            ends.append(len(words))
        numbers = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        if self.fresh:
            self._learn()
        lengths = self.starts[numbers + 1] - self.starts[numbers]
        ids = gather(self.ids, self.starts[numbers], lengths)
        until = np.append(0, np.cumsum(lengths))[np.array(ends, int)]
        return np.split(ids, until[:-1]) if texts else []


@cache
def encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, built once in each worker."""
    return PieceEncoder(path)


@cache
def decoder(path: str) -> PieceDecoder:
    return PieceDecoder(path)


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """The ids of every document, without begin or end ids, and the text read back from them.

    Columns: doc_id, ids, decoded. A null text counts as empty, which has no ids;
    repeated rows stay, and a null doc_id stays null.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for part in chunks(rows.text):
                ids = encoder(path).encode(rows.text[part].tolist())
                yield pd.DataFrame({"doc_id": rows.doc_id[part], "ids": ids, "decoded": decoder(path).decode(ids)})

    # ids travel as text, so that null ones do not turn the others into fractions
    texts = documents.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    return (texts.mapInPandas(run, "doc_id string, ids array<int>, decoded string")
            .withColumn("doc_id", F.col("doc_id").cast(dict(documents.dtypes)["doc_id"])))


def decoded_text(ids: str | Column, path: str) -> Column:
    """The text of a column of ids; null ids count as none."""

    @pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series(decoder(path).decode(rows.tolist()), dtype=object)

    return decode(F.coalesce(F.col(ids) if isinstance(ids, str) else ids, F.array().cast("array<int>")))
