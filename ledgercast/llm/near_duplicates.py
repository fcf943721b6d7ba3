"""Near-duplicate groups by weighted MinHash over TF-IDF shingles.

A text is a set of shingles of five words, each weighted by how often it stands
in the text times its inverse document frequency. Improved consistent weighted
sampling draws samples from that set such that two texts draw the same one with
a probability equal to their weighted Jaccard similarity. Samples are put
together in bands; texts that agree on a band are candidates. Candidates are
checked on their whole texts, and links of enough similarity join groups.

Document frequencies are counted over all documents, for 2^20 hashed classes of
shingles, and rounded inverse frequencies make all weights small integers. The
draws of a shingle then come from tables made once.

Equal texts are one node from the start. The members of a small bucket are
compared with each other, those of a large one with its most central member,
which joins most of them. What is then still apart in a large bucket is joined
on its rarest shingles: two texts of enough similarity share one of these, so
no pair is lost.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.common import checkpointed, text_key, unused

SHINGLE = 5
CLASS_BITS, SLICE_BITS = 20, 12
BANDS, ROWS = 14, 4
DRAW_BITS, TABLE_WEIGHTS = 16, 48
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Buckets of up to so many members are compared in full, larger ones through a central member and rare shingles.
SMALL_BUCKET = 8
#: Bytes of words in lower-cased UTF-8: ASCII letters and digits, and all parts of other letters.
WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


class Powers:
    """Powers of an odd base modulo 2^64 and their inverses, as many as the longest text so far has bytes."""

    base, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << n.bit_length()
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(size - 1, x, np.uint64))) for x in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


POWERS = Powers()


def shingles(text: str | None) -> np.ndarray:
    """64-bit codes of all shingles in text order. A text of fewer than five words has one; one without words none.

    Case, white space and ASCII punctuation don't count. A word's code is a
    difference of two running sums over the text's bytes, moved to the origin.
    """
    data = np.frombuffer((text or "").lower().encode(), np.uint8)
    edges = np.flatnonzero(np.diff(WORD_BYTES[data].view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    first, last = edges[::2], edges[1::2]
    up, down = POWERS.first(len(data))
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * up))
    words = (sums[last] - sums[first]) * down[first]
    words ^= words >> np.uint64(29)
    size = min(SHINGLE, len(words))
    codes = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        codes = (codes ^ words[i:i + len(codes)]) * FACTOR
        codes ^= codes >> np.uint64(32)
    return codes


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Weight class of shingles: the rounded inverse document frequency, 1 at least, of each hashed class.

    Tasks count into arrays of a fixed size; slices of these are added up in two steps.
    """
    pieces, width = 1 << (CLASS_BITS - SLICE_BITS), 1 << SLICE_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, n = np.zeros(1 << CLASS_BITS, np.int64), 0
        for rows in batches:
            for text in rows.text:
                totals[np.unique(shingles(text) >> np.uint64(64 - CLASS_BITS))] += 1
            n += len(rows)
        if n:
            yield pd.DataFrame({"slice": range(pieces), "part": TaskContext.get().partitionId() // 64, "n": n,
                                "counts": [x.tobytes() for x in totals.reshape(pieces, width)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(x, np.int64) for x in rows.counts)
        return pd.DataFrame({"slice": rows.slice[:1], "part": 0, "n": rows.n.sum(), "counts": [counts.tobytes()]})

    schema = "slice int, part int, n long, counts binary"
    counted = texts.select("text").mapInPandas(count, schema)
    rows = (counted.groupBy("slice", "part").applyInPandas(add, schema).groupBy("slice").applyInPandas(add, schema)
            .toPandas().sort_values("slice"))
    if rows.empty:
        return np.ones(1 << CLASS_BITS, np.uint8)
    counts = np.concatenate([np.frombuffer(x, np.int64) for x in rows.counts])
    return np.clip(np.rint(np.log((rows.n.iloc[0] + 1) / (counts + 1))), 1, 40).astype(np.uint8)


def weighted_shingles(text: str | None, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes, ascending, and their integer weights."""
    codes, counts = np.unique(shingles(text), return_counts=True)
    return codes, counts * classes[codes >> np.uint64(64 - CLASS_BITS)]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(a[1].sum() + b[1].sum() - shared, 1))


class WeightedSampler:
    """Improved consistent weighted sampling with integer weights.

    For each sample, a shingle has random numbers r and c (both Gamma(2, 1)) and
    b (uniform); for weight w these give the level t = floor(ln w / r + b) and
    the rank ln c - r (t - b) - r, whose least value is drawn together with t.
    """

    def __init__(self, seed: int = 1):
        random, size = np.random.default_rng(seed), 1 << DRAW_BITS
        self.r, self.ln_c = random.gamma(2, 1, size), np.log(random.gamma(2, 1, size))
        self.b = random.random(size)
        self.mixers = random.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        self.ranks = np.stack([self.draw(w, slice(None))[0] for w in range(1, TABLE_WEIGHTS + 1)]).astype(np.float32).ravel()

    def draw(self, weight, at) -> tuple[np.ndarray, np.ndarray]:
        level = np.floor(np.log(weight) / self.r[at] + self.b[at])
        return self.ln_c[at] - self.r[at] * (level - self.b[at] + 1), level

    def bands(self, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit code for each band of samples."""
        best, place = np.full(len(self.mixers), np.inf), np.zeros(len(self.mixers), np.int64)
        for first in range(0, len(codes), 4096):
            part = slice(first, first + 4096)
            at = ((codes[part] * self.mixers[:, None]) >> np.uint64(64 - DRAW_BITS)).astype(np.int64)
            small = np.minimum(weights[part], TABLE_WEIGHTS)
            ranks = self.ranks[at + ((small - 1) << DRAW_BITS)]
            for i in np.flatnonzero(weights[part] > TABLE_WEIGHTS):
                ranks[:, i] = self.draw(weights[first + i], at[:, i])[0]
            least = ranks.argmin(axis=1)
            values = ranks[np.arange(len(least)), least]
            better = values < best
            best[better], place[better] = values[better], first + least[better]
        at = ((codes[place] * self.mixers) >> np.uint64(64 - DRAW_BITS)).astype(np.int64)
        samples = codes[place] + self.draw(weights[place], at)[1].astype(np.int64).astype(np.uint64) * FACTOR
        out = np.arange(1, BANDS + 1, dtype=np.uint64)
        for row in samples.reshape(BANDS, ROWS).T:
            out = (out ^ row) * FACTOR
            out ^= out >> np.uint64(32)
        return out.view(np.int64)


def signatures(texts: DataFrame, classes: np.ndarray) -> DataFrame:
    """Node and bands of each document. The node is a 128-bit digest of its shingles; null without any."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = WeightedSampler()
        for rows in batches:
            nodes, bands = [], []
            for text in rows.text:
                codes = shingles(text)
                nodes.append(xxhash.xxh3_128_digest(codes.tobytes()) if len(codes) else None)
                codes, counts = np.unique(codes, return_counts=True)
                weights = counts * classes[codes >> np.uint64(64 - CLASS_BITS)]
                bands.append(sampler.bands(codes, weights) if len(codes) else None)
            yield pd.DataFrame({"doc_id": rows.doc_id, "key": rows.key, "node": nodes, "bands": bands}).astype({"doc_id": "Int64"})

    return texts.mapInPandas(sign, "doc_id long, key long, node binary, bands array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, classes: np.ndarray, similarity: float) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar enough. ``texts`` has node and text."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = OrderedDict()

        def weighted(node: bytes, text: str) -> tuple[np.ndarray, np.ndarray]:
            if node not in seen:
                seen[node] = weighted_shingles(text, classes)
                if len(seen) > 16:
                    seen.popitem(last=False)
            seen.move_to_end(node)
            return seen[node]

        for rows in batches:
            fits = [weighted_jaccard(weighted(a, s), weighted(b, t)) >= similarity
                    for a, s, b, t in zip(rows.a, rows.a_text, rows.b, rows.b_text)]
            yield rows.loc[fits, ["a", "b"]]

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("a_text"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("b_text"))
    return (pairs.join(second, "b").join(first, "a").select("a", "b", "a_text", "b_text")
            .mapInPandas(check, "a binary, b binary"))


def connected(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b) the least node that it is connected with, as (node, root).

    Every step links each node's neighbours to the least of them, first the
    larger ones, then the smaller; the links end as stars around the roots.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        links = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .where("a != b").distinct())
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = checkpointed(links.join(least, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                           F.col("root").alias("b")).where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def ordered_pairs(one: str, other: str) -> list[Column]:
    return [F.greatest(one, other).alias("a"), F.least(one, other).alias("b")]


def small_bucket_pairs(members: DataFrame) -> DataFrame:
    """All pairs (a, b) of members (bucket, size, node) of small buckets."""
    small = members.where(F.col("size") <= SMALL_BUCKET)
    others = small.select("bucket", F.col("node").alias("other"))
    return small.join(others, "bucket").where("node < other").select(*ordered_pairs("node", "other")).distinct()


def central_pairs(large: DataFrame) -> DataFrame:
    """Pairs (a, b) of each member (bucket, node, score) and the most central member of its bucket.

    The score is the number of texts met over all bands. It is highest for the
    text that the others were copied from, which is like many of them even
    where they are less like each other.
    """
    centres = large.groupBy("bucket").agg(F.max_by("node", F.struct("score", "node")).alias("centre"))
    return large.join(centres, "bucket").where("node != centre").select(*ordered_pairs("node", "centre")).distinct()


def rare_shingles(texts: DataFrame, classes: np.ndarray, similarity: float) -> DataFrame:
    """The rarest shingles of each text (node, root, text), as many as a similar text must share one of.

    All texts sort their shingles in one order, rare ones first. ``size`` is the
    weight of the whole text and ``rest`` that of the shingles from this one on.
    Two texts share no more than the lesser ``rest`` of their first common
    shingle. ``short`` marks the shingles that are enough for the smaller text.
    """
    least, least_of_smaller = similarity - 1e-9, 2 * similarity / (1 + similarity) - 1e-9

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = []
            for node, root, text in zip(rows.node, rows.root, rows.text):
                codes, weights = weighted_shingles(text, classes)
                order = np.lexsort((codes, -classes[codes >> np.uint64(64 - CLASS_BITS)].astype(int)))
                size, rest = weights.sum(), weights[order][::-1].cumsum()[::-1]
                n = np.count_nonzero(rest >= least * size)
                parts.append(pd.DataFrame({"node": node, "root": root, "code": codes[order[:n]].view(np.int64), "size": size,
                                           "rest": rest[:n], "short": rest[:n] >= least_of_smaller * size}))
            if parts:
                yield pd.concat(parts)

    return texts.select("node", "root", "text").mapInPandas(
        rarest, "node binary, root binary, code long, size long, rest long, short boolean")


def pairs_by_rare_shingles(rare: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts with different roots that can be similar, among them all that are.

    Most texts with a shingle may have one root already. They are matched with
    the others only, not with each other.
    """
    mains = (rare.groupBy("code", "root").agg(F.count("*").alias("n"))
             .groupBy("code").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots"))
             .where("roots > 1").select("code", "main"))
    shared = checkpointed(rare.join(mains, "code").withColumn("in_main", F.col("root") == F.col("main")).drop("main"))
    partners = F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    smaller = shared.where("short").select("code", "node", "root", "size", "rest", F.explode(partners).alias("in_main"))
    larger = shared.select("code", "in_main", *(F.col(c).alias(f"other_{c}") for c in ("node", "root", "size", "rest")))
    fits = (F.least("rest", "other_rest") * (1 + similarity) >= (F.col("size") + F.col("other_size")) * (similarity - 1e-9))
    smaller_first = (F.col("size") < F.col("other_size")) | ((F.col("size") == F.col("other_size")) & (F.col("node") < F.col("other_node")))
    return (smaller.join(larger, ["code", "in_main"]).where((F.col("root") != F.col("other_root")) & smaller_first & fits)
            .select(*ordered_pairs("node", "other_node")).distinct())


def grouped_texts(documents: DataFrame, similarity: float) -> DataFrame:
    """One row for each document: doc_id, key (hash of its text) and root, the same for a group; null for texts without words."""
    texts = documents.select(F.col("doc_id").cast("long"), text_key("text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    classes = document_frequencies(texts)
    signed = checkpointed(signatures(texts, classes))
    nodes = (signed.where(F.col("node").isNotNull())
             .groupBy("node").agg(F.any_value("bands").alias("bands"), F.min(F.struct("doc_id", "key")).alias("home")))
    spread = nodes.select("node", "home", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = checkpointed(spread.join(shared, "bucket"))
    home = members.select("node", F.col("home.doc_id").alias("home_id"), F.col("home.key").alias("key")).distinct()
    candidates = checkpointed(texts.join(home, (texts.doc_id.eqNullSafe(home.home_id)) & (texts.key == home.key))
                              .select("node", "text").dropDuplicates(["node"]))
    met = members.groupBy("node").agg(F.sum("size").alias("score"))
    large = checkpointed(members.where(F.col("size") > SMALL_BUCKET).join(met, "node").select("bucket", "node", "score"))
    tested = checkpointed(small_bucket_pairs(members).union(central_pairs(large)).distinct())
    links = checkpointed(similar_pairs(tested, candidates, classes, similarity))
    roots = connected(links)
    placed = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = placed.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    open_texts = placed.join(apart, "bucket", "left_semi").select("node", "root").distinct().join(candidates, "node")
    rare = checkpointed(rare_shingles(open_texts, classes, similarity))
    pairs = checkpointed(pairs_by_rare_shingles(rare, similarity).join(tested, ["a", "b"], "left_anti"))
    found = checkpointed(similar_pairs(pairs, candidates, classes, similarity))
    if not found.isEmpty():
        roots = connected(links.union(found))
    return signed.join(roots, "node", "left").select("doc_id", "key", F.coalesce("root", "node").alias("root"))


def near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row for each document: doc_id, key (hash of its text) and class_id.

    ``class_id`` is the least doc_id of the group, the document's own if it is
    like no other. Texts without words are like no other. Repeated rows have a
    row each and share a group; null doc_ids take part, and a group of only
    such documents has a null class_id.
    """
    grouped = grouped_texts(documents, similarity)
    least = grouped.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "root", "left").select(
        "doc_id", "key", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("class_id"))


def one_of_each(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents but for near duplicates: of each group the one with the least doc_id stays.

    Texts without words all stay. Of rows that share that doc_id, repeated or
    with texts that are near duplicates, one stays.
    Columns are unchanged.
    """
    grouped = grouped_texts(documents, similarity)
    place, every, number = unused(documents, "_row", "_all", "_number")
    row = F.struct("doc_id", "key").alias(place)
    first = F.min_by(F.struct("doc_id", "key"), F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias(place)
    kept = (grouped.where(F.col("root").isNotNull()).groupBy("root").agg(first).select(place, F.lit(False).alias(every))
            .union(grouped.where(F.col("root").isNull()).select(row, F.lit(True)).distinct()))
    keyed = documents.withColumn(place, F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_key("text").alias("key")))
    copies = F.row_number().over(Window.partitionBy(place).orderBy(place))
    return (keyed.join(kept, place).withColumn(number, copies).where(F.col(every) | (F.col(number) == 1))
            .select(documents.columns))
