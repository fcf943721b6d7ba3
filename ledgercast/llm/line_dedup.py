"""Removal of line runs that repeat earlier text, by ranks of a suffix array over line sequences.

Every document is a sequence of line identifiers. Prefix doubling ranks its
suffixes: by their first line, then by their first 2, 4, 8 ... lines, where the
rank of a longer prefix comes from the sorted pairs of ranks of its two halves.
Suffixes that nothing else shares a prefix with drop out, so each step works on
repeated text alone.

Suffixes with a common prefix form an interval of the suffix array. Here the
intervals of interest are those whose common prefix has ``min_words`` words or
more. Each is named by its length in lines and the ranks of its first and last
2^k lines, so that an interval is one group, wherever its members lie, and its
first occurrence one minimum. A maximal repeated run is the union of the
shortest such prefixes from each of its lines forwards and backwards; all copies
but the first are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from ledgercast.llm.common import checkpointed, text_key, unused

LINES = {"doc": "long", "key": "long", "pos": "int", "line": "int", "id1": "long", "id2": "long",
         "ahead": "int", "ahead_last": "int", "back": "int", "back_first": "int"}
PLACE = ["doc", "key", "pos"]


def line_rows(text: str, min_words: int) -> list[np.ndarray]:
    """Columns ``pos`` to ``back_first`` of LINES for a text's lines that aren't blank.

    ``ahead`` and ``back`` count the lines of the shortest run of ``min_words``
    words that starts or ends with a line (0 if there is none), ``ahead_last``
    and ``back_first`` say where it ends or starts in the text.
    """
    stripped = [line.strip() for line in text.split("\n")]
    at = np.array([i for i, line in enumerate(stripped) if line], np.int32)
    ids = np.frombuffer(b"".join(xxhash.xxh3_128_digest(stripped[i]) for i in at), "<i8").reshape(-1, 2)
    until = np.cumsum([len(stripped[i].split()) for i in at], dtype=np.int64)
    before, n = np.concatenate([[0], until[:-1]]) if len(at) else until, len(at)
    last = np.searchsorted(until, before + min_words)  # the first line by which the words are reached
    first = np.searchsorted(before, until - min_words, "right") - 1
    place = np.arange(n)
    return [place, at, ids[:, 0], ids[:, 1], np.where(last < n, last - place + 1, 0), at[np.minimum(last, n - 1)],
            np.where(first >= 0, place - first + 1, 0), at[np.maximum(first, 0)]]


def document_lines(documents: DataFrame, min_words: int) -> DataFrame:
    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [line_rows(text, min_words) for text in rows.text]
            sizes = [len(x[0]) for x in found]
            columns = [np.repeat(rows.doc.to_numpy(), sizes), np.repeat(rows.key.to_numpy(), sizes),
                       *(np.concatenate(x) for x in zip(*found))]
            if found:
                yield pd.DataFrame(dict(zip(LINES, columns)))

    return documents.mapInPandas(explode, ", ".join(f"{c} {t}" for c, t in LINES.items()))


def ranked(keys: DataFrame, a: str, b: str) -> DataFrame:
    """The pairs (a, b) that occur more than once and, as ``pair_rank``, their rank in sorted order.

    Pairs are counted before they are dealt out by range, so frequent ones cost
    a row each. A rank is the sorted row's number, with gaps between partitions.
    """
    repeated = keys.groupBy(a, b).agg(F.count("*").alias("n")).where("n > 1").select(a, b)
    return checkpointed(repeated.repartitionByRange(a, b).sortWithinPartitions(a, b)
                        .withColumn("pair_rank", F.monotonically_increasing_id()))


def repeated_runs(documents: DataFrame, min_words: int) -> DataFrame:
    """First and last line of every run to delete, by document (columns doc, key, first, last); runs may overlap."""
    lines = document_lines(documents, min_words)
    lines = checkpointed(lines.join(ranked(lines, "id1", "id2"), ["id1", "id2"]).drop("id1", "id2")
                         .withColumnRenamed("pair_rank", "rank").dropDuplicates(PLACE))
    longest = max(lines.agg(F.max(F.greatest("ahead", "back"))).first()[0] or 0, 1)
    windows = lines.select("doc", "key", "pos", F.col("ahead").alias("n"), F.col("line").alias("first"),
                           F.col("ahead_last").alias("last")).union(
        lines.select("doc", "key", F.col("pos") - F.col("back") + 1, "back", "back_first", "line"))
    windows = windows.where("n > 0").dropDuplicates(["doc", "key", "pos", "n"])
    ranks, size, named = lines.select(*PLACE, "rank"), 1, None
    while size <= longest:
        ends = ranks.select("doc", "key", F.col("pos").alias("end_pos"), F.col("rank").alias("end_rank"))
        level = (windows.where(F.col("n").between(size, 2 * size - 1)).join(ranks, PLACE)
                 .withColumn("end_pos", F.col("pos") + F.col("n") - size).join(ends, ["doc", "key", "end_pos"])
                 .select(*PLACE, "n", "first", "last", "rank", "end_rank"))
        named = level if named is None else named.union(level)
        if 2 * size <= longest:
            halves = ranks.join(ranks.select("doc", "key", (F.col("pos") - size).alias("pos"), F.col("rank").alias("next")), PLACE)
            pairs = ranked(halves, "rank", "next")
            ranks = checkpointed(halves.join(pairs, ["rank", "next"]).select(*PLACE, F.col("pair_rank").alias("rank")))
            if ranks.isEmpty():
                break
        size *= 2
    name = ["n", "rank", "end_rank"]
    place = F.struct(*PLACE)
    named = checkpointed(named)
    earliest = named.groupBy(name).agg(F.min(place).alias("earliest"), F.count("*").alias("copies")).where("copies > 1")
    return named.join(earliest, name).where(place != F.col("earliest")).select("doc", "key", "first", "last")


@F.pandas_udf(ArrayType(BooleanType()))
def _deleted(runs: pd.Series) -> pd.Series:
    """For each line up to the last deleted one, whether a run covers it."""
    out = []
    for found in runs:
        edges = np.zeros(max(r["last"] for r in found) + 2, np.int64)
        np.add.at(edges, [r["first"] for r in found], 1)
        np.add.at(edges, [r["last"] + 1 for r in found], -1)
        out.append(np.cumsum(edges[:-1]) > 0)
    return pd.Series(out, dtype=object)


def _key(documents: DataFrame) -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"), text_key("text").alias("key")]


def remove_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents without line runs of ``min_words`` words or more that repeat earlier text.

    "Earlier" goes by doc_id (null first), then by line; the first copy stays
    whole. Lines are compared without white space at their ends, blank lines are
    passed over, and those inside a deleted run go with it. Column ``text``
    changes, ``removed_lines`` (replaced if there is one) counts the deleted
    lines; rows and other columns stay. Rows that are equal in doc_id and text
    are one document and fare alike. Null texts stay null, with 0 lines removed.
    """
    texts = documents.select(*_key(documents), F.coalesce("text", F.lit("")).alias("text"))
    run_doc, run_key, deleted = unused(documents, "_doc", "_key", "_deleted")
    runs = (repeated_runs(texts, min_words).groupBy("doc", "key")
            .agg(F.collect_set(F.struct("first", "last")).alias("runs"))
            .select(F.col("doc").alias(run_doc), F.col("key").alias(run_key), _deleted("runs").alias(deleted)))
    doc, key = _key(documents)
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.coalesce(F.get(deleted, i), F.lit(False)))
    found = F.col(deleted).isNotNull()
    joined = documents.join(runs, (doc == F.col(run_doc)) & (key == F.col(run_key)), "left")
    return (joined.withColumn("removed_lines", F.when(found, F.size(lines) - F.size(kept)).otherwise(0))
            .withColumn("text", F.when(found, F.array_join(kept, "\n")).otherwise(F.col("text")))
            .drop(run_doc, run_key, deleted))
