"""Helpers shared by the text operators: word caches, document keys and labelled samples."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class WordCache(dict):
    """Remembers what a function returns for a word; forgets all once it holds ``limit`` words."""

    def __init__(self, compute: Callable, limit: int = 150_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value


def use_checkpoints(spark: SparkSession) -> None:
    """Let ``checkpoint()`` write to the shared folder in ``spark.checkpoint.dir``.

    Only where neither that setting nor a checkpoint folder exists, as in a
    local session, is a new local folder taken.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="ledgercast-checkpoints-"))


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder, so that a lost executor costs no rerun."""
    use_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)


def text_key(text: str | Column = "text") -> Column:
    """A 64-bit hash of a text. With the document's id it tells rows apart that share an id."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` labelled documents of each class, as (text, label, weight).

    The documents with the smallest hashes of their ids are taken, so a rerun
    takes the same ones. ``weight`` restores the share that the class has
    among all labelled documents. Labels other than 0 and 1 and null ids are
    left out; where a document has both labels, 1 holds.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    known = checkpointed(known)
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for value in (0, 1):
        part = (known.where(F.col("label") == value)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
                .withColumn("weight", F.lit(sizes.get(value, 0) / max(1, min(per_class, sizes.get(value, 0))))))
        chosen = part if chosen is None else chosen.union(part)
    # at most 2 * per_class rows of three numbers, so the broadcast is bounded
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label", "weight"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The given column names, lengthened where the table has columns of these names."""
    out = []
    for name in names:
        while name.lower() in (c.lower() for c in df.columns):
            name += "_"
        out.append(name)
    return out
