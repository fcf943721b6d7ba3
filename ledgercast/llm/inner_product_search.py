"""Exact top-k search by inner product over norm-sorted blocks of vectors.

Candidates are dealt into blocks by descending length. All vectors are rotated
onto the singular vectors of the candidates, so that the first coordinates carry
most of each product. A product is then at most the partial sum over those
coordinates plus the product of the two remaining lengths (Cauchy-Schwarz).
Whatever cannot reach a query's k-th best score so far is skipped; the rest is
scored exactly in integers. The longest candidates are searched first, for every
query, and set the bar for all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.common import checkpointed

CHUNK = 2048
HITS = "query_id long, query_key long, vec_id long, score long"


def scaled_integers(vector: str, scale: int = 1024) -> Column:
    """``floor(scale * x)`` for each component x; null for a vector that is null, empty or holds a null or non-finite x."""
    x = F.col(vector).cast("array<double>")
    fit = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(x) > 0)
    return F.when(fit, F.transform(x, lambda v: F.floor(v * scale)))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: by floating-point units where these are exact, else by integer ones."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def rotations(vectors: DataFrame) -> dict[int, tuple[np.ndarray, int]]:
    """By vector size: the right singular vectors (largest first) and the number of vectors.

    Tasks add up d x d products; only their sums reach Spark's driver.
    """
    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for d, group in rows.groupby(rows.v.map(len)):
                x = _matrix(group.v).astype(np.float64)
                sums[d] = sums.get(d, 0) + np.vstack([x.T @ x, np.full((1, d), len(x))])
        for d, total in sums.items():
            yield pd.DataFrame({"d": d, "i": range(d + 1), "row": list(total)})

    cells = (vectors.select("v").mapInPandas(gram, "d int, i int, row array<double>")
             .select("d", "i", F.posexplode("row").alias("j", "x")).groupBy("d", "i", "j").agg(F.sum("x").alias("x"))
             .toPandas())
    found = {}
    for d, group in cells.groupby("d"):
        total = np.zeros((d + 1, d))
        total[group.i, group.j] = group.x
        found[int(d)] = (np.linalg.eigh(total[:d])[1][:, ::-1], int(total[d, 0]))
    return found


def top_in_block(queries: pd.DataFrame, block: pd.DataFrame, rotation: np.ndarray, k: int) -> pd.DataFrame:
    """The k best candidates of one block for each query (columns query_id, query_key, v, bar).

    Only scores of at least ``bar``, which other candidates have reached already, are of use.
    """
    block = block.sort_values("norm", ascending=False, kind="stable")
    a, b, ids = _matrix(queries.v), _matrix(block.v), block.vec_id.to_numpy()
    own, bars = queries.query_id.to_numpy(), queries.bar.to_numpy(np.float64).copy()
    head = max(1, math.ceil(a.shape[1] / 4))
    ra, rb = a @ rotation, b @ rotation
    rest_a, rest_b = (np.sqrt((x[:, head:] ** 2).sum(axis=1)) for x in (ra, rb))
    slack = 1e-9 * np.sqrt((ra**2).sum(axis=1)) * (float(block.norm.iloc[0]) + 1) + 1e-6
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(a)
    for start in range(0, len(b), CHUNK):
        part = slice(start, start + CHUNK)
        bound = ra[:, :head] @ rb[part, :head].T + np.outer(rest_a, rest_b[part]) + slack[:, None]
        open_ = bound >= bars[:, None]
        rows, columns = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
        if not len(rows):
            continue
        scores, found = _products(a[rows], b[part][columns]), ids[part][columns]
        for r, row in zip(rows, scores):
            hit = (row >= bars[r]) & (found != own[r])
            s, v = np.append(best[r][0], row[hit]), np.append(best[r][1], found[hit])
            if len(s) > k:
                order = np.lexsort((v, -s))[:k]
                s, v = s[order], v[order]
                bars[r] = max(bars[r], s[-1])
            best[r] = (s, v)
    sizes = [len(s) for s, _ in best]
    return pd.DataFrame({"query_id": np.repeat(own, sizes), "query_key": np.repeat(queries.query_key.to_numpy(), sizes),
                         "vec_id": np.concatenate([v for _, v in best]), "score": np.concatenate([s for s, _ in best])})


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = 16384,
                       query_rows: int = 4096) -> DataFrame:
    """Each query's k best candidates as (query_id, rank, vec_id, score), ties to the smaller vec_id.

    Both tables have ``vec_id`` and ``v``, an array of integers; rows where
    either is null take no part. A query meets the candidates with as many
    components, but for those with its own vec_id. A candidate given twice
    counts twice, a query given twice once. Scores must fit in 64 bits.
    """
    usable = F.col("vec_id").isNotNull() & F.col("v").isNotNull()
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    vectors = candidates.select("vec_id", "v").where(usable).withColumn("norm", F.sqrt(norm))
    asked = (queries.select(F.col("vec_id").alias("query_id"), "v").where(F.col("vec_id").isNotNull() & F.col("v").isNotNull())
             .withColumn("query_key", F.xxhash64("v")).dropDuplicates(["query_id", "query_key"]))
    turned = rotations(vectors)
    found = None
    for d, (rotation, rows) in sorted(turned.items()):
        part = _search(asked.where(F.size("v") == d), vectors.where(F.size("v") == d), rotation, rows, k, block_rows, query_rows)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = queries.sparkSession.createDataFrame([], HITS)
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(asked: DataFrame, vectors: DataFrame, rotation: np.ndarray, rows: int, k: int, block_rows: int,
            query_rows: int) -> DataFrame:
    blocks = max(1, math.ceil(rows / block_rows))
    head = vectors.orderBy(F.desc("norm"), "vec_id").limit(CHUNK).toPandas()  # a fixed number of rows

    def set_bar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = top_in_block(batch.assign(bar=-np.inf), head, rotation, k)
                lowest = found.groupby(["query_id", "query_key"]).score.agg(["size", "min"])
                bars = lowest["min"].where(lowest["size"] >= k, -np.inf).astype("float64").rename("bar")
                yield batch.join(bars, on=["query_id", "query_key"]).fillna({"bar": -np.inf})

    barred = checkpointed(asked.mapInPandas(set_bar, "query_id long, v array<long>, query_key long, bar double"))
    query_blocks = max(1, math.ceil(barred.count() / query_rows))
    dealt = (vectors.repartitionByRange(blocks, F.desc("norm"), "vec_id").withColumn("block", F.spark_partition_id())
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    sent = (barred.withColumn("part", F.pmod(F.xxhash64("query_id", "query_key"), F.lit(query_blocks)).cast("int"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "query_key", "vec_id", "score")})
        return top_in_block(left, right, rotation, k)

    return sent.groupBy("block", "part").cogroup(dealt.groupBy("block", "part")).applyInPandas(search, HITS)
