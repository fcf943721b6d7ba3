"""K-means over integer vectors that skips vectors whose centroid can't have changed.

Every vector keeps a lower bound on its distance to all centroids but its own.
When centroids move, a bound need not give way by the full drift: the vectors of a
cluster lie in a sphere, and seen from the middle of another centroid's way that
sphere covers a limited angle, so the centroid comes closer to them by the drift
times the cosine of the least angle at most. Only vectors whose own centroid is
not below their bound are compared with all centroids, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.common import checkpointed

BLOCK_ROWS = 4096
BLOCKS = "ids binary, kind string, matrix binary, cluster binary, lower binary"
TOTALS = ["sums", "counts", "inertia", "farthest"]
EXACT = 2 ** 53  # whole numbers up to here are exact in doubles
MARGIN = 1e-9  # covers the rounding of distances and bounds


@dataclass
class Clustering:
    """Each vector's cluster and squared distance, and for each cluster its centroid and the sum of its distances."""

    assigned: DataFrame
    centroids: np.ndarray
    inertia: list[int]


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to all centroids."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    if 4 * vectors.shape[1] * int(largest) ** 2 < EXACT:
        vectors, centroids = vectors.astype(float), centroids.astype(float)
    squares = (vectors * vectors).sum(1)[:, None] + (centroids * centroids).sum(1)
    return (squares - 2 * (vectors @ centroids.T)).astype(np.int64)


def approach(before: np.ndarray, after: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """How much closer any other centroid can have come to the vectors of each cluster, at most.

    For a vector x and a centroid that moves from c to d, with m halfway,
    |x-c| - |x-d| = 2 (x-m)(d-c) / (|x-c| + |x-d|), which is at most |d-c| times the
    cosine between x-m and d-c, since |x-c| + |x-d| is at least 2 |x-m|. In the plane
    of c, d and the sphere's centre, a sphere of radius r at distance s from m spans
    the angle asin(r / s) to each side of its centre.
    """
    moves = (after - before).astype(float)
    drift = np.sqrt((moves ** 2).sum(1))
    to_centre = before[:, None, :] - (before + after)[None, :, :] / 2  # [cluster, moving centroid]
    distance = np.sqrt((to_centre ** 2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.einsum("ijk,jk->ij", to_centre, moves) / (distance * drift)
        spread = np.arcsin(np.minimum(radii[:, None] / distance, 1))
        least = np.maximum(np.arccos(np.clip(cosine, -1, 1)) - spread, 0)
    inside = (radii[:, None] >= distance) | (drift == 0)
    closer = drift * np.where(inside, 1, np.maximum(np.cos(least), 0))
    np.fill_diagonal(closer, 0)
    return closer.max(1)


def into_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Blocks of vectors: their ids and one matrix of whole numbers, in the smallest type that holds them."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for first in range(0, len(rows), BLOCK_ROWS):
                part = rows[first:first + BLOCK_ROWS]
                values = np.stack(part.v.to_list())
                kind = np.result_type(np.min_scalar_type(values.min()), np.min_scalar_type(values.max()), np.int8)
                yield pd.DataFrame({"ids": [part.vec_id.to_numpy().tobytes()], "kind": [kind.str],
                                    "matrix": [values.astype(kind).tobytes()], "cluster": [b""], "lower": [b""]})

    whole = vectors.where((F.size("v") == dimensions) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), "v")
    return whole.mapInPandas(pack, BLOCKS)


def assign(block: tuple, centroids: np.ndarray, closer: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Clusters, squared distances and lower bounds of a block's vectors; without bounds yet all are compared."""
    vectors, cluster, lower = block
    if closer is None:
        cluster, lower = np.zeros(len(vectors), np.int32), np.full(len(vectors), -1.0)
    else:
        cluster, lower = cluster.copy(), lower - closer[cluster]
    own = ((vectors - centroids[cluster]) ** 2).sum(1)
    unsure = np.flatnonzero(np.sqrt(own) * (1 + MARGIN) + MARGIN >= lower)
    if len(unsure):
        found = squared_distances(vectors[unsure], centroids)
        nearest = found.argmin(1)  # of equally near ones the first
        place = np.arange(len(unsure))
        cluster[unsure], own[unsure] = nearest, found[place, nearest]
        found[place, nearest] = np.iinfo(np.int64).max
        lower[unsure] = np.sqrt(found.min(1)) * (1 - MARGIN)
    return cluster, own, lower


def run_round(blocks: DataFrame, centroids: np.ndarray, closer: np.ndarray | None) -> DataFrame:
    """Assign all vectors: the blocks with their new state, and a row for each task with what its vectors add up to."""
    k, dimensions = centroids.shape

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        inertia, farthest = np.zeros(k, np.int64), np.zeros(k, np.int64)
        for rows in batches:
            for row in rows.itertuples(index=False):
                vectors = np.frombuffer(row.matrix, row.kind).reshape(-1, dimensions).astype(np.int64)
                known = np.frombuffer(row.cluster, np.int32), np.frombuffer(row.lower, float)
                cluster, own, lower = assign((vectors, *known), centroids, closer)
                np.add.at(sums, cluster, vectors)
                np.add.at(counts, cluster, 1)
                np.add.at(inertia, cluster, own)
                np.maximum.at(farthest, cluster, own)
                yield pd.DataFrame([row._replace(cluster=cluster.tobytes(), lower=lower.tobytes())]).assign(**dict.fromkeys(TOTALS))
        yield pd.DataFrame({**dict.fromkeys(["ids", "kind", "matrix", "cluster", "lower"]), "sums": [sums.ravel()],
                            "counts": [counts], "inertia": [inertia], "farthest": [farthest]})

    arrays = ", ".join(f"{name} array<long>" for name in TOTALS)
    return checkpointed(blocks.mapInPandas(step, f"{BLOCKS}, {arrays}"))


def total(state: DataFrame, column: str, size: int, how=F.sum) -> np.ndarray:
    """A column's arrays put together place by place: a number for each cluster, or for each of its components."""
    kind = "decimal(38,0)" if how is F.sum else "long"
    places = state.select(F.posexplode(column).alias("place", "value")).groupBy("place")
    out = np.zeros(size, object)
    for row in places.agg(how(F.col("value").cast(kind)).alias("value")).collect():
        out[row["place"]] = int(row["value"])
    return out


def cluster_vectors(vectors: DataFrame, first: list[list[int]], rounds: int = 5) -> Clustering:
    """Move centroids from ``first`` for some rounds, then assign every vector once more.

    ``vectors`` has vec_id and v, an array of whole numbers; vectors of another
    length than the centroids are left out. Each round gives every vector to its
    nearest centroid (squared Euclidean distance, of equals the first) and moves
    each centroid to the floor of its vectors' mean; centroids without vectors
    stay. Squared distances must fit in 64 bits. Without centroids the result is empty.
    ``assigned`` has vec_id, cluster and distance; repeated ids keep a row each.
    """
    spark = vectors.sparkSession
    if not first:
        return Clustering(spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, 0), np.int64), [])
    centroids = np.array(first, np.int64)
    k, dimensions = centroids.shape
    state, closer = into_blocks(vectors, dimensions), None
    for left in range(rounds, -1, -1):
        # without a shuffle: each round reads the blocks that the last one has stored and stores them with new bounds
        state = run_round(state.where("ids IS NOT NULL").select("ids", "kind", "matrix", "cluster", "lower"), centroids, closer)
        if left:
            counts, sums = total(state, "counts", k), total(state, "sums", k * dimensions).reshape(k, dimensions)
            moved = np.array([s // n if n else c for s, n, c in zip(sums, counts, centroids)]).astype(np.int64)
            closer = approach(centroids, moved, np.sqrt(total(state, "farthest", k, F.max).astype(float)) * (1 + MARGIN))
            closer, centroids = closer * (1 + MARGIN) + MARGIN, moved

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples(index=False):
                cluster = np.frombuffer(row.cluster, np.int32)
                vectors = np.frombuffer(row.matrix, row.kind).reshape(-1, dimensions).astype(np.int64)
                yield pd.DataFrame({"vec_id": np.frombuffer(row.ids, np.int64), "cluster": cluster,
                                    "distance": ((vectors - centroids[cluster]) ** 2).sum(1)})

    assigned = state.where("ids IS NOT NULL").select("kind", "ids", "matrix", "cluster").mapInPandas(
        unpack, "vec_id long, cluster int, distance long")
    return Clustering(assigned, centroids, total(state, "inertia", k).tolist())


def whole_numbers(vector: str | Column, scale: int, dimensions: int) -> Column:
    """floor(scale * x) of each component x; null where any is missing or not finite, or the length is another."""
    values = F.col(vector) if isinstance(vector, str) else vector
    usable = (F.size(values) == dimensions) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x.cast("double") * scale)))
