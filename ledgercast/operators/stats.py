"""Distributed order statistics that never gather a whole group in one task.

``exact_group_median`` finds the exact median of every group by narrowing a
bracket around the middle ranks: each round a quantile sketch of the rows
still inside a group's bracket gives a narrower bracket and the rows below
it are counted. Rounds continue until every bracket holds at most
``bracket_rows`` rows or a single (tied) value; only then are the distinct
values inside a bracket ranked. The sketches and counts are partial
aggregations, so a group holding a third of all rows is spread over tasks,
and the final ranking sees a bounded number of values per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Sketch accuracy per round: a round narrows a bracket to about 4 / accuracy of its rows.
SKETCH_ACCURACY = 1_000
# Percentages at which each round's sketch is read (0, 1/GRID, ..., 1).
GRID = 500
# Largest bracket whose values are ranked directly.
BRACKET_ROWS = 100_000
MAX_ROUNDS = 12


def exact_group_median(df: DataFrame, keys: list[str], value: str,
                       accuracy: int = SKETCH_ACCURACY, bracket_rows: int = BRACKET_ROWS) -> DataFrame:
    """Exact median of ``value`` per group: the mean of the two middle values for even counts.

    Returns one row per group with ``n`` (non-NULL values) and ``median``.
    """
    from ledgercast.session import cut_lineage

    vals = cut_lineage(df.select(*keys, F.col(value).cast("double").alias("__v"))
                       .where(F.col("__v").isNotNull()))
    margin = 2.0 / accuracy
    bounds = vals.groupBy(*keys).agg(F.count("*").alias("n"), F.min("__v").alias("__lo"),
                                     F.max("__v").alias("__hi"))
    bounds = cut_lineage(bounds.select(
        *keys, "n", "__lo", "__hi", F.lit(0).cast("bigint").alias("__below"),
        F.col("n").alias("__inside"),
        F.floor((F.col("n") + 1) / 2).cast("bigint").alias("__k1"),
        F.ceil((F.col("n") + 1) / 2).cast("bigint").alias("__k2")))
    wide = (F.col("__inside") > bracket_rows) & (F.col("__lo") < F.col("__hi"))
    for _ in range(MAX_ROUNDS):
        if bounds.where(wide).limit(1).count() == 0:
            break
        inside = (vals.join(bounds.where(wide), keys)
                  .where((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi"))))
        frac_lo = F.greatest(F.lit(0.0), (F.col("__k1") - F.col("__below")) / F.col("__inside")
                             - F.lit(margin))
        frac_hi = F.least(F.lit(1.0), (F.col("__k2") - F.col("__below")) / F.col("__inside")
                          + F.lit(margin))
        sketched = inside.groupBy(*keys).agg(
            F.percentile_approx("__v", [i / GRID for i in range(GRID + 1)], accuracy).alias("__q"))
        narrowed = sketched.join(bounds.where(wide), keys).select(
            *keys,
            F.element_at("__q", (F.floor(frac_lo * GRID) + 1).cast("int")).alias("__nlo"),
            F.element_at("__q", (F.ceil(frac_hi * GRID) + 1).cast("int")).alias("__nhi"))
        counted = (inside.join(narrowed, keys)
                   .groupBy(*keys).agg(
                       F.count_if(F.col("__v") < F.col("__nlo")).alias("__nbelow"),
                       F.count_if((F.col("__v") >= F.col("__nlo")) & (F.col("__v") <= F.col("__nhi")))
                       .alias("__ninside"),
                       F.first("__nlo").alias("__nlo"), F.first("__nhi").alias("__nhi")))
        bounds = cut_lineage(
            bounds.join(counted, keys, "left").select(
                *keys, "n", "__k1", "__k2",
                F.coalesce("__nlo", "__lo").alias("__lo"), F.coalesce("__nhi", "__hi").alias("__hi"),
                (F.col("__below") + F.coalesce("__nbelow", F.lit(0))).alias("__below"),
                F.coalesce("__ninside", "__inside").alias("__inside")))
    inside = (vals.join(bounds, keys)
              .where((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
              .groupBy(*keys, "__v").agg(F.count("*").alias("__c")))
    w = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (inside.join(bounds.select(*keys, "n", "__below", "__k1", "__k2"), keys)
              .withColumn("__upto", F.col("__below") + F.sum("__c").over(w))
              .withColumn("__from", F.col("__upto") - F.col("__c") + 1))
    k1, k2 = F.col("__k1"), F.col("__k2")
    picked = ranked.groupBy(*keys, "n").agg(
        F.max(F.when((F.col("__from") <= k1) & (k1 <= F.col("__upto")), F.col("__v"))).alias("__a"),
        F.max(F.when((F.col("__from") <= k2) & (k2 <= F.col("__upto")), F.col("__v"))).alias("__b"))
    return picked.select(*keys, "n", ((F.col("__a") + F.col("__b")) / 2).alias("median"))


# Buckets per group for the first stage of a top-k.
TOP_K_BUCKETS = 64


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int,
                    bucket_keys: list[str], rank_col: str = "rank",
                    buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """Exact top ``k`` rows per group, ranked 1..k by ``order`` (ties broken inside ``order``).

    The rows of a group are first spread over ``buckets`` hash buckets of
    ``bucket_keys`` and the top k of each bucket kept; the global top k is
    among those, so the second ranking window sees at most k x buckets rows
    per group, however large the group.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in bucket_keys]), F.lit(buckets))
    first = Window.partitionBy(*group, "__bucket").orderBy(*order)
    kept = (df.withColumn("__bucket", bucket)
            .withColumn("__r", F.row_number().over(first))
            .where(F.col("__r") <= k).drop("__r", "__bucket"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (kept.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))


def global_row_number(df: DataFrame, order: list[str], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """1-based position of every row in ``order``, computed without a single-task window.

    Rows are range-partitioned on ``order`` and numbered inside each range;
    the per-range counts (one row per range) give each range's offset. The
    numbered ranges are materialised first so that the counts and the
    offsets see the same range boundaries.
    """
    from ledgercast.session import cut_lineage

    spark = df.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *order).withColumn("__range", F.spark_partition_id())
    local = Window.partitionBy("__range").orderBy(*order)
    numbered = cut_lineage(ranged.withColumn("__local", F.row_number().over(local)))
    sizes = numbered.groupBy("__range").agg(F.count("*").alias("__n"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0))
                           .alias("__offset"))
    return (numbered.join(F.broadcast(offsets), "__range")
            .withColumn(name, (F.col("__offset") + F.col("__local")).cast("int"))
            .drop("__range", "__local", "__offset"))
