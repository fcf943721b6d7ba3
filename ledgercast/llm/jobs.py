"""Jobs over a folder of text tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm import (
    centroid_clusters,
    decontamination,
    inner_product_search,
    license_scan,
    line_dedup,
    near_duplicates,
    packing,
    piece_codec,
    quality,
    toxicity,
    url_filter,
)
from ledgercast.llm.common import tokenizer_file
from ledgercast.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3
TOXIC_THRESHOLD = 0.5
#: Verdict and rule; a rule is a host with its subdomains and the beginning of a path.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/")]


def held_out() -> Column:
    """Whether a document's labels are kept from training: one in five, by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~held_out())


def scored(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    return (documents.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that repeat earlier text."""
    documents = read_table(spark, folder, "documents")
    return line_dedup.remove_repeated_lines(documents).select("doc_id", "text", "removed_lines")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity(documents, training_labels(spark, folder))
    return scored(documents, toxicity.toxicity_score("text", model), TOXIC_THRESHOLD)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels that aren't held out."""
    documents = read_table(spark, folder, "documents")
    model = quality.train_quality(documents, training_labels(spark, folder))
    return scored(documents, quality.quality_score("text", model), QUALITY_THRESHOLD)


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector among all others."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", inner_product_search.scaled_integers("embedding").alias("v"))
    return inner_product_search.top_inner_products(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of 2048."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(TOKENIZER))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of its group of near duplicates."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "class_id")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the verdict on its URL."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", url_filter.url_verdict(spark, "url", URL_RULES).alias("v")).select("page_id", "v.*")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with a known licence, and which."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return license_scan.scan_licences(documents).select("doc_id", "licences")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its cluster of forty, its distance, and the clusters' inertia and centroid digests."""
    vectors = (read_table(spark, folder, "embeddings")
               .select("vec_id", centroid_clusters.whole_numbers("embedding", 256, 64).alias("v")).where("v IS NOT NULL"))
    drawn = vectors.orderBy(F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256), "v").limit(40)
    found = centroid_clusters.cluster_vectors(vectors, [r["v"] for r in drawn.collect()], rounds=5)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    cluster = F.col("cluster") + 1  # a lookup counts from 1
    return found.assigned.select(
        "*", F.element_at(F.lit(found.inertia or [0]), cluster).cast("long").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("long").alias("inertia"), F.element_at(F.lit(digests or [""]), cluster).alias("centroid_sha256"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids and read back from them: number and digest of the ids, digest of the text."""
    encoded = piece_codec.encode_documents(read_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
