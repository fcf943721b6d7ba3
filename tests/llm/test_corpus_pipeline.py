"""The pipeline's stages on the smallest stored documents with planted copies and leaks, and the jobs' fixed rules."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgercast.llm import jobs
from ledgercast.llm.url_filter import url_verdict
from ledgercast.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(data_root(), "sf0.001")


def test_every_stage_takes_effect_and_keeps_the_rest(spark, folder):
    documents = read_table(spark, folder, "documents")
    good = (documents.join(read_table(spark, folder, "labels").where("quality = 1 AND toxic = 0").select("doc_id"), "doc_id")
            .where("n_chars > 2000").orderBy("doc_id").first())
    item = read_table(spark, folder, "benchmark").orderBy(F.length("text").desc()).first()["text"]
    # two planted documents: a copy whose lines are other ones, and a benchmark item
    planted = [(10 ** 6, " ".join(good.text.split()) + " The end.", good.lang, good.source, good.n_chars), (10 ** 6 + 1, f"{item}\n{item}", "en", "made up", 1)]
    docs, kept = documents.union(spark.createDataFrame(planted, documents.schema)), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).persist()
        kept[name] = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        assert kept[name] <= {r.doc_id for r in before.select("doc_id").distinct().collect()}
        assert name == "packing" or docs.columns == documents.columns
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert good.doc_id in kept["quality classifier"]
    assert 10 ** 6 not in kept["near-duplicate removal"] and 10 ** 6 + 1 not in kept["benchmark decontamination"]
    assert kept["packing"] == kept["benchmark decontamination"] and len(kept["packing"]) > 0.4 * documents.count()
    assert names[0] == "quality classifier" and names[-1] == "packing"
    pieces = docs.toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset).all()


def test_pipeline_on_empty_documents(spark, folder):
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0


def test_one_document_in_five_is_held_out(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id")).union(spark.createDataFrame([(None,)], "doc_id long"))
    got = {r.doc_id: r.held for r in rows.select("doc_id", jobs.held_out().alias("held")).collect()}
    assert got == {None: False, **{i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(500)}}


def test_url_rules(spark):
    urls = {"https://example.com/en/a": "block", "https://www.example.com/en/a": "allow", "https://a.www.example.com/en/": "allow",
            "http://shop.net/es/x": "block", "http://other.com/fr/": "allow", "HTTP://EXAMPLE.COM/en/?q": "block"}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.v.verdict for r in rows.select("url", url_verdict(spark, "url", jobs.URL_RULES).alias("v")).collect()}
    assert got == urls
