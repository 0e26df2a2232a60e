"""Stages of the corpus pipeline: which documents each one keeps."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from subsight.llm import soft_mixing

GREEK = "Η γλώσσα αυτού του κειμένου δεν υπάρχει στις ετικέτες"


def test_language_stage_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = soft_mixing.domain_of(spark.read.parquet(f"{folder}/labels.parquet")).where("label = 0").select("doc_id")
    # Clean documents lose their language label, so none of them is learned from.
    docs = docs.join(clean.withColumn("clean", F.lit(True)), "doc_id", "left").withColumn(
        "lang", F.when(F.col("clean").isNull(), F.col("lang")))
    odd = spark.createDataFrame([(-1, "12 -- 7"), (-2, None)], "doc_id long, text string")
    kept = corpus_pipeline.known_language(spark, docs.unionByName(odd, allowMissingColumns=True), folder).cache()
    assert kept.where("doc_id < 0").count() == 0
    assert kept.where("clean").count() == docs.where("clean").count() > 50


def test_language_stage_without_labels(spark):
    df = spark.createDataFrame([(1, "a text", None), (2, GREEK, None), (3, "12 -- 7", None), (4, None, None)],
                               "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, df, "")
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_language_stage_drops_what_the_prediction_cannot_tell(spark):
    clear = {"en": "the thing with the other", "de": "der die das ungeheuer", "fr": "où est la clé", "es": "mañana por señal"}
    rows = [(i, clear[lang], lang) for i, lang in enumerate(list(clear) * 50)]
    # A made-up text that is labelled with every language alike.
    rows += [(1000 + i, "zkzk qxqx", lang) for i, lang in enumerate(list(clear) * 20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, df, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(200))
