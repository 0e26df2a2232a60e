"""Language prediction: held-out accuracy, odd texts and calibrated scores."""

import os

from pyspark.sql import functions as F

from subsight.llm import language_id as li


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = li.document_languages(spark, folder).join(truth, "doc_id").where("held_out AND lang_pred <> 'und'").collect()
    hits = [r.lang == r.lang_pred for r in rows]
    assert len(hits) > 150 and sum(hits) / len(hits) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)
    assert abs(sum(r.score for r in rows) / len(rows) - sum(hits) / len(hits)) < 0.1


def test_odd_texts(spark):
    rows = [(i, "the thing with the other" if i % 2 else "der die das ungeheuer über", "en" if i % 2 else "de", 1)
            for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = li.train(df)
    odd = [(1, None), (2, ""), (3, "123 -- !"), (4, "ü" * 1_500_000 + " über das ungeheuer"), (5, "thing"),
           (5, "thing"), (None, "the other thing"), (7, " \n 5 "), (8, "das")]
    got = li.identify(spark.createDataFrame(odd, "doc_id long, text string").withColumn("score", F.lit("x")), model)
    langs = [r.lang_pred for r in got.collect()]
    assert langs == ["und", "und", "und", "de", "en", "en", "en", "und", "de"]
    empty = li.train(df.limit(0))
    assert {r.lang_pred for r in li.identify(df, empty).collect()} == {"und"}
    assert li.identify(df.limit(0), model).count() == 0
