"""Toxicity: held-out quality, located sentences and odd texts."""

import os
import random

from subsight.llm import toxicity as tx


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = spark.read.parquet(f"{folder}/labels.parquet")
    rows = tx.document_toxicity(spark, folder).join(truth, "doc_id").where("held_out").collect()
    flagged = [r.toxic for r in rows if r.predicted]
    bad = [r.predicted for r in rows if r.toxic]
    assert sum(flagged) / len(flagged) > 0.85 and sum(bad) / len(bad) > 0.6


def test_finds_the_sentence_from_document_labels(spark):
    # Made-up labelled texts: a document is bad if one of its sentences holds the word 'zorg'.
    rng = random.Random(5)
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    rows = []
    for i in range(600):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(rng.randint(1, 12))]
        if i % 4 == 0:
            sentences[rng.randrange(len(sentences))] += ", zorg"
        rows.append((i, ". ".join(sentences) + ".", int(i % 4 == 0)))
    model = tx.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    odd = [(1, "wab wac. You ZORG! wad"), (2, None), (3, ""), (4, "..."), (5, "wab. " * 100_000 + "zorg"),
           (6, "wab " * 100_000), (6, "wab"), (None, "12 zorg")]
    df = spark.createDataFrame(odd, "doc_id long, text string").selectExpr("*", "'x' AS score")
    got = tx.score(df, model).collect()
    assert [r.predicted for r in got] == [1, 0, 0, 0, 1, 0, 0, 1]
    assert got[0].worst_sentence == "You ZORG!" and got[1].worst_sentence is None
    assert all(0 <= r.score <= 1 for r in got)
    assert tx.score(df.limit(0), model).count() == 0
    assert tx.score(df, tx.train(df.limit(0).selectExpr("*", "1 AS toxic"))).where("score > 0").count() == 0
