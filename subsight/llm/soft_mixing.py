"""Mixing a corpus to target shares of domains that no document belongs to entirely.

A classifier trained on a table of labels gives each document its probabilities of belonging to
the domains. Documents then get nonnegative rates such that the expected tokens of each domain
match its target: a least-squares fit by projected gradient, in which a domain's error counts in
proportion to the domain's size. A document's rate depends on its probabilities alone, so the fit
runs over distinct probabilities (rounded to a thousandth) with their token totals, each step
brings back one sum per domain, and the steps are replayed on every document in one expression.
"""

from __future__ import annotations

import json
import logging
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.corpus import read_table, sample_of
from subsight.session import save_table

# What labels say of a document, and the share of tokens each domain should get.
DOMAINS = ("clean", "low_quality", "toxic")
TARGETS = {"clean": 0.97, "low_quality": 0.03, "toxic": 0.0}
SAMPLE = 10000
FEATURES = 1 << 15
# The fit ends when no error exceeds the tolerance, a share of all tokens wanted, or the best of the
# last PATIENCE steps is hardly better than the best before them. An error that is left is logged.
MOST_STEPS, TOLERANCE, PATIENCE = 60, 1e-3, 10


def domain_of(labels: DataFrame) -> DataFrame:
    """(doc_id, domain's number) from quality and toxicity labels; repeated labels count once."""
    return labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality")).select(
        "doc_id", F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(
            F.col("quality") == 1, 0).cast("double").alias("label")).where("label IS NOT NULL")


def _words(text_col: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s+"), lambda w: w != "")


def _shapes(text_col: str) -> Column:
    """How a text's words are written: ``Aa,`` for any capitalised word before a comma.

    Each starts with a line break, so none is taken for a word.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    for letters, shape in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\p{N}+", "0")):
        text = F.regexp_replace(text, letters, shape)
    return F.transform(F.array_distinct(F.split(text, r"\s+")), lambda w: F.concat(F.lit("\n"), w))


def domain_probabilities(docs: DataFrame, labelled: DataFrame, domains: int = len(DOMAINS), sample: int = SAMPLE) -> DataFrame:
    """Columns of ``docs`` but text, plus ``tokens`` (words) and ``chances``, one per domain, in thousandths.

    ``docs`` has a doc_id and text, ``labelled`` (doc_id, label); about ``sample`` of its documents
    train the classifier. With fewer than two domains among them, every document belongs to the
    only, or first, one.
    """
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    features = F.concat(_words("text"), _shapes("text"))
    known = sample_of(docs.select("doc_id", "text").join(labelled, "doc_id"), "doc_id", sample).select(
        "label", features.alias("words"))
    known = save_table(hashed.transform(known).select("label", "features"), "labelled_features")
    seen = sorted(r["label"] for r in known.select("label").distinct().collect())
    words = docs.withColumn("tokens", F.size(_words("text")).cast("bigint")).withColumn("words", features).drop("text")
    if len(seen) < 2:
        only = int(seen[0]) if seen else 0
        return words.drop("words").withColumn("chances", F.lit([float(i == only) for i in range(domains)]))
    # The sample fills one small file; every core takes a part of each training step.
    spread = known.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    model = LogisticRegression(featuresCol="features", probabilityCol="probability", rawPredictionCol="raw",
                               predictionCol="prediction", regParam=1e-3, elasticNetParam=1.0, maxIter=30,
                               family="multinomial").fit(spread)
    chances = vector_to_array("probability")
    wanted = F.array(*[F.round(chances[i], 3) if i < int(seen[-1]) + 1 else F.lit(0.0) for i in range(domains)])
    return model.transform(hashed.transform(words)).withColumn("chances", wanted).drop(
        "words", "features", "probability", "raw", "prediction")


def rate(chances: Column, steps: list[list[float]], most: float) -> Column:
    """A document's rate after the given steps from 1, each of which takes something off for each domain."""
    if not steps:
        return F.lit(1.0)

    def step(r, s):
        less = reduce(lambda a, b: a + b, [chances[i] * s[i] for i in range(len(steps[0]))])
        return F.greatest(F.lit(0.0), F.least(F.lit(most), r - less))

    return F.aggregate(F.from_json(F.lit(json.dumps(steps)), "array<array<double>>"), F.lit(1.0), step)


def wanted_tokens(now: list[float], shares: list[float], room: float) -> list[float]:
    """Tokens wanted of each domain: its share, where the domain of the largest share has ``room`` times its own.

    A domain without text leaves its share to the others. Without any text of a wanted domain nothing is wanted.
    """
    present = [s if n > 0 else 0.0 for s, n in zip(shares, now)]
    main = present.index(max(present))
    total = room * now[main] * sum(present) / present[main] if present[main] else 0.0
    return [total * s / (sum(present) or 1.0) for s in present]


def fit_steps(documents: DataFrame, targets: dict[str, float], room: float = 1.0, most: float = float("inf")) -> list[list[float]]:
    """Steps that bring the domains' expected tokens to their targets by rates from 0 to ``most``."""
    domains = range(len(targets))
    groups = save_table(documents.groupBy("chances").agg(F.sum("tokens").alias("tokens")), "domain_tokens")

    def totals(rates: Column) -> list[float]:
        sums = [F.sum(F.col("tokens") * F.col("rate") * F.col("chances")[i]) for i in domains]
        return [x or 0.0 for x in groups.withColumn("rate", rates).agg(*sums).first()]

    now = totals(F.lit(1.0))
    wanted = wanted_tokens(now, list(targets.values()), room)
    scale, steps, worst = sum(wanted) or sum(now), [], []
    while scale and len(steps) < MOST_STEPS:
        errors = [r - w for r, w in zip(totals(rate(F.col("chances"), steps, most)), wanted)]
        worst.append(max(map(abs, errors)) / scale)
        if worst[-1] <= TOLERANCE or len(worst) > PATIENCE and min(worst[-PATIENCE:]) > 0.95 * min(worst[:-PATIENCE]):
            break
        steps.append([e / n if n else 0.0 for e, n in zip(errors, now)])
    if worst and worst[-1] > TOLERANCE:
        logging.getLogger(__name__).warning("the mixture misses a target by %.2f %% of its tokens", 100 * worst[-1])
    return steps


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS, id_col: str = "doc_id",
                 text_col: str = "text", room: float = 1.0, most: float = float("inf")) -> DataFrame:
    """(row, tokens, chances, rate): each document with all its columns, and how often to use it.

    Whole texts are read; a null text has no words. Repeated rows get equal rates, and an empty
    table stays empty. ``room`` is how often the domain with the largest target is to be used, and
    ``most`` how often a document may be.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    scored = save_table(domain_probabilities(rows, domain_of(labels), len(targets)).drop("doc_id"), "domain_chances")
    return scored.withColumn("rate", rate(F.col("chances"), fit_steps(scored, targets, room, most), most))


def thin_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that a draw by rate keeps, with their columns; none is used twice.

    The domain with the largest target stays whole, as far as its documents can be told from others.
    """
    rates = mixing_rates(docs, labels, targets, id_col, text_col, most=1.0)
    draw = F.pmod(F.xxhash64(F.lit("draw"), F.col("row")[id_col]), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return rates.where(draw < F.col("rate")).select("row.*")


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chances of being clean, of low quality or toxic, and its rate in the mixture."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rates = mixing_rates(docs, read_table(spark, tables_dir, "labels"))
    return rates.select("row.doc_id", "tokens", *[F.col("chances")[i].alias(f"p_{d}") for i, d in enumerate(DOMAINS)], "rate")
