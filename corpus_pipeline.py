"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes (spark, docs, tables_dir) and returns the rows it
keeps, which are written and read back before the next stage starts, so a lost executor or a
restart never repeats an earlier stage. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm import content_sort, deficit_packing, jaccard_join, language_id, soft_mixing
from subsight.llm.corpus import read_table
from subsight.session import save_table


# A text's language counts as known if the prediction is more likely right than wrong.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose predicted language is more likely wrong than right.

    Where no document has a language label there is nothing to learn from, and every text with a
    letter stays.
    """
    model = language_id.train(docs)
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language_id.identify(docs, model).where(F.col("score") >= LEAST_SCORE).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return content_sort.drop_copies(docs, keep="smallest")


def dissimilar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    groups = jaccard_join.similar_groups(docs.select("doc_id", "text"))
    later = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def target_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Thin out low-quality and toxic documents to their share of the mixture."""
    return soft_mixing.thin_to_targets(docs, read_table(spark, tables_dir, "labels"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into full windows with the same mixture of sources."""
    return deficit_packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("dissimilar_texts", dissimilar_texts),
    ("target_mixture", target_mixture),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, tables_dir), name)
    return docs
