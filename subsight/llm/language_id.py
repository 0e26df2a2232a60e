"""Language identification from character n-grams.

A document is the TF-IDF vector of its hashed 1- to 3-grams of letters. A sparse multinomial
logistic regression is trained by follow-the-regularised-leader with an elastic-net penalty on a
bounded sample of labelled documents; inverse document frequencies come from all of them. A
temperature, fitted on sampled documents kept out of the training, calibrates the probabilities.
The score is linear in the n-gram counts, so predicting is one table lookup per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.corpus import read_table, sample_of, share_of_ids
from subsight.llm.ftrl import Ftrl

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
SAMPLE = 6000
EPOCHS = 2
UNKNOWN = "und"
CHUNK_CHARS = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashed n-grams of some texts, each text's first n-gram and the end).

    Texts are taken in chunks of about a million characters, a longer text alone. Every text
    starts after a space, and each position counts once per order, so all orders share offsets.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    ends = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy().astype(np.int64) + 1))
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_CHARS, side="right")) - 1)
        joined = " " + " ".join(texts[row:stop].to_pylist()) + " "
        chars = _letters()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        # Runs of anything but letters count as one space.
        inside = (chars[1:] != 32) | (chars[:-1] != 32)
        kept = np.append(0, np.cumsum(inside))
        firsts = kept[ends[row:stop + 1] - ends[row]]
        chars = np.append(np.uint32(32), chars[1:][inside])
        hashed = np.empty((len(ORDERS), len(chars) - 1), np.uint32)
        gram = np.zeros(len(chars) - 1, np.uint32)
        for i, order in enumerate(ORDERS):
            # The gram of an order ends at the character after each position.
            own = np.roll(chars, i - 1)[:len(gram)] if i else chars[1:]
            if i > 1:  # before a text's first letter there are only spaces, not the text before it
                own = own.copy()
                own[firsts[:-1][firsts[:-1] < len(own)]] = 32
            gram = gram * np.uint32(0x01000193) + own + np.uint32(order)
            hashed[i] = (gram * np.uint32(0x9E3779B1)) >> np.uint32(16)
        yield row, hashed, firsts
        row = stop


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen_in = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, hashed, firsts in _grams(batch["text"]):
            for start, end in zip(firsts[:-1], firsts[1:]):
                own = np.zeros(BUCKETS, bool)
                own[hashed[:, start:end]] = True
                seen_in += own
    found = np.flatnonzero(seen_in)
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(found, pa.int32()), "docs": seen_in[found]})


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's n-grams and their share of all its n-grams."""
    for batch in batches:
        grams, shares = [], []
        for _, hashed, firsts in _grams(batch["text"]):
            for start, end in zip(firsts[:-1], firsts[1:]):
                own, counts = np.unique(hashed[:, start:end], return_counts=True)
                grams.append(own.astype(np.int32).tobytes())
                shares.append((counts / max(1, counts.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_pydict({"label": batch["label"], "grams": pa.array(grams, pa.binary()),
                                          "shares": pa.array(shares, pa.binary())})


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Languages, a (bucket, language) score table that includes the IDF, and a temperature."""

    def __init__(self, labels: list[str], table: np.ndarray, temperature: float):
        self.labels, self.table, self.temperature = labels, table, temperature

    def probabilities(self, hashed: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(firsts) - 1, len(self.labels)))
        full = np.diff(firsts) > 0
        for order in hashed:
            for k in range(len(self.labels)):
                sums[full, k] += np.add.reduceat(self.table[k][order], firsts[:-1][full], dtype=np.float64)
        means = sums / np.maximum(1, len(hashed) * np.diff(firsts))[:, None]
        return _softmax(means / self.temperature)


def train(docs: DataFrame, label_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
          sample: int = SAMPLE, seed: int = 0) -> LanguageModel:
    """Learn from labelled documents: counts from all of them, weights from about ``sample``."""
    labelled = docs.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    total = labelled.count()
    idf = np.full(BUCKETS, np.log(1.0 + total))
    frequencies = labelled.select("text").mapInArrow(_document_frequencies, "bucket int, docs bigint")
    for r in frequencies.groupBy("bucket").agg(F.sum("docs").alias("docs")).toLocalIterator():
        idf[r["bucket"]] = np.log((1.0 + total) / (1.0 + r["docs"])) + 0.1
    rows = sample_of(labelled, "id", sample).select("label", "text").mapInArrow(
        _counted, "label string, grams binary, shares binary").collect()
    labels = sorted({r["label"] for r in rows})
    if not labels:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), 1.0)
    order = np.random.default_rng(seed).permutation(len(rows))
    vectors = [np.frombuffer(r["grams"], np.int32) for r in rows]
    values = [np.frombuffer(r["shares"], np.float32) * idf[v] for r, v in zip(rows, vectors)]
    scale = [1 / max(1e-9, np.linalg.norm(v)) for v in values]
    answers = np.array([labels.index(r["label"]) for r in rows])
    held, learned = order[::5], np.delete(order, np.s_[::5]) if len(order) > 5 else order
    model = Ftrl(BUCKETS, len(labels), rate=1.0, l1=0.05, l2=0.1)
    for _ in range(EPOCHS):
        for i in learned:
            x = values[i] * scale[i]
            miss = _softmax(x @ model.weights(vectors[i]))
            miss[answers[i]] -= 1
            model.update(vectors[i], x[:, None] * miss)
    weights = model.weights()
    scores = np.array([values[i] @ weights[vectors[i]] for i in held])
    grid = np.geomspace(1e-4, 10, 60)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(held)), answers[held]] + 1e-12).mean() for t in grid]
    return LanguageModel(labels, np.ascontiguousarray((weights * idf[:, None]).T, np.float32),
                         float(grid[int(np.argmin(losses))]))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns plus lang_pred and score, the probability of that language.

    Whole texts are read. A text that is null or has no letter is ``und`` with score 0, as is
    every text if the model has seen no label. Columns of these names are replaced.
    """
    kept = [f for f in docs.schema if f.name.lower() not in ("lang_pred", "score")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.labels, UNKNOWN], object)
        for batch in batches:
            best, score = np.full(len(batch), len(model.labels)), np.zeros(len(batch))
            for row, hashed, firsts in _grams(batch[text_col]) if model.labels else ():
                chances = model.probabilities(hashed, firsts)
                # A text without a letter leaves nothing but the space that ends it.
                own = np.diff(firsts) > 1
                best[row:row + len(own)][own] = chances.argmax(axis=1)[own]
                score[row:row + len(own)][own] = chances.max(axis=1)[own]
            columns = [batch[f.name] for f in kept] + [pa.array(names[best], pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept] + ["lang_pred", "score"])

    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(
        predict, f"{schema}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (share_of_ids("doc_id", 4) == 2).alias("held_out"))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
