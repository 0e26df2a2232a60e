"""Toxicity of documents, learned from document labels by multiple-instance learning.

A document is a bag of sentences, and it is toxic if any of them is: sentence scores are combined
by noisy-or. Only documents are labelled, so training passes each document's error on to its
sentences in proportion to their part in it, which lets the model find the offending ones itself.
A sentence's score is logistic in its words; the L1 penalty leaves the few words that matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.corpus import read_table, sample_of, share_of_ids
from subsight.llm.ftrl import Ftrl
from subsight.llm.shingles import chunks, text_buffers, word_hashes

SAMPLE = 12_000
# Documents seen in training, counting repeats: small samples are gone through more often.
STEPS = 128_000
# A word must occur in this many sampled documents to get a weight.
LEAST_DOCS = 8
RATE, L1 = 2.0, 4.0

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True
# Words are runs of letters; every byte of a letter beyond ASCII counts as one.
_LETTERS = np.array([b if b >= 0x80 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def _sentences(texts: pa.Array) -> Iterator[tuple]:
    """(first row, word hashes, each sentence's first word, each text's first sentence, byte spans)."""
    data, offsets = text_buffers(texts)
    for row, stop in chunks(offsets):
        own = offsets[row:stop + 1]
        ends = np.flatnonzero(_ENDS[data[own[0]:own[-1]]]) + own[0] + 1
        # Repeated marks such as '...' end one sentence.
        ends = ends[np.append(np.diff(ends) > 1, True)] if len(ends) else ends
        spans = np.unique(np.concatenate([own, ends]))
        letters = _LETTERS[data[own[0]:own[-1]]]
        words, firsts = word_hashes(letters, spans - own[0])
        yield row, words, firsts, np.searchsorted(spans, own), spans


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words and the number of words in each of its sentences."""
    for batch in batches:
        words_out, sizes_out = [], []
        for _, words, firsts, docs, _ in _sentences(batch["text"]):
            for a, b in zip(docs[:-1], docs[1:]):
                words_out.append(words[firsts[a]:firsts[b]].tobytes())
                sizes_out.append(np.diff(firsts[a:b + 1]).astype(np.int32).tobytes())
        yield pa.RecordBatch.from_pydict({"label": batch["label"], "words": pa.array(words_out, pa.binary()),
                                          "sizes": pa.array(sizes_out, pa.binary())})


class ToxicityModel:
    """Weights of the words that matter, by sorted word hash, and the bias of a sentence."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, bias: float):
        self.words, self.weights, self.bias = words, weights, bias

    def sentence_risks(self, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The probability that each sentence is toxic; one without words is not."""
        full = np.diff(firsts) > 0
        risks = np.zeros(len(firsts) - 1)
        if full.any():
            place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            values = np.where(self.words[place] == words, self.weights[place], 0.0)
            risks[full] = 1 / (1 + np.exp(-self.bias - np.add.reduceat(values, firsts[:-1][full])))
        return risks


def train(docs: DataFrame, label_col: str = "toxic", text_col: str = "text", id_col: str = "doc_id",
          sample: int = SAMPLE, seed: int = 0) -> ToxicityModel:
    """Learn from about ``sample`` of the documents with a label of 0 or 1."""
    labelled = docs.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"))
    rows = sample_of(labelled, "id", sample).select("label", "text").mapInArrow(
        _bags, "label int, words binary, sizes binary").collect()
    return fit(rows, seed)


def fit(rows: list, seed: int = 0, rate: float = RATE, l1: float = L1) -> ToxicityModel:
    """Word weights from labelled bags of sentences; without any, nothing is toxic."""
    if not rows:
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), -np.inf)
    bags = [np.frombuffer(r["words"], np.uint64) for r in rows]
    known, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, bags)]), return_counts=True)
    known = np.append(known[counts >= LEAST_DOCS], np.uint64(2 ** 64 - 1))  # the last one stands for the bias
    bias = len(known) - 1
    examples = []
    for r, words in zip(rows, bags):
        sizes = np.frombuffer(r["sizes"], np.int32)
        sentence = np.repeat(np.arange(len(sizes)), sizes)
        place = np.minimum(np.searchsorted(known, words), bias)
        found = known[place] == words
        used = np.flatnonzero(sizes)
        distinct, number = np.unique(np.append(place[found], bias), return_inverse=True)
        examples.append((r["label"], distinct, number[:-1], np.searchsorted(used, sentence[found]), len(used)))
    model = Ftrl(len(known), 1, rate=rate, l1=l1, l2=0.1)
    rng = np.random.default_rng(seed)
    for _ in range(-(-STEPS // len(examples))):
        for i in rng.permutation(len(examples)):
            label, distinct, number, sentence, n = examples[i]
            if not n:
                continue
            weights = model.weights(distinct)[:, 0]
            scores = np.bincount(sentence, weights[number], n) + weights[-1]
            risks = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
            clean = np.exp(np.log1p(-np.minimum(risks, 1 - 1e-12)).sum())
            errors = -clean / max(1e-6, 1 - clean) * risks if label else risks
            gradient = np.bincount(number, errors[sentence], len(distinct))
            gradient[-1] = errors.sum()
            model.update(distinct, gradient[:, None])
    weights = model.weights()[:, 0]
    kept = np.append(np.flatnonzero(weights[:-1]), bias)
    return ToxicityModel(known[kept], np.append(weights[kept[:-1]], 0.0), float(weights[bias]))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """All columns plus score, predicted (1 from 0.5 on) and, if so, the worst sentence.

    Whole texts are read; a text without words, or null, scores 0. Columns of these names are
    replaced.
    """
    added = ["score", "predicted", "worst_sentence"]
    kept = [f for f in docs.schema if f.name.lower() not in added]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, worst = np.zeros(len(batch)), [None] * len(batch)
            data, _ = text_buffers(batch[text_col])
            for row, words, firsts, texts, spans in _sentences(batch[text_col]):
                risks = model.sentence_risks(words, firsts)
                clean = np.append(0, np.cumsum(np.log1p(-np.minimum(risks, 1 - 1e-12))))
                scores[row:row + len(texts) - 1] = 1 - np.exp(clean[texts[1:]] - clean[texts[:-1]])
                for i in np.flatnonzero(scores[row:row + len(texts) - 1] >= 0.5):
                    s = texts[i] + int(risks[texts[i]:texts[i + 1]].argmax())
                    worst[row + i] = data[spans[s]:spans[s + 1]].tobytes().decode().strip()
            columns = [batch[f.name] for f in kept]
            columns += [pa.array(np.clip(scores, 0, 1)), pa.array((scores >= 0.5).astype(np.int32)),
                        pa.array(worst, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept] + added)

    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(
        predict, f"{schema}, score double, predicted int, worst_sentence string")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; labels of a fifth of the documents are never learned from."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", (share_of_ids("doc_id", 5) == 0).alias("held_out"))
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = train(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    return score(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "score", "predicted", "worst_sentence")
