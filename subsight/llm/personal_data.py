"""Personal data in texts: exact patterns plus a character-level BiLSTM-CRF tagger.

Patterns find e-mail and IP addresses, card and phone numbers. They take the longest stretch that
looks right, so a card number with another number after it fails its checksum and is lost. The
tagger, a bidirectional LSTM with CRF transitions in NumPy, finds such cases. It learns from the
spans that patterns find, as they stand and with other numbers put next to them, where only the
known value is tagged. What it marks is taken in whole digit groups and counts if it passes the
same checks.

Every kind contains a digit or an @, so only windows near one are tagged. Windows overlap by half;
each character's tag comes from the window in which it is most central, and spans are read off the
joined tags of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.corpus import read_table, sample_of

KINDS = ("email", "ip", "card", "phone")
TAGS = 1 + 2 * len(KINDS)  # outside, then first and further characters of every kind
WINDOW, STRIDE = 96, 48
EMBEDDING, HIDDEN = 12, 24
SAMPLE = 4000
STEPS, BATCH = 450, 64
# Examples with another number next to it that are made of each card and phone number.
CROWDED = 4

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Number runs are taken whole, so a long run of digits is read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")
_IS_TRIGGER = np.isin(np.arange(256), list(b"0123456789@"))


def is_valid(kind: str, value: str) -> bool:
    """The check that a value of a kind must pass."""
    if kind == "email":
        local, _, domain = value.partition("@")
        return bool(local) and not local.strip(LOCAL_PART) and bool(DOMAIN.fullmatch(domain))
    if kind == "ip":
        return bool(IP.fullmatch(value)) and all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in value.split("."))
    digits = [int(c) for c in value if "0" <= c <= "9"]
    if kind == "phone":
        return bool(PHONE.fullmatch(value)) and 9 <= len(digits) <= 15
    doubled = [d if i % 2 == 0 else (2 * d - 1) % 9 + 1 if d else 0 for i, d in enumerate(reversed(digits))]
    return bool(CARD.fullmatch(value)) and 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of all valid leftmost matches, in order."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start, free = free + len(before.rstrip(LOCAL_PART)), at + 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, 0, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    for number, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        spans += [(m.start(), number, m.end()) for m in pattern.finditer(text) if is_valid(KINDS[number], m[0])]
    return sorted(spans)


def _windows(codes: np.ndarray) -> np.ndarray:
    """Starts of the windows near digits and @ signs; the first may lie before the text."""
    near = np.unique(np.flatnonzero(_IS_TRIGGER[codes]) // STRIDE)
    return np.unique((near[:, None] + np.array([-2, -1, 0, 1])).ravel()) * STRIDE


def _codes(text: str) -> np.ndarray:
    """One small number per character."""
    return np.frombuffer(text.encode("ascii", "replace"), np.uint8)


def _take(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The windows' values, zero beyond either end."""
    padded = np.concatenate([np.zeros(2 * STRIDE, values.dtype), values, np.zeros(WINDOW + STRIDE, values.dtype)])
    return padded[(starts + 2 * STRIDE)[:, None] + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Tagger:
    """The network's weights, its training step and decoding."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def weights(*shape):
            return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.w = {"embed": weights(128, EMBEDDING) * 3, "out": weights(2 * HIDDEN, TAGS),
                  "out_bias": np.zeros(TAGS, np.float32), "moves": np.zeros((TAGS, TAGS), np.float32)}
        for side in ("right", "left"):
            self.w |= {f"{side}_in": weights(EMBEDDING, 4 * HIDDEN), f"{side}_back": weights(HIDDEN, 4 * HIDDEN),
                       f"{side}_bias": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)}

    def _read(self, embedded: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, with what its gradient needs."""
        steps = embedded @ self.w[f"{side}_in"] + self.w[f"{side}_bias"]
        n, length, _ = steps.shape
        hidden, cell = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
        states, kept = np.empty((n, length, HIDDEN), np.float32), []
        for t in range(length) if side == "right" else range(length - 1, -1, -1):
            gates = steps[:, t] + hidden @ self.w[f"{side}_back"]
            enter, forget, leave = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN:])
            before, cell = (hidden, cell), forget * cell + enter * new
            squashed = np.tanh(cell)
            hidden = leave * squashed
            states[:, t] = hidden
            kept.append((t, before, enter, forget, leave, new, squashed))
        return states, kept

    def _read_gradient(self, side: str, embedded, kept, from_states, grads) -> np.ndarray:
        to_steps = np.zeros((*embedded.shape[:2], 4 * HIDDEN), np.float32)
        to_hidden = to_cell = np.float32(0)
        for t, (hidden, cell), enter, forget, leave, new, squashed in reversed(kept):
            to_hidden = to_hidden + from_states[:, t]
            to_cell = to_cell + to_hidden * leave * (1 - squashed ** 2)
            step = np.concatenate([
                to_cell * new * enter * (1 - enter), to_cell * cell * forget * (1 - forget),
                to_hidden * squashed * leave * (1 - leave), to_cell * enter * (1 - new ** 2)], axis=1)
            grads[f"{side}_back"] += hidden.T @ step
            to_steps[:, t] = step
            to_hidden, to_cell = step @ self.w[f"{side}_back"].T, to_cell * forget
        grads[f"{side}_in"] += np.einsum("nte,ntg->eg", embedded, to_steps, optimize=True)
        grads[f"{side}_bias"] += to_steps.sum(axis=(0, 1))
        return to_steps @ self.w[f"{side}_in"].T

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """The CRF's negative log-likelihood per window and its gradient."""
        w, (n, length) = self.w, codes.shape
        embedded = w["embed"][codes]
        (right, kept_right), (left, kept_left) = self._read(embedded, "right"), self._read(embedded, "left")
        states = np.concatenate([right, left], axis=2)
        scores = states @ w["out"] + w["out_bias"]
        # Forward and backward passes over likelihoods, each position scaled to sum to one.
        top = scores.max(axis=2, keepdims=True)
        emitted, moves = np.exp(scores - top), np.exp(w["moves"])
        forward, scale = emitted.copy(), np.empty((n, length, 1))
        for t in range(length):
            if t:
                forward[:, t] *= forward[:, t - 1] @ moves
            scale[:, t] = forward[:, t].sum(axis=1, keepdims=True)
            forward[:, t] /= scale[:, t]
        backward, after = np.ones_like(forward), emitted / scale
        for t in range(length - 1, 0, -1):
            after[:, t] *= backward[:, t]
            backward[:, t - 1] = after[:, t] @ moves.T
        row, col = np.arange(n)[:, None], np.arange(length)
        truth = scores[row, col, tags].sum() + w["moves"][tags[:, :-1], tags[:, 1:]].sum()
        total = np.log(scale).sum() + top.sum()
        to_scores = forward * backward
        to_scores[row, col, tags] -= 1
        pairs = moves * (forward[:, :-1].reshape(-1, TAGS).T @ after[:, 1:].reshape(-1, TAGS))
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["moves"] = pairs
        grads["out"] = np.einsum("nth,ntk->hk", states, to_scores, optimize=True)
        grads["out_bias"] = to_scores.sum(axis=(0, 1))
        to_states = to_scores @ w["out"].T
        to_embedded = (self._read_gradient("right", embedded, kept_right, to_states[..., :HIDDEN], grads)
                       + self._read_gradient("left", embedded, kept_left, to_states[..., HIDDEN:], grads))
        np.add.at(grads["embed"], codes, to_embedded)
        return float(total - truth) / n, {k: g / n for k, g in grads.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = STEPS, seed: int = 0) -> None:
        """Adam over random batches of windows."""
        rng = np.random.default_rng(seed)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1 if len(codes) else 1):
            batch = rng.integers(0, len(codes), BATCH)
            _, grads = self.gradients(codes[batch], tags[batch])
            rate = 0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for k, g in grads.items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.999 * spread[k] + 0.001 * g ** 2
                self.w[k] -= (rate * mean[k] / (np.sqrt(spread[k]) + 1e-8)).astype(np.float32)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The most likely tags of each window."""
        embedded = self.w["embed"][codes]
        states = np.concatenate([self._read(embedded, side)[0] for side in ("right", "left")], axis=2)
        scores = states @ self.w["out"] + self.w["out_bias"]
        best, came_from = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + self.w["moves"]
            came_from[:, t] = paths.argmax(axis=1)
            best = scores[:, t] + paths.max(axis=1)
        tags = np.empty(codes.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, 0, -1):
            tags[:, t - 1] = came_from[np.arange(len(codes)), t, tags[:, t]]
        return tags


def _tags(text: str, spans: list[tuple[int, int, int]]) -> np.ndarray:
    tags = np.zeros(len(text), np.uint8)
    for start, kind, end in spans:
        tags[start:end] = 2 + 2 * kind
        tags[start] = 1 + 2 * kind
    return tags


def crowded(text: str, span: tuple[int, int, int], rng: np.random.Generator) -> tuple[str, tuple[int, int, int]]:
    """A span's surroundings with another number before or after it, and where it lies then."""
    start, kind, end = span
    number = "".join(map(str, rng.integers(0, 10, rng.integers(1, 7))))
    gap, after = rng.choice([" ", "-", " "]), kind == KINDS.index("phone") or rng.random() < 0.6
    left, value, right = text[max(0, start - WINDOW):start], text[start:end], text[end:end + WINDOW]
    if not after:
        left += number + gap
    return left + value + (gap + number if after else "") + right, (len(left), kind, len(left) + len(value))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of labelled text: characters and tags of the spans patterns find, as they are and crowded."""
    for batch in batches:
        for text in batch["text"].to_pylist():
            spans = pattern_spans(text)
            rng = np.random.default_rng(len(text))
            examples = [(text, spans)] + [(t, [s]) for t, s in (
                crowded(text, span, rng) for span in spans if KINDS[span[1]] in ("card", "phone") for _ in range(CROWDED))]
            for written, found in examples:
                codes, tags = _codes(written), _tags(written, found)
                starts = _windows(codes)
                if written is not text:  # only what surrounds the value: other values there are not tagged
                    starts = starts[(starts < found[0][2]) & (starts + WINDOW > found[0][0])]
                yield pa.RecordBatch.from_pydict({"codes": [x.tobytes() for x in _take(codes, starts)],
                                                  "tags": [x.tobytes() for x in _take(tags, starts)]})


def train(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", sample: int = SAMPLE) -> Tagger:
    """A tagger fitted to the pattern matches in about ``sample`` texts with a digit or @."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.col("text").rlike(TRIGGER.pattern))
    windows = sample_of(texts, "id", sample).select("text").mapInArrow(_examples, "codes binary, tags binary").toArrow()
    tagger = Tagger()
    codes, tags = (np.frombuffer(b"".join(windows[c].to_pylist()), np.uint8).reshape(-1, WINDOW) for c in ("codes", "tags"))
    tagger.fit(codes % 128, tags)
    return tagger


def _tagged_spans(text: str, starts: np.ndarray, tags: np.ndarray) -> list[tuple[int, int, int]]:
    """Valid spans in the joined tags; each window gives those of its middle."""
    edge = (WINDOW - STRIDE) // 2
    at, k = np.nonzero(tags[:, edge:edge + STRIDE])
    positions, kinds = starts[at] + edge + k, tags[at, edge + k]
    spans = []
    for p, tag in zip(positions.tolist(), kinds.tolist()):
        kind = (tag - 1) // 2
        if tag % 2 == 0 and spans and spans[-1][1] == kind and spans[-1][2] == p:
            spans[-1] = (spans[-1][0], kind, p + 1)
        else:
            spans.append((p, kind, p + 1))
    spans = [_whole_groups(text, s) for s in spans if 0 <= s[0] and s[2] <= len(text)]
    return [s for s in dict.fromkeys(spans) if is_valid(KINDS[s[1]], text[s[0]:s[2]])]


def _whole_groups(text: str, span: tuple[int, int, int]) -> tuple[int, int, int]:
    """The span of a card or phone number, moved to the borders of the digit groups it begins and ends in."""
    start, kind, end = span
    if KINDS[kind] in ("card", "phone"):
        while start < end and not text[start] in "+0123456789":
            start += 1
        while start < end and not text[end - 1] in "0123456789":
            end -= 1
        # Digit groups of numbers are short; a longer run is no such number.
        for _ in range(20):
            start -= start > 0 and text[start] in "0123456789" and text[start - 1] in "+0123456789"
            end += end < len(text) and text[end] in "0123456789"
    return start, kind, end


def _apart_from(spans: list[tuple], more: list[tuple]) -> list[tuple]:
    """Those of ``more`` that overlap none of ``spans``; both are in order of their starts."""
    reach = np.maximum.accumulate([0] + [end for _, _, end in spans])
    starts = np.array([start for start, _, _ in spans])
    # Of the spans that start before one's end, the furthest end must not pass its start.
    return [s for s in more if reach[np.searchsorted(starts, s[2])] <= s[0]]


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """All columns plus counts of pattern matches per kind, pattern_spans and spans.

    Spans are written kind:start:end, in characters with the end excluded, by start and then kind.
    ``spans`` adds what the tagger finds where no pattern matched. Whole texts are read; a null or
    clean text has zero counts and empty strings. Columns of these names are replaced.
    """
    added = [f"n_{k}" for k in KINDS] + ["pattern_spans", "spans"]
    kept = [f for f in docs.schema if f.name.lower() not in added]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((len(KINDS), len(batch)), np.int64)
            base, full = [""] * len(batch), [""] * len(batch)
            found, windows = [], [np.zeros((0, WINDOW), np.uint8)]
            for row, value in enumerate(batch[text_col]):
                text = value.as_py()
                if text and TRIGGER.search(text):
                    codes = _codes(text)
                    found.append((row, text, _windows(codes)))
                    windows.append(_take(codes, found[-1][2]) % 128)
            windows = np.concatenate(windows)
            tags = np.concatenate([np.zeros((0, WINDOW), np.int8)] + [
                tagger.decode(windows[i:i + 4096]) for i in range(0, len(windows), 4096)])
            for row, text, starts in found:
                own, tags = tags[:len(starts)], tags[len(starts):]
                spans = pattern_spans(text)
                for _, kind, _ in spans:
                    counts[kind, row] += 1
                base[row] = _written(spans)
                more = _tagged_spans(text, starts, own)
                full[row] = _written(sorted(spans + _apart_from(spans, more)))
            columns = [batch[f.name] for f in kept] + [pa.array(c) for c in counts] + [pa.array(base), pa.array(full)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in kept] + added)

    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(
        search, f"{schema}, {counts}, pattern_spans string, spans string")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts, a digest of the pattern matches, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find(docs, train(docs)).select(
        "doc_id", *[f"n_{k}" for k in KINDS],
        F.sha2(F.col("pattern_spans").cast("binary"), 256).alias("base_sha256"), "spans")
