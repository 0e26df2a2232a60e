"""Stretches of a text that repeat one passage over and over, to the word.

A run is a stretch of words that is equal to itself moved by its period, is at least four periods
and six words long, and cannot be extended. If it has period q, one of the places 0, 3q, 6q, ... is
followed, q words on, by the same word, and from there the run reaches as far as both places go on
alike in both directions. So each period is tried on its own grid, which takes n log n places.

How far two places go on alike is compared word by word only for a few words. Beyond them it comes
from an index of every few suffixes: for any two places a small common distance leads to places
that are both in a difference cover and hence in the index, which holds the sorted suffixes, the
common length of neighbours and a sparse table of minima over those lengths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_PERIODS = 4
LEAST_WORDS = 6
# Every number modulo 31 is a difference of two of these.
CYCLE, COVER = 31, (1, 5, 11, 24, 25, 27)
# Characters of text and places of the grid worked on at once; one longer text is taken whole.
BATCH_CHARS = 1 << 20
GRID_PLACES = 1 << 21


def _shifts() -> np.ndarray:
    """For places i and j modulo the cycle, the least distance that takes both into the cover."""
    member = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
    table = np.zeros((CYCLE, CYCLE), np.int64)
    for i in range(CYCLE):
        for j in range(CYCLE):
            table[i, j] = np.flatnonzero(member[i:i + CYCLE] & member[j:j + CYCLE])[0]
    return table


SHIFTS = _shifts()


def alike(words: np.ndarray, i: np.ndarray, j: np.ndarray, most: int) -> np.ndarray:
    """Number of equal words from the places i and j on, counted up to ``most``."""
    count, still = np.zeros(len(i), np.int64), np.arange(len(i))
    for t in range(most):
        still = still[words[i[still] + t] == words[j[still] + t]]
        if not len(still):
            break
        count[still] += 1
    return count


class SuffixIndex:
    """Common lengths of suffixes that start at covered places of a row of word numbers.

    Texts in the row are to be followed by a number of their own, which ends every comparison.
    """

    def __init__(self, words: np.ndarray):
        places = np.flatnonzero(np.isin(np.arange(len(words)) % CYCLE, COVER))
        self.number = np.full(len(words) + 1, -1)
        self.number[places] = np.arange(len(places))
        # Names in lexicographic order, first for one cycle of words, then for twice as many each time.
        padded = np.append(words, np.zeros(CYCLE, words.dtype)).astype(">u4")
        cycles = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, CYCLE)[places])
        names = [np.unique(cycles.view(f"V{4 * CYCLE}").ravel(), return_inverse=True)[1].ravel()]
        reach = CYCLE
        while len(places) and names[-1].max() < len(places) - 1:
            after = self.number[np.minimum(places + reach, len(words))]
            pairs = names[-1] * (len(places) + 1) + np.where(after < 0, 0, names[-1][after] + 1)
            names.append(np.unique(pairs, return_inverse=True)[1])
            reach *= 2
        self.rank = names[-1]
        order = places[np.argsort(self.rank)]
        first, second = order[:-1].copy(), order[1:].copy()
        for named in reversed(names[:-1]):
            reach //= 2
            a, b = self.number[np.minimum(first, len(words))], self.number[np.minimum(second, len(words))]
            step = np.where((a >= 0) & (b >= 0) & (named[a] == named[b]), reach, 0)
            first += step
            second += step
        common = first - order[:-1] + alike(padded, first, second, CYCLE)
        self.minima = [common]
        while 2 << len(self.minima) - 1 <= len(common):
            last, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common start of the suffixes at different covered places i and j."""
        a, b = self.rank[self.number[i]], self.rank[self.number[j]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(i), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << int(k))])
        return out


class Texts:
    """Several texts in one row of word numbers, with a number of its own before and after each."""

    def __init__(self, numbers: np.ndarray, lengths: np.ndarray):
        self.lengths = lengths
        self.first = np.cumsum(lengths) - lengths + np.arange(len(lengths)) + 1
        self.row = np.arange(len(numbers) + len(lengths) + 1) + int(numbers.max(initial=0)) + 1
        self.row[np.arange(len(numbers)) + np.repeat(np.arange(len(lengths)) + 1, lengths)] = numbers
        self.numbers, self.indexes = numbers, {}

    def grid(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(text, period, place in the row) for every period and each third multiple of it."""
        periods = self.lengths // LEAST_PERIODS
        text = np.repeat(np.arange(len(periods)), periods)
        period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
        stride = (LEAST_PERIODS - 1) * period
        places = (self.lengths[text] - period - 1) // stride + 1
        total = np.cumsum(places)
        start = 0
        while start < len(text):
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + GRID_PLACES, "right")))
            pair = np.repeat(np.arange(start, end), places[start:end])
            nth = np.arange(len(pair)) - (total[pair] - places[pair] - done)
            yield text[pair], period[pair], self.first[text[pair]] + nth * stride[pair]
            start = end

    def reach(self, text: np.ndarray, i: np.ndarray, j: np.ndarray, back: bool) -> np.ndarray:
        """How many words the places i and j of a text go on alike, or those before them backwards."""
        row = self.row[::-1] if back else self.row
        if back:
            i, j = len(row) - i, len(row) - j
        count = alike(row, i, j, CYCLE)
        far = np.flatnonzero(count == CYCLE)
        if len(far):
            shift = SHIFTS[i[far] % CYCLE, j[far] % CYCLE]
            if back not in self.indexes:
                self.indexes[back] = SuffixIndex(row)
            count[far] = shift + self.indexes[back].common(i[far] + shift, j[far] + shift)
        return count


def find_runs(numbers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """(text, start, length, period) of every run, in that order, of texts given as word numbers."""
    texts, found = Texts(numbers, lengths), [np.zeros((0, 4), np.int64)]
    for text, period, place in texts.grid():
        same = np.flatnonzero(texts.row[place] == texts.row[place + period])
        text, period, place = text[same], period[same], place[same]
        # A long run needs the index; most places are settled by a few words and are dropped first.
        need = np.maximum((LEAST_PERIODS - 1) * period, LEAST_WORDS - period)
        few = alike(texts.row, place, place + period, CYCLE)
        back = texts.row[::-1]
        few += alike(back, len(back) - place, len(back) - place - period, CYCLE)
        likely = np.flatnonzero((few >= need) | (few >= CYCLE))
        text, period, place = text[likely], period[likely], place[likely]
        after = texts.reach(text, place, place + period, back=False)
        before = texts.reach(text, place, place + period, back=True)
        run = np.flatnonzero(after + before >= need[likely])
        found.append(np.stack([text, place - before - texts.first[text], after + before + period, period], 1)[run])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run is also found with multiples of its period, which give the same stretch.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _runs_of(ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    words = [WORD.findall(t or "") for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    numbers = pa.array([w for ws in words for w in ws], pa.string()).dictionary_encode().indices
    runs = find_runs(numbers.to_numpy().astype(np.int64), lengths)
    bounds = np.searchsorted(runs[:, 0], np.arange(len(words) + 1))
    for d in np.unique(runs[:, 0]):
        kept = np.zeros(lengths[d] + 1, np.int64)
        own = runs[bounds[d]:bounds[d + 1]]
        np.add.at(kept, own[:, 1] + own[:, 3], 1)
        np.add.at(kept, own[:, 1] + own[:, 2], -1)
        words[d] = compress(words[d], np.cumsum(kept) == 0)
    values = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(runs[:, c])) for c in (1, 2, 3)],
                                        fields=list(RUNS.value_type))
    return pa.RecordBatch.from_pydict({
        "id": ids, "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values, type=RUNS),
        "collapsed": pa.array([" ".join(w) for w in words], pa.string())})


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start, chars, texts = 0, 0, []
        for row, text in enumerate(batch["text"], 1):
            texts.append(text.as_py())
            chars += len(texts[-1] or "")
            if chars >= BATCH_CHARS or row == len(batch):
                yield _runs_of(batch["id"].slice(start, row - start), texts)
                start, chars, texts = row, 0, []


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, its runs and the text without the repetitions.

    ``runs`` lists (start, length, period) in words, by start and then period. ``collapsed`` has the
    words joined by a space, without those that lie in a run after its first period. Words are
    separated by ASCII white space. A null or blank text has no runs and an empty ``collapsed``;
    repeated rows are worked on each; an empty table gives no rows. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_by_size, (
        f"id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )).withColumnRenamed("id", id_col)


def run_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``periodic_runs``: the number of runs, the longest one, and checksums of runs and text.

    The longest run comes with its number of periods in thousandths; of equally long ones the first
    counts, then the one of least period. Without a run its four columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("longest")
    return found.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), (-best["start"]).alias("start"), best["length"].alias("length"),
        (-best["period"]).alias("period"),
        F.floor(1000 * best["length"] / -best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
