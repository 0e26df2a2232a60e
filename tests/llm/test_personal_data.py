"""Personal data: patterns against plain regular expressions, the tagger's gradient and odd texts."""

import os
import re

import numpy as np
import pytest

from subsight.llm import personal_data as pii

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(value):
    total = 0
    for i, d in enumerate(int(c) for c in reversed(value) if c.isdigit()):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def _plain_spans(text):
    found = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            n = sum(c.isdigit() for c in m[0])
            ok = (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                  or kind == "card" and 12 <= n <= 19 and _luhn(m[0]) or kind == "phone" and 9 <= n <= 15)
            if ok:
                found.append((m.start(), k, m.end()))
    return sorted(found)


def test_patterns_match_plain_expressions():
    # Made-up strings that look like personal data, joined at random.
    parts = ["a@b.c_d@e.f", "x.y@mail.example.com", "@@", "u@v", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111-1111 1111",
             "4111111111111112", "+1 (212) 555-0199", "++44", "+9", " ", ".", "-", "é@é.fr", "0", "zz", "+49 30 (12) 34-56.78", "00000000000000"]
    rng = np.random.default_rng(0)
    for _ in range(4000):
        text = "".join(rng.choice(parts, rng.integers(1, 7)))
        assert pii.pattern_spans(text) == _plain_spans(text), text
    for long in ("9" * 300_000, "a" * 300_000, "@" * 300_000, "a." * 150_000 + "@", "+1" * 150_000, "1." * 150_000):
        pii.pattern_spans(long)


def test_gradient():
    tagger, rng = pii.Tagger(1), np.random.default_rng(0)
    tagger.w = {k: v.astype(np.float64) for k, v in tagger.w.items()}
    codes, tags = rng.integers(0, 128, (2, pii.WINDOW)), rng.integers(0, pii.TAGS, (2, pii.WINDOW))
    _, grads = tagger.gradients(codes, tags)
    for name, w in tagger.w.items():
        at = (codes[0, 3], 1) if name == "embed" else tuple(rng.integers(0, s) for s in w.shape)
        old, losses = w[at], []
        for step in (1e-3, -1e-3):
            w[at] = old + step
            losses.append(tagger.gradients(codes, tags)[0])
        w[at] = old
        assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=1e-2, abs=1e-3)


@pytest.fixture(scope="module")
def tagger(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    return pii.train(docs.where("doc_id % 2 = 0"))


def test_tagger_finds_held_out_spans(spark, tagger):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    wanted = found = 0
    for row in docs.where("doc_id % 2 = 1").where("text rlike '[0-9@]'").select("text").limit(1500).collect():
        codes = pii._codes(row.text)
        starts = pii._windows(codes)
        own = pii._tagged_spans(row.text, starts, tagger.decode(pii._take(codes, starts) % 128))
        truth = set(pii.pattern_spans(row.text))
        wanted, found = wanted + len(truth), found + len(truth & set(own))
    assert wanted > 100 and found / wanted > 0.8


def test_tagger_finds_what_the_patterns_lose(spark, tagger):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    rng, lost = np.random.default_rng(6), []
    for row in docs.where("doc_id % 2 = 1").where("text rlike '[0-9]{3}'").select("text").collect():
        for span in pii.pattern_spans(row.text):
            if pii.KINDS[span[1]] in ("card", "phone"):
                text, span = pii.crowded(row.text, span, rng)  # another number follows or comes before
                if all(end <= span[0] or span[2] <= start for start, _, end in pii.pattern_spans(text)):
                    lost.append((text, span))
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(lost)], "doc_id long, text string")
    found = {r.doc_id: r.spans.split(",") for r in pii.find(df, tagger).collect()}
    hits = sum(f"{pii.KINDS[kind]}:{start}:{end}" in found[i] for i, (_, (start, kind, end)) in enumerate(lost))
    assert len(lost) > 60 and hits > 0.8 * len(lost)


def test_odd_texts(spark, tagger):
    texts = [None, "", "no data", "mail a.b@example.com", "é 10.0.0.1 10.0.0.1", "x" * 200_000 + " +1 (212) 555-0199", "7"]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] + [(None, texts[3], None)] * 2,
                               "doc_id long, text string, spans string")
    got = pii.find(df, tagger).collect()
    assert [r.n_email for r in got] == [0, 0, 0, 1, 0, 0, 0, 1, 1] and [r.n_ip for r in got][4] == 2
    assert got[3].pattern_spans == "email:5:20" and got[5].n_phone == 1 and got[0].spans == ""
    for r in got:
        assert set(r.pattern_spans.split(",")) <= set(r.spans.split(","))
    assert pii.find(df.limit(0), tagger).count() == 0
