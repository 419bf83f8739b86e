"""Personal data by rule against plain patterns, and what the tagger adds; all addresses and numbers are made up."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tidelake.llm import personal_data
from tidelake.llm.personal_data import find_personal_data, plain_spans, tagged_spans, train
from tidelake.llm.sequence_tagger import Tagger, input_numbers

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return 13 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(digits)) % 10 == 0


FITS = {"email": lambda t: True, "ip": lambda t: all(int(p) <= 255 for p in t.split(".")), "card": luhn, "phone": lambda t: 9 <= sum(c.isdigit() for c in t) <= 15}


def by_pattern(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if FITS[k](m[0])]


def test_rules_equal_plain_patterns():
    draw = random.Random(1)
    parts = ["a", "é", "@", "@b.c", ".", "-", " ", "+1", "(2)", "12", "0255", "256", "1.2.3.4", "4111 1111 1111 1111", "\n", "_", "555-0100"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(5000)]
    for text in ["", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "9" * 200, *texts]:
        assert plain_spans(text) == by_pattern(text), text
    assert plain_spans("1" * 10**6 + "a" * 10**6 + "@") == []


def document(draw, kind):
    words = " ".join("".join(draw.choices("abdehilnorst", k=draw.randint(2, 8))) for _ in range(30))
    n = draw.randint
    own = {"email": f"{words[:4].strip()}.{n(1, 99)}@mail{n(1, 9)}.example.com", "ip": ".".join(str(n(0, 255)) for _ in range(4)), "phone": f"+1 ({n(100, 999)}) 555-{n(1000, 9999)}", "card": None, "none": str(n(0, 10**12))}[kind]
    if kind == "card":
        own = next(c for c in (str(n(10**15, 10**16 - 1)) for _ in range(1000)) if luhn(c))
    return f"{words} {own} {words[::-1]}"


def test_tagger_adds_forms_that_the_rules_miss(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "STEPS", 200)
    draw = random.Random(2)
    kinds = [*personal_data.KINDS, "none"]
    docs = spark.createDataFrame([(i, document(draw, kinds[i % 5]), i) for i in range(1200)], "doc_id long, text string, start int")
    tagger = train(docs)
    new, want = [], []
    for i in range(200):
        text = document(draw, kinds[i % 4])
        kind, a, b = plain_spans(text)[0]
        form = personal_data._rewritten(kind, text[a:b], draw)
        new.append(text[:a] + form + text[b:])
        want.append((kind, a, a + len(form)))
    assert np.mean([w in found for w, found in zip(want, tagged_spans(new, tagger), strict=True)]) > 0.8
    clean = [document(draw, "none") for _ in range(200)]
    assert sum(map(len, tagged_spans(clean, tagger))) <= 4

    texts = [None, "", new[0], "x" * 100_000 + " 1.2.3.4", "1 " * 3000]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts * 2)), "spans long, text string").withColumnRenamed("spans", "kind"), tagger).collect()
    assert len(rows) == 10 and [r.kind for r in rows] == list(range(10))
    assert [[tuple(s) for s in r.plain_spans] for r in rows[:5]] == [plain_spans(t or "") for t in texts]
    assert all(set(r.plain_spans) <= set(r.spans) for r in rows)


def test_tagger_reads_whole_texts():
    """An address without digits, @ or "dot", made up for the test, is read wherever it stands."""
    class Recorder:
        def __init__(self):
            self.read = []

        def find(self, inputs):
            self.read += [row[row > 0] for row in inputs]
            return np.zeros(0, np.int64), np.zeros((0, 0), np.int64), np.zeros((0, 0))

    texts = ["", "x", "write to jane [at] example.org " + "a b " * 200, "é" * 48, "é" * 241, "word " * 48]
    seen = Recorder()
    assert tagged_spans(texts, seen) == [[] for _ in texts] and tagged_spans([], seen) == []
    shared, pieces = personal_data.SHARED, iter(seen.read)
    for text in texts[1:]:
        whole = next(pieces)
        while len(whole) < len(text):
            more = next(pieces)
            assert (whole[-shared:] == more[:shared]).all()
            whole = np.concatenate([whole, more[shared:]])
        assert (whole == input_numbers(text)).all()
    assert next(pieces, None) is None


def test_search_skips_no_labels():
    """Windows that are left out of the search have no label in their best path."""
    draw = np.random.default_rng(3)
    tagger = Tagger.new(5, seed=3)
    tagger.weights["out"] *= 20
    tagger.weights["out_bias"][0] = 4
    tagger.weights["follow"] = draw.normal(0, 1, (5, 5)).astype(np.float32)
    inputs = draw.integers(0, 90, (400, 12))
    plain = tagger._run(inputs)[0] @ tagger.weights["out"] + tagger.weights["out_bias"]
    assert np.allclose(tagger.scores(inputs).transpose(2, 1, 0), plain, atol=1e-4)
    paths, chances = tagger._best_paths(plain)
    rows, found, sure = tagger.find(inputs)
    assert 0 < len(rows) < 400 and (rows == np.flatnonzero(paths.any(axis=1))).all()
    assert (found == paths[rows]).all() and np.allclose(sure, chances[rows], atol=1e-3)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(None,), ("no data here",)], "text string")
    assert train(docs) is None and train(docs.limit(0)) is None
    assert [r.spans for r in find_personal_data(docs, None).collect()] == [[], []]


def test_choosing_windows_reads_the_texts_once(spark):
    """The addresses are made up for the test."""
    read = spark.sparkContext.accumulator(0)

    def seen(text):
        read.add(1)
        return text

    docs = spark.range(40).select(F.udf(seen)(F.format_string("mail to user%d@example.org or room %d", "id", "id")).alias("text"))
    found, others = personal_data._sampled(docs)
    assert len(found) == 40 and others == [] and read.value == 40
