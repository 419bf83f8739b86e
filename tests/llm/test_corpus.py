"""Packing, archives, quality, toxicity, language model and benchmark search on made-up rows."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np

from tidelake.llm import ngram_model, toxicity
from tidelake.llm.conflict_packing import pack_documents
from tidelake.llm.decontamination import mark_items
from tidelake.llm.quality import judge, measure
from tidelake.llm.token_packing import best_fit, load_encoding, pack_tokens, rank_file, write_matrices
from tidelake.llm.warc import read_archives, write_archives

ODD_TEXTS = [None, "", "  a  b \n\n c's   d 12,3", "x\n", " \n ", "it's " * 900, "no break  space", "é" * 50]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 2}") for i, t in enumerate(texts)], "doc_id long, text string, source string")


def test_token_sequences_give_back_every_document(spark, scratch_dir):
    ranks = rank_file()
    encoding, parts = load_encoding(ranks), {}
    packed = pack_tokens(frame(spark, ODD_TEXTS), ranks, length=256)
    for row in packed.collect():
        ids, positions = (np.frombuffer(x, "<u4") for x in (row.input_ids, row.position_ids))
        assert len(ids) == len(positions) == 256 and row.cu_seqlens[0] == 0
        for k, (doc, start) in enumerate(zip(row.doc_ids, row.starts, strict=True)):
            own = slice(row.cu_seqlens[k], row.cu_seqlens[k + 1])
            parts[doc, start] = ids[own].tolist()
            assert positions[own].tolist() == list(range(own.stop - own.start))
    for i, text in enumerate(ODD_TEXTS):
        assert [t for key in sorted(parts) if key[0] == i for t in parts[key]] == [*encoding.encode_ordinary(text or ""), 50256]
    files = write_matrices(packed, scratch_dir).collect()
    assert sum(np.load(f"{scratch_dir}/{f.file}.input_ids.npy").shape[0] for f in files) == packed.count()
    assert pack_tokens(frame(spark, ODD_TEXTS).limit(0), ranks).count() == 0


def test_best_fit_takes_the_fullest_bin():
    assert best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]


def test_sequences_keep_sources_and_copies_apart(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choices("abcdef", k=draw.randint(0, 30))) for _ in range(150)] + ["same words here"] * 20 + [None, "long " * 130]
    docs = spark.createDataFrame([(i, t, f"s{draw.randint(0, 9)}" if i % 3 else "hot") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    source, words = {r.doc_id: r.source for r in docs.collect()}, {i: (t or "").split() for i, t in enumerate(texts)}
    size = Counter()
    for row in pack_documents(docs, capacity=50).collect():
        assert row.used == sum(row.lengths) <= 50
        assert len({source[i] for i in row.doc_ids}) == len({tuple(words[i]) for i in row.doc_ids}) == len(row.doc_ids)
        size.update(dict(zip(row.doc_ids, row.lengths, strict=True)))
    assert size == {i: len(w) + 1 for i, w in words.items()}


def test_sequences_keep_near_copies_apart(spark):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    base = draw.choices(words, k=80)
    copies = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 80, 4)]
    others = [" ".join(draw.choices(words, k=80)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate([*copies, *others])], "doc_id long, text string, source string")
    packed = pack_documents(docs, capacity=500).collect()
    assert sorted(i for row in packed for i in row.doc_ids) == list(range(60))
    assert all(sum(i < len(copies) for i in row.doc_ids) <= 1 for row in packed)
    assert max(len(row.doc_ids) for row in packed) > 2


def test_quality_counts_and_rules(spark):
    clean = "the cat sat on the mat and it was warm there for all of us"
    texts = [None, clean, "a b c d e f a b c d e x", "x\n\nx\n x", "go# now$ " * 10, " ".join(f"{w} {w}" for w in clean.split())]
    rows = {r.doc_id: r for r in judge(frame(spark, texts)).collect()}
    assert [rows[i].n_words for i in range(6)] == [0, 15, 12, 3, 20, 30]
    assert [rows[i].kept for i in range(6)] == [False, True, False, False, False, False]
    assert (rows[2].n_repeat_words, rows[3].n_dup_lines, rows[4].n_symbols, rows[5].broken_rules) == (10, 1, 20, ["echo_share"])


def test_lines_of_form_feeds_hold_no_word_and_lines_of_f_do(spark):
    counts = measure(frame(spark, ["f\nf\nff", "a\n\f\n\f\nb"])).collect()
    assert {r.doc_id: (r.n_lines, r.n_dup_lines) for r in counts} == {0: (3, 1), 1: (2, 0)}


def test_archives_round_trip(spark, scratch_dir):
    rows = [(1, "u", "x" * 2000), (5, "a b\r\nX: y", None), (3, None, "x" * 2000), (4, "é", "x" * 999), (7, "u", "x" * 999), (9, "é", "é" * 999), (8, "é", "é" * 999)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = write_archives(pages, scratch_dir, file_bytes=500)
    found = {r.page_id: r for r in read_archives(manifest, scratch_dir).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 3, 3: None, 4: None, 5: None, 7: None, 8: 9, 9: None}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (found[i].payload_digest, found[i].payload_bytes) == (hashlib.sha1(data).hexdigest(), len(data))
        assert found[i].payload == (None if found[i].refers_to else data)
    files = {r.file: r.bytes for r in manifest.collect()}
    first = {f: open(os.path.join(scratch_dir, f), "rb").read() for f in files}
    write_archives(pages, scratch_dir, file_bytes=500)
    assert {f: open(os.path.join(scratch_dir, f), "rb").read() for f in files} == first


def test_toxicity_is_learned_from_confirmed_and_unlabelled_texts(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(300)]

    def text(toxic):
        return " ".join(draw.choices(words, k=60) + toxic * draw.choices(["grolb", "snark", "veeble"], k=3))

    rows = [(i, text(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    model = toxicity.train(docs, docs.where("doc_id % 10 = 0 and doc_id < 400"), 0.2)
    scored = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert sum((scored[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600)) >= 190
    assert scored[600] == scored[601] < 0.5
    empty = toxicity.train(docs, docs.limit(0), 0.2)
    assert all(abs(r.score - 0.2) < 1e-9 for r in toxicity.score(docs, empty).collect())


def test_language_model_counts_and_prefers_what_it_has_seen(spark):
    texts = ["a b a c", "A b", None, "c c c b", "b a"]
    docs = frame(spark, texts)
    model = ngram_model.train(docs)
    counts = Counter(w for t in texts for w in [*(t or "").lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for row in ngram_model.score(docs, model).collect():
        tokens = [*(texts[row.doc_id] or "").lower().split(), None]
        assert row.n_tokens == row.n_known == len(tokens)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens))
    # What follows "a" is the end, a known word or, for one share, an unknown one.
    ends = {r.text: r.score for r in ngram_model.score(spark.createDataFrame([("a",), ("a a",), ("a b",), ("a c",), ("a zz",)], "text string"), model, "text").collect()}
    assert ends["a zz"] < min(ends["a b"], ends["a c"])
    assert ngram_model.score(docs, ngram_model.train(docs.limit(0))).where("n_known = 0").count() == len(texts)


def test_language_model_scores_by_triples(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefgh", [8, 7, 6, 5, 4, 3, 2, 1], k=draw.randint(0, 12))) for _ in range(60)]
    runs = Counter(run for t in texts for run in zip(["<", "<", *t.split()], ["<", *t.split(), ">"][: len(t.split()) + 1], [*t.split(), ">"]))
    pairs, words = Counter(), Counter()
    for (_, b, c), n in runs.items():
        pairs[b, c] += n if b == "<" else 1
    words.update(c for _, c in pairs)
    taken = [ngram_model.discounts([list(x.values()).count(k) for k in (1, 2, 3, 4)]) for x in (words, pairs, runs)]

    def chance(run):
        if not run:
            return 1 / (len(words) + 1)
        known = ({(w,): n for w, n in words.items()}, pairs, runs)[len(run) - 1]
        off = taken[len(run) - 1]
        after = [n for r, n in known.items() if r[:-1] == run[:-1]]
        if not after:
            return chance(run[1:])
        n = known.get(run, 0)
        return (n - off[min(n, 3)] + sum(off[min(k, 3)] for k in after) * chance(run[1:])) / sum(after)

    probes = [*texts[:20], "h h h h", "a zz b", ""]
    model = ngram_model.train(frame(spark, texts))
    for row in ngram_model.score(frame(spark, probes), model).collect():
        seen = ["<", "<", *(w for w in probes[row.doc_id].split()), ">"]
        want = sum(math.log10(chance(tuple(seen[k - 2: k + 1]))) for k in range(2, len(seen)))
        assert math.isclose(row.score, want, rel_tol=1e-9)


def test_benchmark_items_are_found_whatever_their_size(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    items = [" ".join(draw.choices(words, k=k)) for k in (3, 5, 8, 40, 300)] + [None]
    hidden = [" ".join(draw.choices(words, k=700)) + " " + (t or "").upper().replace(" ", ", ") + " " + " ".join(draw.choices(words, k=700)) for t in items]
    half = " ".join(items[3].split()[:20])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: [x.item for x in r.found_items] for r in mark_items(frame(spark, [*hidden, half, None, ""]), benchmark).collect()}
    assert found == {0: [], 1: [1], 2: [2], 3: [3], 4: [4], 5: [], 6: [], 7: [], 8: []}
    assert mark_items(frame(spark, hidden), benchmark.limit(0)).where("size(found_items) = 0").count() == 6
