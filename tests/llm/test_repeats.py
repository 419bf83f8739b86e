"""Repeats, repeated lines and near duplicates against brute-force versions, on made-up texts."""

import random
from collections import defaultdict

import pytest
from xxhash import xxh64_intdigest

from tidelake.llm import line_dedup
from tidelake.llm.simhash import near_duplicates, one_per_group
from tidelake.llm.substring_dedup import remove_repeats

WORDS = [f"w{i}" for i in range(400)]


def near_copies(seed):
    """Documents of near-copied lines, with null, empty, blank and repeated ones."""
    draw = random.Random(seed)
    base = [draw.choices(WORDS, k=draw.randint(5, 60)) for _ in range(10)]

    def line():
        words = list(draw.choice(base))
        for _ in range(draw.choice([0, 1, 1, 2])):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        return " ".join(words)

    rows = [(i, "\n".join(line() for _ in range(draw.randint(0, 5)))) for i in range(90)]
    return [*rows, (900, None), (901, ""), (902, " \n\n x"), (903, "a " * 60), (904, "a b " * 40), (905, rows[5][1])]


def frame(spark, rows):
    """With extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, id int, mark string")


def test_windows_that_start_earlier_are_removed(spark):
    rows = near_copies(1)
    seen, want = set(), {}
    for i, text in rows:
        words = (text or "").split()
        covered = set()
        for p in range(len(words) - 19):
            window = tuple(words[p: p + 20])
            if window in seen:
                covered.update(range(p, p + 20))
            seen.add(window)
        want[i] = (len(words), len(covered), " ".join(w for k, w in enumerate(words) if k not in covered))
    found = remove_repeats(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == want
    assert len(found) == len(rows) and any(n for _, n, _ in want.values())


@pytest.mark.parametrize("block", [7, 2000])
def test_lines_that_match_an_earlier_one_are_removed(spark, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK", block)
    short = [(906, "all rights reserved.\n\nw1\nall rights\nw1 w2 w3 w4"), (907, "All  rights reserved.\n\nrights all\n w1\nw1 w2 w3 w4 w5"), (908, "w1 w2 w3 w4")]
    rows, earlier, want = near_copies(2) + short, [], {}
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = line.lower().split()
            runs = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
            if not any(len(runs & x) >= 0.8 * len(runs | x) for x in earlier if runs):
                kept.append(line)
            if runs:
                earlier.append(runs)
        want[i] = None if text is None else "\n".join(kept)
    found = line_dedup.remove_repeated_lines(frame(spark, rows))
    assert found.columns == ["doc_id", "text", "id", "mark", "n_dropped_lines"]
    assert {r.doc_id: r.text for r in found.collect()} == want


def test_near_duplicates_are_all_linked(spark):
    draw, rows = random.Random(3), near_copies(3)
    long = draw.choices(WORDS, k=900)
    for i in range(60):
        words = list(long)
        words[draw.randrange(900)] = "changed"
        rows.append((1000 + i, " ".join(words)))

    def mark(text):
        words = (text or "").lower().split()
        runs = [" ".join(words[k: k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: mark(t) for i, t in rows}
    group = {i: i for i in marks}
    for _ in range(len(rows)):
        before = dict(group)
        for i, a in marks.items():
            group[i] = min(group[j] for j, b in marks.items() if (a ^ b).bit_count() <= 2)
        if group == before:
            break
    docs = frame(spark, rows)
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == marks
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id for r in one_per_group(docs).collect()} == set(group.values())


def test_odd_ids_and_empty_tables(spark):
    text = " ".join(WORDS[:40])
    odd = frame(spark, [(None, text), (None, None), (1, text), (1, text), (1, "other words"), (2, text)])
    removed = remove_repeats(odd)
    assert sorted((r.doc_id or 0, r.n_removed) for r in removed.collect()) == [(0, 0), (0, 0), (1, 0), (1, 40), (1, 40), (2, 40)]
    assert line_dedup.remove_repeated_lines(odd).where("n_dropped_lines > 0").count() == 3
    assert one_per_group(odd).count() == 3
    for run in (remove_repeats, line_dedup.remove_repeated_lines, near_duplicates, one_per_group):
        assert run(odd.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [1, 3])
def test_repeated_rows_keep_their_first_passages(spark, parts):
    text, other = " ".join(WORDS[:40]), " ".join(WORDS[50:80])
    rows = [(1, text)] * 3 + [(2, f"{other} x {other}")] * 2 + [(3, text)]
    found = remove_repeats(frame(spark, rows).repartition(parts)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, 0)] * 3 + [(2, 30)] * 2 + [(3, 40)]


def test_a_distance_out_of_range_is_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates(frame(spark, [(1, "a")]), max_distance=3)
