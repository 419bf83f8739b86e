"""Conversation repair against a brute-force search on made-up turns."""

import random
import re
from itertools import product

from tidelake.llm import conversations
from tidelake.llm.conversations import least_repair, repair_conversations


def brute_force(initials, faults):
    """All repairs with up to two insertions at each place."""
    best = None
    for edits in product(*[["D"] if f in "bd" else ["D", "K", "R"] for f in faults]):
        for inserts in product(["", "I", "II"], repeat=len(faults) + 1):
            audit = inserts[0] + "".join(e + i for e, i in zip(edits, inserts[1:], strict=True))
            cost, roles, k = 0, [""], 0
            for edit in audit:
                if edit != "I":
                    fault, initial, k = faults[k], initials[k], k + 1
                    cost += 3 * (fault == "t" and edit != "D")
                cost += {"D": 4, "K": 0, "R": 3, "I": 3}[edit]
                if edit == "K":
                    roles = [r + initial for r in roles]
                elif edit in "IR":
                    roles = [r + x for r in roles for x in "ua"]
            if any(re.fullmatch("(s?(ua)+)?", r) for r in roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_least_repair_equals_brute_force():
    draw = random.Random(7)
    for _ in range(150):
        n = draw.randint(0, 4)
        initials, faults = "".join(draw.choices("suax", [2, 4, 4, 1], k=n)), "".join(draw.choices("bdt-", [1, 1, 2, 6], k=n))
        assert least_repair(initials, faults) == brute_force(initials, faults), (initials, faults)


def made_up_turns():
    draw = random.Random(8)
    rows = [(0, 0, "system", "Be kind."), (0, 1, "user", "Hi."), (0, 2, "assistant", "Hello!"), (1, None, None, None), (1, 4, "user", "What"), (1, 9, "user", "What"), (2, 1, "assistant", "No?\n")]
    for conv in range(3, 40):
        for turn in range(draw.randint(1, 60)):
            rows += [(conv, draw.choice([turn, turn, turn, None]), draw.choice(["user", "assistant", "system", ""]), draw.choice(["A.", "B b", "", f"{turn}.", f"{turn}?"]))] * draw.choice([1, 1, 1, 2])
    return rows


def expected(rows):
    """The report and the repaired turns of one conversation, from the search over all its turns at once."""
    rows = sorted([(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows], key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), ""
    for _, role, text in rows:
        faults += "b" if not text.strip(" \t\n\v\f\r") else "d" if (role, text) in seen else "-" if text.rstrip()[-1] in ".!?" else "t"
        seen.add((role, text))
    initials, turns = "".join((r[1] or " ")[0] for r in rows), {r[0] for r in rows} - {None}
    cost, audit = least_repair(initials, faults)
    left, out = iter(rows), []
    for edit in audit:
        row = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            fit = "assistant" if out and out[-1][0][0] == "u" else "user"
            out.append((row[1] if edit == "K" else fit, row[2]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit), out


def test_conversations_in_pieces_equal_whole_ones(spark):
    rows = made_up_turns()
    convs = {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, part string")
    repair = repair_conversations(table)
    assert {r.conv_id: tuple(r)[1:] for r in repair.report.collect()} == {c: want for c, (want, _) in convs.items()}
    found = {}
    for r in sorted(repair.turns.collect(), key=lambda r: (r.part, r.place)):
        found.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found == {c: turns for c, (_, turns) in convs.items() if turns}


def test_one_conversation_over_many_tasks(spark):
    draw = random.Random(9)
    rows = [(1, t, draw.choice(["user", "assistant"]), f"{t}" + draw.choice("..?x")) for t in range(15 * conversations.PIECE)]
    repair = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert repair.turns.select("part").distinct().count() > 3
    want, turns = expected([r[1:] for r in rows])
    assert tuple(repair.report.first())[1:] == want
    assert [(r.role, r.text) for r in repair.turns.orderBy("part", "place").collect()] == turns


def test_no_conversations(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.report.count() == repair.turns.count() == 0
