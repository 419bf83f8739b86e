"""Repairing the structure of conversations at least cost, by branch and bound.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  Rows may be kept (K), given another role (R),
deleted (D), or empty turns inserted (I).  Conversations are cut into pieces of
bounded size, each searched for every state it may begin and end in, so the turns
of one very long conversation are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.tables import stored

# What a sound conversation may go on with, by what came last: nothing, or a turn of that initial.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
SOUND_ENDS = ("", "a")
LEGAL_PAIRS = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}
DELETE, REROLE, INSERT, CUT_OFF = 4, 3, 3, 3
# Turns of a piece.  The search of a piece costs more per turn the longer it is.
PIECE = 16

_SPACE = r"\x20\x09-\x0D"
_PIECES = ("conv_id {id}, part bigint, whole boolean, roles array<string>, texts array<string>, faults string, turns struct<first:bigint,last:bigint>, "
           "gaps bigint, illegal bigint, ways array<struct<begin:string,end:string,cost:bigint,audit:string>>")
_CHOSEN = "conv_id {id}, part bigint, begin string, cost bigint, audit string, gaps bigint, illegal bigint"


@dataclass
class Repair:
    """``report`` has a row per conversation; ``turns`` the repaired turns (conv_id, part, place, role, text), in order of part and place."""

    report: DataFrame
    turns: DataFrame


def least_repair(initials: str, faults: str, begin: str = "", ends: tuple[str, ...] = SOUND_ENDS) -> tuple[int, str] | None:
    """The least (cost, audit) that leads from the state ``begin`` to one of ``ends``, if any does.

    ``faults`` has one of ``b``, ``d``, ``t`` or ``-`` per turn: blank, duplicate, cut off, none.
    The search is depth first with its own stack.  Edits are tried in
    alphabetical order, so of equally cheap ways into a node (turns used, state)
    the first is the least, and a node is entered again only for less.
    """
    n = len(faults)
    # Whatever the roles, the turns from here on cost at least this.
    bound = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        bound[i] = bound[i + 1] + {"b": DELETE, "d": DELETE, "t": CUT_OFF}.get(faults[i], 0)
    best = _first_repair(initials, faults, begin, ends)
    entered: dict[tuple[int, str], int] = {}
    stack = [(0, begin, 0, "")]
    while stack:
        i, state, cost, audit = stack.pop()
        if best is not None:
            least = cost + bound[i]
            if least > best[0] or least == best[0] and audit > best[1]:
                continue
        if entered.get((i, state), cost + 1) <= cost:
            continue
        entered[i, state] = cost
        if i == n and state in ends and (best is None or (cost, audit) < best):
            best = cost, audit
        ahead = NEXT[state]
        role = "a" if "a" in ahead else "u"
        if i < n:
            fault = faults[i]
            if fault not in "bd":
                extra = cost + (CUT_OFF if fault == "t" else 0)
                stack.append((i + 1, role, extra + REROLE, audit + "R"))
                if initials[i] in ahead:
                    stack.append((i + 1, initials[i], extra, audit + "K"))
        # More than two insertions in a row only lead back to a state that was cheaper before.
        if not audit.endswith("III"):
            stack.append((i, role, cost + INSERT, audit + "I"))
        if i < n:
            stack.append((i + 1, state, cost + DELETE, audit + "D"))
    return best


def _first_repair(initials: str, faults: str, begin: str, ends: tuple[str, ...]) -> tuple[int, str] | None:
    """A repair to begin with: delete what must go, keep what fits, give the others a fitting role."""
    state, cost, audit = begin, 0, ""
    for initial, fault in zip(initials, faults, strict=True):
        if fault in "bd":
            cost, audit = cost + DELETE, audit + "D"
            continue
        cost += CUT_OFF if fault == "t" else 0
        if initial in NEXT[state]:
            state, audit = initial, audit + "K"
        else:
            state, cost, audit = "a" if state == "u" else "u", cost + REROLE, audit + "R"
    while state not in ends:
        if len(audit) > len(faults) + 2:
            return None
        state, cost, audit = "a" if state == "u" else "u", cost + INSERT, audit + "I"
    return cost, audit


def _gap(before: int | None, after: int | None) -> int:
    return 0 if before is None or after is None else max(0, after - before - 1)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted turns into pieces and find each piece's repairs."""
    part, held, conv = TaskContext.get().partitionId() << 33, [], None
    # The first and the last conversation of a task may go on in another.
    cut = True

    def piece(whole: bool) -> dict:
        initials = "".join((r["role"] or " ")[0] for r in held)
        faults = "".join(r["fault"] for r in held)
        begins, ends = (("",), (SOUND_ENDS,)) if whole else (tuple(NEXT), tuple((x,) for x in NEXT))
        found = [(a, b, least_repair(initials, faults, a, b)) for a in begins for b in ends]
        return {
            "conv_id": conv, "part": part, "whole": whole, "roles": [r["role"] for r in held], "texts": [r["text"] for r in held], "faults": faults,
            "turns": {"first": held[0]["turn"], "last": held[-1]["turn"]}, "gaps": sum(_gap(a["turn"], b["turn"]) for a, b in pairwise(held)),
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in pairwise(initials)),
            "ways": [{"begin": a, "end": b[0], "cost": way[0], "audit": way[1]} for a, b, way in found if way]}

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if held and (row["conv_id"] != conv or len(held) == PIECE):
                more = row["conv_id"] == conv
                done.append(piece(not cut and not more))
                cut, part, held = more, part + 1, []
            conv = row["conv_id"]
            held.append(row)
        if done:
            yield _batch(done, batch.schema.field("conv_id").type)
    if held:
        yield _batch([piece(False)], batch.schema.field("conv_id").type)


def _batch(rows: list[dict], kind: pa.DataType) -> pa.RecordBatch:
    way = pa.struct([("begin", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
    return pa.RecordBatch.from_pylist(rows, pa.schema([
        ("conv_id", kind), ("part", pa.int64()), ("whole", pa.bool_()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())), ("faults", pa.string()),
        ("turns", pa.struct([("first", pa.int64()), ("last", pa.int64())])), ("gaps", pa.int64()), ("illegal", pa.int64()), ("ways", pa.list_(way))]))


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose how each conversation's pieces follow each other at least cost; they come in order."""
    held: list[dict] = []

    def chosen() -> list[dict]:
        best: dict[str, tuple[int, str, tuple]] = {"": (0, "", ())}
        for row in held:
            onward: dict[str, tuple[int, str, tuple]] = {}
            for way in row["ways"]:
                if way["begin"] in best:
                    cost, audit, before = best[way["begin"]]
                    new = cost + way["cost"], audit + way["audit"], (before, way)
                    if way["end"] not in onward or new[:2] < onward[way["end"]][:2]:
                        onward[way["end"]] = new
            best = onward
        _, _, path = min((best[x] for x in SOUND_ENDS if x in best), key=lambda way: way[:2])
        out = []
        for k in range(len(held) - 1, -1, -1):
            row, (path, way) = held[k], path
            before = held[k - 1] if k else None
            out.append({
                "conv_id": row["conv_id"], "part": row["part"], "begin": way["begin"], "cost": way["cost"], "audit": way["audit"],
                "gaps": row["gaps"] + (_gap(before["last_turn"], row["first_turn"]) if before else 0),
                "illegal": row["illegal"] + (before["last"] + row["first"] not in LEGAL_PAIRS if before else 0)})
        return out

    for batch in batches:
        schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("part", pa.int64()), ("begin", pa.string()), ("cost", pa.int64()),
                            ("audit", pa.string()), ("gaps", pa.int64()), ("illegal", pa.int64())])
        done = []
        for row in batch.to_pylist():
            if held and held[0]["conv_id"] != row["conv_id"]:
                done += chosen()
                held = []
            held.append(row)
        yield pa.RecordBatch.from_pylist(done, schema)
    if held:
        yield pa.RecordBatch.from_pylist(chosen(), schema)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that each piece's audit leaves."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            state, rows = row["begin"], zip(row["roles"], row["texts"], strict=True)
            for place, edit in enumerate(row["audit"]):
                role, text = next(rows) if edit != "I" else (None, "")
                if edit == "D":
                    continue
                state = (role or " ")[0] if edit == "K" else "a" if state == "u" else "u"
                out.append((row["conv_id"], row["part"], place, role if edit == "K" else ROLES[state], text))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.int32(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", "part", "place", "role", "text"])


def _marked(rows: DataFrame) -> DataFrame:
    """Each turn with its first fault: blank, a duplicate of an earlier one, cut off, or none.

    Equal rows are counted before they are dealt out again, and the first turn
    of a role and text is looked up by a join, so neither gathers a
    conversation in one task.
    """
    same = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("n")).withColumn("digest", F.sha2("text", 256))
    first = same.groupBy("conv_id", "role", "digest").agg(F.min(F.expr("struct(turn is not null as dated, turn)")).alias("first"))
    placed = same.join(first, ["conv_id", "role", "digest"]).withColumn("copy", F.explode(F.expr("sequence(1L, n)")))
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "b")
             .when((F.col("copy") > 1) | (F.expr("struct(turn is not null as dated, turn)") > F.col("first")), "d")
             .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "t").otherwise("-"))
    return placed.select("conv_id", "turn", "role", "text", "copy", fault.alias("fault"))


def repair_conversations(rows: DataFrame) -> Repair:
    """Find what is wrong with each conversation and the cheapest way to make it sound.

    ``rows`` has conv_id, turn, role and text; other columns are ignored.  Turns
    are taken in order of turn (null first), role and text; a null role or text
    counts as one space, and null conv_ids as one conversation.  A repeated row is a duplicate.
    The report gives per conversation the missing turn numbers (``gaps``), the
    ``blank``, ``duplicate`` and ``truncated`` turns, the neighbours of ``illegal`` roles,
    and the ``cost`` and ``audit`` of the repair; of equally cheap ones, the audit that
    comes first in ASCII order.  An empty table gives empty results.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    given = rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = ["conv_id", "turn", "role", "text", "copy"]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(_marked(given).repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(_search, _PIECES.format(id=kind)), "conversation-pieces")

    # Most conversations are one whole piece; only the others need putting together.
    whole = pieces.where("whole").selectExpr("conv_id", "part", "'' as begin", "ways[0].cost as cost", "ways[0].audit as audit", "gaps", "illegal")
    partial = pieces.where("not whole").selectExpr(
        "conv_id", "part", "ways", "gaps", "illegal", "turns.first as first_turn", "turns.last as last_turn", "left(roles[0], 1) as first", "left(element_at(roles, -1), 1) as last")
    joined = partial.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_choose, _CHOSEN.format(id=kind))
    chosen = stored(whole.unionByName(joined), "conversation-repairs")

    count = "length(faults) - length(replace(faults, '{}', ''))"
    counts = pieces.selectExpr("part", *(f"{count.format(mark)} as {name}" for name, mark in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))))
    report = chosen.join(counts, "part").groupBy("conv_id").agg(
        *(F.sum(c).cast("bigint").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "audit"))), lambda x: x["audit"]), "").alias("audit"))
    turns = pieces.select("part", "conv_id", "roles", "texts").join(chosen.select("part", "begin", "audit"), "part").mapInArrow(
        _apply, f"conv_id {kind}, part bigint, place int, role string, text string")
    return Repair(report, turns)
