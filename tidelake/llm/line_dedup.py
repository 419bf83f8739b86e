"""Removing lines that repeat or nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its runs of five words; a shorter line is one run of all
its words.  Two lines match when their sets have a Jaccard similarity of 0.8 or
more.  With the runs of every line in one
common order, rare ones first, matching lines share a run among the first few,
so only those few are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.tables import stored
from tidelake.llm.words import hash_words, mix, pieces, range_hashes

SHINGLE_WORDS = 5
# Word counts are kept by this many bits of the word's hash, so the table has one size for any corpus.
COUNT_BITS = 16
# Lines sharing one run are compared pair by pair up to this number, and beyond it as whole blocks.
MOST_PAIRED, BLOCK = 16, 2000


@dataclass
class Lines:
    """The lines of a piece that have words, and their distinct runs in common order.

    Line ``k`` is line ``number[k]`` of text ``text[k]`` and has ``runs[bounds[k]:bounds[k + 1]]``.
    """

    text: np.ndarray
    number: np.ndarray
    bounds: np.ndarray
    runs: np.ndarray


def read_lines(texts: pa.Array, counts: np.ndarray) -> Lines:
    words = hash_words(texts, lower=True)
    text = words.text_of()
    breaks = np.flatnonzero(words.data == 10)
    line = np.searchsorted(breaks, words.starts)
    if not len(line):
        none = np.zeros(0, np.int64)
        return Lines(none, none, np.zeros(1, np.int64), none.astype(np.uint64))
    opens = np.append(True, (np.diff(line) > 0) | (np.diff(text) > 0))
    new = np.flatnonzero(opens)
    stop = np.repeat(np.append(new[1:], len(line)), np.diff(np.append(new, len(line))))
    starts = np.flatnonzero(opens | (np.arange(len(line)) + SHINGLE_WORDS <= stop))
    ends = np.minimum(starts + SHINGLE_WORDS, stop[starts])
    # A run is at most as frequent as its rarest word.
    often = counts[(words.hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
    rarest = np.minimum.reduce([often[np.minimum(starts + k, ends - 1)] for k in range(SHINGLE_WORDS)])
    level = np.minimum(np.log2(rarest + 1.0) * 4, 255).astype(np.uint64)
    runs = (level << np.uint64(56)) | (range_hashes(words.hashes, starts, ends) >> np.uint64(8))
    of_line = stop[starts]
    order = _order(np.cumsum(opens)[starts], runs)
    runs, of_line, starts = runs[order], of_line[order], starts[order]
    once = np.append(True, (runs[1:] != runs[:-1]) | (of_line[1:] != of_line[:-1]))
    runs, of_line, starts = runs[once], of_line[once], starts[once]
    first = np.flatnonzero(np.append(True, np.diff(of_line) > 0))
    at = starts[first]
    before = np.searchsorted(breaks, _text_offsets(texts)[text[at]])
    return Lines(text[at], line[at] - before, np.append(first, len(runs)), runs)


def _order(lines: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The order by line and, within a line, by run."""
    order = np.argsort(runs)
    # A stable sort of 16-bit numbers takes a single pass.
    for shift in range(0, int(lines[-1]).bit_length(), 16):
        order = order[np.argsort((lines[order] >> shift).astype(np.uint16), kind="stable")]
    return order


def _text_offsets(texts: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64))


def count_words(docs: DataFrame) -> np.ndarray:
    """How often the words of each hash prefix occur in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for piece in pieces(batches, "text"):
            hashes = hash_words(piece.column("text"), lower=True).hashes
            total += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["prefix", "n"])

    found = docs.select("text").mapInArrow(run, "prefix bigint, n bigint").groupBy("prefix").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["prefix"].to_numpy(np.int64)] = found["n"]
    return counts


def _index(counts: np.ndarray, least: float):
    """Per line its set's hash and size, and the first runs, of which a matching line has one among its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            lines = read_lines(piece.column("text"), counts)
            size = np.diff(lines.bounds)
            if not len(size):
                continue
            sets = mix(np.add.reduceat(mix(lines.runs), lines.bounds[:-1]) + size.astype(np.uint64))
            prefix = size - np.ceil(least * size - 1e-9).astype(np.int64) + 1
            # Adding or taking one run changes a small set too much, so only equal sets match it.
            prefix[size < least * (size + 1) - 1e-6] = 0
            # One line of each set in the piece stands for the others in the index.
            alone = np.zeros(len(size), bool)
            alone[np.unique(sets, return_index=True)[1]] = True
            prefix[~alone] = 0
            ends = np.cumsum(prefix)
            taken = np.repeat(lines.bounds[:-1] - ends + prefix, prefix) + np.arange(prefix.sum())
            of_text = pa.array(lines.text)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(of_text), piece.column("mark").take(of_text), pa.array(lines.number.astype(np.int32)), pa.array(sets.view(np.int64)),
                 pa.array(size.astype(np.int32)), pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(lines.runs[taken].view(np.int64)))],
                ["id", "mark", "line", "set", "size", "runs"])

    return run


def _runs_of(counts: np.ndarray):
    """All runs of the given lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            lines = read_lines(piece.column("text"), counts)
            wanted = piece.column("lines")
            text = np.repeat(np.arange(piece.num_rows), wanted.value_lengths().to_numpy())
            key = text << 32 | wanted.flatten().to_numpy().astype(np.int64)
            at = np.searchsorted(lines.text << 32 | lines.number, key)
            size = np.diff(lines.bounds)[at]
            ends = np.cumsum(size)
            taken = np.repeat(lines.bounds[at] - ends + size, size) + np.arange(size.sum())
            yield pa.RecordBatch.from_arrays(
                [piece.column("sets").flatten(), pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(lines.runs[taken].view(np.int64)))],
                ["set", "all_runs"])

    return run


def _compare_block(least: float):
    """The sets of a block that match an earlier one, found by counting common runs for all pairs at once."""

    def run(table: pa.Table) -> pa.Table:
        # Repeated rows of a document repeat its sets.
        table = table.take(pa.array(np.unique(table.column("set").to_numpy(), return_index=True)[1]))
        lists = table.column("all_runs").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        size = lists.value_lengths().to_numpy().astype(np.float32)
        row = np.repeat(np.arange(len(size)), size.astype(np.int64))
        _, group, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = np.cumsum(count > 1) - 1
        row, column = row[count[group] > 1], shared[group[count[group] > 1]]
        common = np.zeros((len(size), len(size)), np.float32)
        for low in range(0, int(shared[-1]) + 1, 4096):
            here = (column >= low) & (column < low + 4096)
            part = np.zeros((len(size), 4096), np.float32)
            part[row[here], column[here] - low] = 1
            common += part @ part.T
        match = common >= least * (size[:, None] + size[None, :] - common) - 1e-4
        keys = ["id", "mark", "line"]
        order = table.select(keys).to_pandas().reset_index().sort_values(keys, na_position="first", kind="stable")["index"].to_numpy()
        match = np.tril(match[np.ix_(order, order)], -1).any(axis=1)
        return pa.table({"set": table.column("set").take(pa.array(order[match]))})

    return run


def _later_matches(lines: DataFrame, given: DataFrame, counts: np.ndarray, least: float) -> DataFrame:
    """The sets that match a set which occurs earlier."""
    first = stored(lines.groupBy("set").agg(F.min(F.struct("id", "mark", "line")).alias("at"), F.max("size").alias("size")), "line-sets")
    index = lines.select("size", F.posexplode("runs").alias("place", "run"), "set").select("size", "place", "run", "set")
    by_run = Window.partitionBy("run")
    shared = index.withColumn("n", F.count("*").over(by_run)).where("n > 1").groupBy("run", "set").agg(F.min("size").alias("size"), F.min("place").alias("place"))
    members = stored(shared.withColumn("n", F.count("*").over(by_run)).where("n > 1"), "shared-runs")
    wanted = members.select("set").distinct().join(first, "set").select("set", "at.*").groupBy(F.col("id").alias("of_id"), F.col("mark").alias("of_mark")).agg(
        F.collect_list("line").alias("lines"), F.collect_list("set").alias("sets"))
    runs = stored(
        given.join(wanted, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("mark") == F.col("of_mark"))).select("text", "lines", "sets")
        .mapInArrow(_runs_of(counts), "set bigint, all_runs array<bigint>").join(first.select("set", "at.*"), "set"), "line-runs")

    few = members.where(F.col("n") <= MOST_PAIRED)
    other = few.select("run", *(F.col(c).alias(f"{c}2") for c in ("set", "size", "place")))
    # The sizes bound the similarity, and so does what is left of both lines after the shared run.
    most_common = F.expr("1 + least(place, place2) + least(size - place, size2 - place2) - 1")
    pairs = (few.join(other, "run").where("set < set2").where(F.expr(f"least(size, size2) >= {least} * greatest(size, size2) - 1e-6"))
             .where(most_common >= F.expr(f"{least} / {1 + least} * (size + size2) - 1e-6")).select("set", "set2").distinct())
    left = runs.select("set", F.struct("id", "mark", "line").alias("at"), "all_runs")
    right = left.select(*(F.col(c).alias(f"{c}2") for c in left.columns))
    common = F.size(F.array_intersect("all_runs", "all_runs2"))
    of_pairs = (pairs.join(left, "set").join(right, "set2")
                .where(common >= least * (F.size("all_runs") + F.size("all_runs2") - common) - 1e-6)
                .select(F.when(F.col("at") < F.col("at2"), F.col("set2")).otherwise(F.col("set")).alias("set")))

    blocks = F.expr(f"cast(ceil(n / {BLOCK}) as int)")
    many = members.where(F.col("n") > MOST_PAIRED).withColumn("blocks", blocks).withColumn("own", F.expr("cast(pmod(set, blocks) as int)"))
    many = many.select("run", "set", "own", F.explode(F.expr("sequence(0, blocks - 1)")).alias("with"))
    of_blocks = (many.join(runs, "set").select("run", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), "set", "id", "mark", "line", "all_runs")
                 .groupBy("run", "low", "high").applyInArrow(_compare_block(least), "set bigint"))
    return of_pairs.unionByName(of_blocks).distinct()


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8, dropped_col: str = "n_dropped_lines") -> DataFrame:
    """Remove every line that matches an earlier one: in a document of smaller id, or above it in the same text.

    Lines are judged on the input, so a line goes even if what it matches goes
    too.  Lines of fewer than five words go if all their words repeat an earlier
    line's; lines without words stay.  Case and spacing don't count.
    All rows and columns stay, with the lines taken out of ``text_col`` and
    their number in ``dropped_col``.  A null text stays null.  Null ids come
    first in order; rows with equal id and text count as one document and get
    the same result; texts under one id are ordered by a hash of the text.
    """
    given = docs.select(F.col(id_col).cast("bigint").alias("id"), F.hash(F.col(text_col)).alias("mark"), F.col(text_col).alias("text"))
    counts = count_words(given)
    lines = stored(given.mapInArrow(_index(counts, least), "id bigint, mark int, line int, set bigint, size int, runs array<bigint>"), "lines")
    matched = stored(_later_matches(lines, given, counts, least), "matched-lines")
    first = lines.groupBy("set").agg(F.min(F.struct("id", "mark", "line")).alias("first"), F.count("*").alias("n"))
    judged = first.join(matched.withColumn("matched", F.lit(True)), "set", "left").where("matched or n > 1")
    dropped = (lines.select("id", "mark", "line", "set").join(judged, "set").where(F.coalesce("matched", F.lit(False)) | (F.struct("id", "mark", "line") > F.col("first")))
               .groupBy(F.col("id").alias("of_id"), F.col("mark").alias("of_mark")).agg(F.collect_set("line").alias("dropped")))
    rows = docs.withColumn("_id", F.col(id_col).cast("bigint")).withColumn("_mark", F.hash(F.col(text_col)))
    joined = rows.join(dropped, F.col("_id").eqNullSafe(F.col("of_id")) & (F.col("_mark") == F.col("of_mark")), "left")
    lines_of = F.split(F.col(text_col), "\n")
    kept = F.array_join(F.filter(lines_of, lambda line, k: ~F.array_contains("dropped", k)), "\n")
    return (joined.withColumn(text_col, F.when(F.col("dropped").isNull(), F.col(text_col)).otherwise(kept))
            .withColumn(dropped_col, F.coalesce(F.size("dropped"), F.lit(0))).select(*docs.columns, dropped_col))
