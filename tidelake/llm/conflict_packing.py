"""Best-fit packing of documents into training sequences that keep related documents apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.near_copies import band_keys, join_near_copies
from tidelake.llm.tables import stored
from tidelake.llm.words import hash_words, pieces, range_hashes

# Documents that one call packs; a task packs its rows in as many calls as it takes.
GROUP = 20_000


class OpenBins:
    """Open bins ordered by free space, each with a bitmap of what must not be added to it.

    A tree over the free spaces holds, for each range, the bits common to all
    of its bins, so a search passes over ranges where every bin conflicts.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.common = [-1] * (2 * self.leaves)
        self.bins: list[dict[int, int]] = [{} for _ in range(self.leaves)]

    def _renew(self, free: int) -> None:
        at, common = free + self.leaves, -1
        for bits in self.bins[free].values():
            common &= bits
        while at:
            self.common[at] = common
            at >>= 1
            common = self.common[2 * at] & self.common[2 * at + 1] if at else 0

    def add(self, number: int, free: int, bits: int) -> None:
        self.bins[free][number] = bits
        self._renew(free)

    def take(self, size: int, bits: int) -> tuple[int, int, int] | None:
        """Remove and return (number, free space, bitmap) of the fullest compatible bin with ``size`` left, if any."""
        stack = [(1, 0, self.leaves)]
        while stack:
            at, low, width = stack.pop()
            # -1 marks a range without bins.
            if low + width <= size or self.common[at] == -1 or self.common[at] & bits:
                continue
            if width > 1:
                half = width // 2
                stack += [(2 * at + 1, low + half, half), (2 * at, low, half)]
                continue
            for number, held in self.bins[low].items():
                if not held & bits:
                    del self.bins[low][number]
                    self._renew(low)
                    return number, low, held
        return None


def pack(sizes: list[int], bits: list[int], capacity: int) -> list[list[int]]:
    """Put items, largest first, each into the fullest bin that has room and shares none of its bits."""
    bins: list[list[int]] = []
    open_bins = OpenBins(capacity)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = open_bins.take(sizes[item], bits[item])
        number, free, held = found or (len(bins), capacity, 0)
        if found is None:
            bins.append([])
        bins[number].append(item)
        if free > sizes[item]:
            open_bins.add(number, free - sizes[item], held | bits[item])
    return bins


def conflict_bits(*labels: np.ndarray) -> list[int]:
    """A bitmap per item with one bit for each of its labels that another item has too."""
    bits, shift = [0] * len(labels[0]), 0
    for label in labels:
        _, group, count = np.unique(label, return_inverse=True, return_counts=True)
        shared = np.cumsum(count > 1) - 1 + shift
        for i in np.flatnonzero(count[group] > 1).tolist():
            bits[i] |= 1 << int(shared[group[i]])
        shift += int((count > 1).sum())
    return bits


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words, a hash of the word sequence that equal texts share, and keys that near copies share."""
    for piece in pieces(batches, "text"):
        words = hash_words(piece.column("text"), lower=True)
        whole = range_hashes(words.hashes, words.bounds[:-1], words.bounds[1:])
        filled, keys = band_keys(words)
        sizes = np.zeros(piece.num_rows + 1, np.int32)
        sizes[filled + 1] = keys.shape[1]
        keys = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(keys.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [piece.column("id"), pa.array(np.diff(words.bounds)), pa.array(whole.view(np.int64)), piece.column("source"), keys],
            ["id", "size", "cluster", "source", "keys"])


def _packed(capacity: int):
    def one(rows: pa.Table) -> pa.RecordBatch:
        size = rows.column("size").to_numpy() + 1
        parts = -(-size // capacity)
        row = np.repeat(np.arange(len(size)), parts)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * capacity
        length = np.minimum(size[row] - start, capacity)
        bits = conflict_bits(rows.column("source").to_numpy()[row], rows.column("cluster").to_numpy()[row])
        bins = pack(length.tolist(), bits, capacity)
        order = np.array([i for members in bins for i in members], np.int64)
        bounds = pa.array(np.append(0, np.cumsum([len(x) for x in bins])).astype(np.int32))
        ids = pa.concat_arrays(rows.column("id").chunks).take(pa.array(row[order]))
        used = np.add.reduceat(length[order], np.asarray(bounds)[:-1])
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(bounds, x) for x in (ids, pa.array(start[order]), pa.array(length[order]))] + [pa.array(used)],
            ["ids", "starts", "lengths", "used"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= GROUP:
                yield one(pa.Table.from_batches(held))
                held, n = [], 0
        if n:
            yield one(pa.Table.from_batches(held))

    return run


def pack_documents(docs: DataFrame, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", cluster_col: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of ``capacity`` words.

    Each document takes its words and one end mark; longer ones are cut into
    parts of ``capacity``, and nothing is lost.  No sequence holds two parts
    with the same source or of the same duplicate cluster: ``cluster_col``, or
    else texts with equal words and their near copies.  A null source is a source of its own.  Rows are
    dealt out by hash, which mixes the sources, and packed in groups.

    Returns one row per sequence: ``doc_ids``, ``starts`` and ``lengths`` (in
    words, the end mark included) of its parts, and ``used``, their sum.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(source_col).alias("source"),
        *([F.xxhash64(cluster_col).alias("given")] if cluster_col else []))
    if cluster_col:
        sized = sized.select("id", F.expr(r"size(filter(split(text, r'[\x20\x09-\x0D]+'), w -> w <> ''))").cast("bigint").alias("size"),
                             F.col("given").alias("cluster"), "source").fillna(0, ["size"])
    else:
        measured = stored(sized.mapInArrow(_measure, f"id {kind}, size bigint, cluster bigint, source bigint, keys array<bigint>"), "measured")
        sized = join_near_copies(measured).drop("keys")
    dealt = sized.repartition(F.xxhash64("id", "cluster")).sortWithinPartitions("id", "cluster")
    return dealt.mapInArrow(
        _packed(capacity), f"ids array<{kind}>, starts array<bigint>, lengths array<bigint>, used bigint").withColumnRenamed("ids", "doc_ids")
