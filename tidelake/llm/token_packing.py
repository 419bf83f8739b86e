"""Token ids packed into fixed-length training sequences by best-fit decreasing."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.files import commit
from tidelake.llm.words import _BYTES, _SPAN, hash_words, pieces, range_hashes

# How the rank files of byte-level BPE vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that the pattern knows and the byte-wise word finder does not.
_OTHER_SPACE = "[" + "".join(map(chr, (*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))) + "]"
PIECE_BYTES = 8 << 20


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary's rank file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def load_encoding(ranks: bytes):
    """The encoding of a rank file, built once per process."""
    import tiktoken
    from tiktoken.registry import ENCODINGS

    name = hashlib.sha256(ranks).hexdigest()
    if name not in ENCODINGS:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        ENCODINGS[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    return ENCODINGS[name]


class Encoder:
    """Encodes texts as the encoding does, but each distinct word with the space before it only once."""

    MOST_CACHED = 1 << 20

    def __init__(self, encoding) -> None:
        self.encoding, self.known = encoding, {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and the bounds that divide them by text."""
        words = hash_words(texts)
        raw = words.data.tobytes()
        # A part runs from the end of the word before, or of the text before, to the end of a word.
        starts = np.append(0, words.ends[:-1])[: len(words.ends)]
        offsets = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64))
        opening = words.bounds[:-1][np.diff(words.bounds) > 0]
        starts[opening] = offsets[:-1][np.diff(words.bounds) > 0]
        hashes = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(words.ends, starts[i] + _SPAN, "right")))
            a, b = starts[i], words.ends[j - 1]
            hashes[i:j] = range_hashes(_BYTES[words.data[a:b]], starts[i:j] - a, words.ends[i:j] - a)
            i = j
        parts, first, group = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.MOST_CACHED:
            self.known = {}
        found = []
        for key, a, b in zip(parts.tolist(), starts[first].tolist(), words.ends[first].tolist(), strict=True):
            ids = self.known.get(key)
            if ids is None:
                ids = self.known[key] = np.array(self.encoding.encode_ordinary(raw[a:b].decode()), np.uint32)
            found.append(ids)
        sizes = np.array([len(x) for x in found], np.int64)
        flat, at = np.concatenate([*found, np.zeros(0, np.uint32)]), np.cumsum(sizes) - sizes
        size = sizes[group]
        ends = np.cumsum(size)
        ids = flat[np.repeat(at[group] - ends + size, size) + np.arange(size.sum())]
        bounds = np.append(0, ends)[words.bounds]
        # What the parts leave out: white space after a text's last word, and texts with white space of other kinds.
        last = np.where(np.diff(words.bounds) > 0, words.ends[np.maximum(words.bounds[1:] - 1, 0)] if len(words.ends) else 0, offsets[:-1])
        odd = pc.fill_null(pc.match_substring_regex(texts, _OTHER_SPACE), False).to_numpy(zero_copy_only=False)
        special = np.flatnonzero((last < offsets[1:]) | odd)
        if not len(special):
            return ids, bounds
        own = np.split(ids, bounds[1:-1])
        for k in special.tolist():
            own[k] = np.array(self.encoding.encode_ordinary(raw[offsets[k]: offsets[k + 1]].decode()), np.uint32)
        return np.concatenate(own), np.append(0, np.cumsum([len(x) for x in own]))


class SpaceTree:
    """Counts bins by free space; finds the least free space that suffices in logarithmic time."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, free: int, n: int) -> None:
        at = free + self.leaves
        while at:
            self.count[at] += n
            at >>= 1

    def least(self, size: int) -> int | None:
        at = size + self.leaves
        if self.count[at]:
            return size
        while at > 1:
            if not at & 1 and self.count[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.count[2 * at] else 2 * at + 1
                return at - self.leaves
            at >>= 1
        return None


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put items (of size 1 to ``capacity``), largest first, each into the fullest bin with room for it."""
    tree, by_free = SpaceTree(capacity), [[] for _ in range(capacity + 1)]
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        free = tree.least(sizes[item])
        if free is None:
            bins.append([])
            number, free = len(bins) - 1, capacity
        else:
            number = by_free[free].pop()
            tree.add(free, -1)
        bins[number].append(item)
        if free > sizes[item]:
            by_free[free - sizes[item]].append(number)
            tree.add(free - sizes[item], 1)
    return bins


def _pack(ranks: bytes, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(load_encoding(ranks))
        for piece in pieces(batches, "text", PIECE_BYTES):
            ids, bounds = encoder.encode(piece.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            size = np.diff(bounds)
            parts = -(-size // length)
            doc = np.repeat(np.arange(len(size)), parts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * length
            taken = np.minimum(size[doc] - start, length)
            bins = best_fit(taken.tolist(), length)
            for i in range(0, len(bins), 512):
                yield _sequences(piece.column("id"), ids, bounds, doc, start, taken, bins[i: i + 512], length, end_id)

    return run


def _sequences(doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, doc: np.ndarray, start: np.ndarray, taken: np.ndarray,
               bins: list[list[int]], length: int, end_id: int) -> pa.RecordBatch:
    """One row for each bin; ids fill up with ``end_id``, positions with 0."""
    order = np.array([i for members in bins for i in members])
    sizes = np.array([len(x) for x in bins])
    first = np.cumsum(sizes) - sizes
    size = taken[order]
    # Where each part begins in its sequence.
    at = np.cumsum(size) - size
    at -= np.repeat(at[first], sizes)
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    target = np.repeat(np.repeat(np.arange(len(bins)), sizes) * length + at, size) + within
    matrix, positions = np.full(len(bins) * length, end_id, "<u4"), np.zeros(len(bins) * length, "<u4")
    matrix[target] = ids[np.repeat(bounds[doc[order]] + start[order], size) + within]
    positions[target] = within
    lists = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
    cumulative = np.insert(at + size, first, 0).astype(np.int32)
    longer = pa.array((np.append(0, np.cumsum(sizes + 1))).astype(np.int32))
    rows = pa.array(np.arange(len(bins) + 1, dtype=np.int32) * length * 4)
    as_rows = lambda x: pa.Array.from_buffers(pa.binary(), len(bins), [None, rows.buffers()[1], pa.py_buffer(x)])
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(lists, doc_ids.take(pa.array(doc[order]))), pa.ListArray.from_arrays(lists, pa.array(start[order])),
         pa.ListArray.from_arrays(longer, pa.array(cumulative)), as_rows(matrix), as_rows(positions)],
        ["doc_ids", "starts", "cu_seqlens", "input_ids", "position_ids"])


def pack_tokens(docs: DataFrame, ranks: bytes, length: int = 2048, end_id: int = 50256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and pack them into sequences of ``length`` token ids.

    Each document is its tokens and ``end_id``; a null text is only the end.  A
    document longer than a sequence is cut into parts of ``length`` and a rest,
    so joining its parts by ``starts`` gives back every token.  Documents are
    packed best fit, largest first, in the groups in which a task reads them.

    Returns one row per sequence: ``doc_ids`` and ``starts`` (first token in
    the document) of its parts; ``cu_seqlens``, the parts' bounds in the
    sequence, from 0; and ``input_ids`` and ``position_ids`` as ``length``
    little-endian 32-bit numbers, positions starting anew with each part.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _pack(ranks, length, end_id), f"doc_ids array<{kind}>, starts array<bigint>, cu_seqlens array<int>, input_ids binary, position_ids binary")


def write_matrices(packed: DataFrame, folder: str) -> DataFrame:
    """Write packed sequences as ``.npy`` matrices to a shared folder; return (file, rows), one row per matrix.

    Files are named by their content, so a task that runs again writes the same ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            blocks = {k: np.stack([np.frombuffer(x.as_buffer(), "<u4") for x in batch.column(k)]) for k in ("input_ids", "position_ids")}
            bounds = batch.column("cu_seqlens")
            blocks |= {"cu_seqlens": bounds.flatten().to_numpy(), "row_bounds": np.append(0, np.cumsum(bounds.value_lengths().to_numpy()))}
            name = hashlib.sha256(blocks["input_ids"].tobytes() + blocks["cu_seqlens"].tobytes()).hexdigest()[:24]
            for kind, values in blocks.items():
                commit(folder, f"{name}.{kind}.npy", lambda stream, values=values: np.lib.format.write_array(stream, values))
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([batch.num_rows])], ["file", "rows"])

    return packed.mapInArrow(run, "file string, rows bigint")
