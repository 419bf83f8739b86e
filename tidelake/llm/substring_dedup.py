"""Removing long word sequences that occur earlier in the corpus, found by recompression.

Recompression replaces, round by round, runs of an equal symbol and chosen
pairs of neighbouring symbols by one new symbol each.  A symbol's name is a
hash of what it replaces, so all tasks name equal runs and pairs alike, and
equal word sequences are divided at equal places except near their ends.  Where
the words around such a place occur more than once in the corpus, the windows
there may be repeated; only those windows are then compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.words import Words, hash_words, mix, pieces, range_hashes

ROUNDS = 2
PIECE_BYTES = 8 << 20
_FAR = 1 << 60


@dataclass
class Anchors:
    """Places between symbols, each fixed by the words ``left:right`` around it alone."""

    left: np.ndarray
    right: np.ndarray
    names: np.ndarray


def recompress(words: Words, window: int, rounds: int = ROUNDS) -> Anchors:
    """Recompress the texts and return the places between symbols that a window can contain.

    ``left`` and ``right`` are how far one must see to know that the symbols
    divide there.  Each text ends in a mark that joins with nothing; what
    depends on a text's ends is out of every window's sight.
    """
    n_texts = len(words.bounds) - 1
    at = np.insert(np.arange(len(words.hashes)), words.bounds[1:], words.bounds[1:])
    ends = np.zeros(len(at), bool)
    ends[words.bounds[1:] + np.arange(n_texts)] = True
    symbols = np.insert(words.hashes, words.bounds[1:], 0)
    left, right = at, at
    for turn in range(rounds):
        coin = (mix(symbols + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        joins = np.zeros(len(at), bool)
        joins[1:] = (symbols[1:] == symbols[:-1]) | (coin[:-1] & ~coin[1:])
        after_end = np.append(True, ends[:-1])
        joins &= ~ends & ~after_end
        left = np.where(after_end, -_FAR, np.append(-_FAR, left[:-1]))
        right = np.where(ends, _FAR, np.append(right[1:], _FAR))
        first = np.flatnonzero(~joins)
        stop = np.append(first[1:], len(at))
        sums = np.append(np.uint64(0), np.cumsum(symbols))
        size = (stop - first).astype(np.uint64)
        names = mix(symbols[first] * np.uint64(3) + symbols[stop - 1] * np.uint64(5) + (sums[stop] - sums[first]) * np.uint64(7) + size)
        symbols = np.where(size == 1, symbols[first], names)
        left, right, ends = left[first], right[first], ends[first]
        at = at[first]
    seen = ~ends & (left > -_FAR) & (right < _FAR)
    seen[seen] &= right[seen] - left[seen] <= window
    left, right = left[seen], right[seen]
    return Anchors(left, right, range_hashes(words.hashes, left, right))


def choose(anchors: Anchors, starts: np.ndarray, window: int) -> np.ndarray:
    """For each window start, the contained anchor of least name, the first of equals; -1 if there is none."""
    low = np.searchsorted(anchors.left, starts)
    size = np.searchsorted(anchors.right, starts + window, "right") - low
    chosen = np.full(len(starts), -1)
    least, span = np.arange(len(anchors.names)), 1
    while len(least) and (size >= span).any():
        here = np.flatnonzero((size >= span) & (size < 2 * span))
        a, b = least[low[here]], least[low[here] + size[here] - span]
        chosen[here] = np.where(anchors.names[a] <= anchors.names[b], a, b)
        if len(least) <= span:
            break
        a, b = least[:-span], least[span:]
        least, span = np.where(anchors.names[a] <= anchors.names[b], a, b), 2 * span
    return chosen


def _window_starts(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All window starts, and the text each lies in."""
    text = words.text_of()
    fits = np.arange(len(text)) + window <= words.bounds[text + 1]
    return np.flatnonzero(fits), text[fits]


def _rows(piece: pa.RecordBatch, text: np.ndarray, words: Words, flag: np.ndarray, hashes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """Rows (flag, id, mark, hash, span) for ranges in texts of a piece.

    The span holds the start within the text and, from bit 32, the length.
    Millions of these rows are shuffled; with what differs from row to row in
    the last two columns they compress best.
    """
    span = (start - words.bounds[text]) | (stop - start) << 32
    of_text = pa.array(text)
    return pa.RecordBatch.from_arrays(
        [pa.array(flag), piece.column("id").take(of_text), piece.column("mark").take(of_text), pa.array(hashes.view(np.int64)), pa.array(span)],
        ["flag", "id", "mark", "hash", "span"])


def _likely(window: int):
    """Per anchor of the chosen windows: its name and the windows that chose it.

    The flag is how often the anchor is known to occur, 2 meaning 2 or more.  Of
    anchors that occur twice or more in the piece, one row without windows
    stands for all, and their windows follow under names of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE_BYTES):
            words = hash_words(piece.column("text"))
            starts, text = _window_starts(words, window)
            if not len(starts):
                continue
            anchors = recompress(words, window)
            chosen = choose(anchors, starts, window)
            new = np.append(True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | (starts[1:] != starts[:-1] + 1))
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(starts)) - 1
            chosen, text, start, stop = chosen[first], text[first], starts[first], starts[last] + 1
            names = mix(start.astype(np.uint64) + words.hashes[start])
            named = chosen >= 0
            names[named] = anchors.names[chosen[named]]
            _, one, group, count = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
            seen = np.where(named, np.minimum(count[group], 2), 2).astype(np.int32)
            stand = one[(count > 1)]
            yield _rows(piece, text[stand], words, seen[stand], names[stand], start[stand], start[stand])
            apart = np.where(seen > 1, mix(names + start.astype(np.uint64)), names)
            yield _rows(piece, text, words, seen, apart, start, stop)

    return run


def _order(piece: pa.RecordBatch) -> np.ndarray:
    """The place of each row in (id, mark) order, nulls first."""
    ids = piece.column("id")
    values, marks = ids.fill_null(0).to_numpy(zero_copy_only=False), piece.column("mark").to_numpy(zero_copy_only=False)
    place = np.empty(len(marks), np.int64)
    place[np.lexsort((marks, values, ids.is_valid().to_numpy(zero_copy_only=False)))] = np.arange(len(marks))
    return place


def _one_each(piece: pa.RecordBatch) -> pa.RecordBatch:
    """One row per id and mark: repeated rows are one document."""
    ids = piece.column("id")
    keys = np.stack([ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64), ids.fill_null(0).to_numpy(zero_copy_only=False),
                     piece.column("mark").to_numpy(zero_copy_only=False).astype(np.int64)])
    first = np.unique(keys, axis=1, return_index=True)[1]
    return piece if len(first) == piece.num_rows else piece.take(pa.array(np.sort(first)))


def _spread(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, stop, row) of the spans in a list column."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    spans = lists.flatten().to_numpy(zero_copy_only=False)
    start = spans & 0xFFFFFFFF
    return start, start + (spans >> 32), np.repeat(np.arange(len(sizes)), sizes)


def _compare(window: int):
    """The hash of every likely window; what a piece shows to be a repeat comes out flagged, in ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in map(_one_each, pieces(batches, "text", PIECE_BYTES)):
            words = hash_words(piece.column("text"))
            start, stop, text = _spread(piece.column("spans"))
            size = (stop - start).astype(np.int64)
            text = np.repeat(text, size)
            start = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum()) + words.bounds[text]
            hashes = range_hashes(words.hashes, start, start + window)
            order = np.lexsort((start, _order(piece)[text], hashes))
            start, text, hashes = start[order], text[order], hashes[order]
            again = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
            once = ~again
            yield _rows(piece, text[once], words, again[once], hashes[once], start[once], start[once] + window)
            start = np.sort(start[again])
            if len(start):
                text = np.searchsorted(words.bounds, start, "right") - 1
                new = np.flatnonzero(np.append(True, (np.diff(start) > window) | (np.diff(text) > 0)))
                stop = start[np.append(new[1:], len(start)) - 1] + window
                yield _rows(piece, text[new], words, np.ones(len(new), bool), mix(start[new].astype(np.uint64) + words.hashes[start[new]]), start[new], stop)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words in the given ranges and join the others by one space."""
    for piece in pieces(batches, "text", PIECE_BYTES):
        words = hash_words(piece.column("text"))
        start, stop, text = _spread(piece.column("spans"))
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, start + words.bounds[text], 1)
        np.add.at(change, stop + words.bounds[text], -1)
        kept = np.cumsum(change)[:-1] == 0
        counts = np.append(0, np.cumsum(kept))
        n_words, n_kept = np.diff(words.bounds), np.diff(counts[words.bounds])
        texts = piece.column("text").to_pylist()
        for i in np.flatnonzero(n_kept < n_words):
            own = texts[i].encode().split()
            texts[i] = b" ".join([own[k] for k in np.flatnonzero(kept[words.bounds[i]: words.bounds[i + 1]])]).decode()
        for i in np.flatnonzero(n_kept == n_words):
            texts[i] = b" ".join((texts[i] or "").encode().split()).decode()
        yield pa.RecordBatch.from_arrays(
            [piece.column("id"), pa.array(n_words), pa.array(n_words - n_kept), pa.array(texts, pa.string())],
            ["id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Remove every word that lies in a ``window``-word sequence which also starts earlier.

    Earlier means in a document of smaller id, or before it in the same
    document.  Windows are judged on the input texts.  Returns one row per
    input row: the id column (bigint), ``n_words``, ``n_removed`` and
    ``kept_text``, the other words joined by one space.  A null text has no
    words.  Null ids come first in order; rows with equal id and text count as
    one document and get the same result; texts under one id are ordered by a
    hash of the text.  Other columns are ignored.  Windows are compared by
    64-bit hashes.
    """
    given = docs.select(F.col(id_col).cast("bigint").alias("id"), F.hash(F.col(text_col)).alias("mark"), F.col(text_col).alias("text"))
    columns = "id bigint, mark int, hash bigint, span bigint"
    by_hash = Window.partitionBy("hash")
    likely = (given.mapInArrow(_likely(window), f"flag int, {columns}")
              .withColumn("seen", F.sum("flag").over(by_hash)).where("seen > 1 and span >= 4294967296"))
    # Repeated rows may lie in several pieces; they rank alike, so none counts as earlier than the others.
    repeats = (_with_spans(given, likely, "inner").mapInArrow(_compare(window), f"flag boolean, {columns}")
               .withColumn("place", F.rank().over(by_hash.orderBy("id", "mark"))).where("flag or place > 1"))
    return _with_spans(given, repeats, "left").mapInArrow(_cut, "id bigint, n_words bigint, n_removed bigint, kept_text string").withColumnRenamed("id", id_col)


def _with_spans(given: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    lists = ranges.groupBy(F.col("id").alias("of_id"), F.col("mark").alias("of_mark")).agg(F.collect_set("span").alias("spans"))
    return given.join(lists, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("mark") == F.col("of_mark")), how).select("id", "mark", "text", "spans")
