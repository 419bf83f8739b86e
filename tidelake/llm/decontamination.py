"""Finding benchmark items inside documents by a MinHash containment search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.words import Words, hash_words, pieces, range_hashes

# Words are runs of ASCII letters and digits and of bytes beyond ASCII.
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
# No more than about this many words of benchmark items are sent to the tasks at once.
BLOCK_WORDS = 2_000_000
# A sketch of this many shingles misses an item of which 80 % is there once in 10 ** 16 times.
_MOST_SKETCHED = 24


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(number of the text, hash) of every run of ``size`` words."""
    text = words.text_of()
    starts = np.flatnonzero(np.arange(len(text)) + size <= words.bounds[text + 1])
    return text[starts], range_hashes(words.hashes, starts, starts + size)


def _distinct(text: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.append(True, (text[1:] != text[:-1]) | (values[1:] != values[:-1]))[: len(text)]
    return text[new], values[new]


@dataclass
class Items:
    """Benchmark items as an index from shingles to the items that hold them.

    ``sketched`` marks the shingles that stand for an item in the search: its
    least hashes, so many that a document which holds the required share of
    the item holds one of them.  How many depends on the size of the item.
    """

    ids: pa.Array
    sizes: np.ndarray
    shingles: np.ndarray
    first: np.ndarray
    items: np.ndarray
    sketched: np.ndarray
    size: int
    least: float

    @classmethod
    def build(cls, ids: pa.Array, texts: pa.Array, size: int, least: float) -> Items:
        item, hashes = _distinct(*_shingles(hash_words(pc.utf8_lower(texts), breaks=_BREAKS), size))
        sizes = np.bincount(item, minlength=len(ids))
        needed = np.minimum(np.floor((1 - least) * sizes + 1e-9).astype(int) + 1, _MOST_SKETCHED)
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        sketch = np.unique(hashes[rank < needed[item]])
        order = np.argsort(hashes, kind="stable")
        shingles, first = np.unique(hashes[order], return_index=True)
        return cls(ids, sizes, shingles, np.append(first, len(item)), item[order], np.isin(shingles, sketch), size, least)

    def _held(self, text: np.ndarray, hashes: np.ndarray, only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Those of the hashes that are shingles of items, as positions in the index."""
        at = np.minimum(np.searchsorted(self.shingles, hashes), len(self.shingles) - 1)
        same = self.shingles[at] == hashes
        if only is not None:
            same &= only[at]
        return text[same], at[same]

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number of the text, number of the item, share of the item's shingles in the text) where the share suffices."""
        none = np.zeros(0, np.int64)
        if not len(self.shingles):
            return none, none, none.astype(float)
        text, hashes = _shingles(hash_words(pc.utf8_lower(texts), breaks=_BREAKS), self.size)
        likely = np.zeros(1 << 16, bool)
        likely[(self.shingles[self.sketched] & np.uint64(0xFFFF)).astype(np.int64)] = True
        near = likely[(hashes & np.uint64(0xFFFF)).astype(np.int64)]
        candidates = np.unique(self._held(text[near], hashes[near], self.sketched)[0])
        own = np.zeros(len(texts), bool)
        own[candidates] = True
        text, at = _distinct(*self._held(text[own[text]], hashes[own[text]]))
        size = self.first[at + 1] - self.first[at]
        item = self.items[np.repeat(self.first[at] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        pairs, count = np.unique(np.repeat(text, size) * len(self.ids) + item, return_counts=True)
        text, item = np.divmod(pairs, max(len(self.ids), 1))
        share = count / self.sizes[item]
        enough = share >= self.least
        return text[enough], item[enough], share[enough]


def mark_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
               found_col: str = "found_items", shingle_words: int = 5, least: float = 0.8) -> DataFrame:
    """Add the benchmark items that each document contains, as an array of (item, share).

    An item counts as contained when the document holds at least ``least`` of
    its distinct runs of ``shingle_words`` words; case and punctuation don't
    count.  An item with fewer words has no such run and is never found.  All
    rows and columns stay, a column named ``found_col`` is replaced, and texts
    without any item, null ones included, get an empty array.  Large
    benchmarks are searched for in blocks of bounded size.
    """
    kind = benchmark.schema[item_id_col].dataType.simpleString()
    items = benchmark.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text") / 5)).first()[0] or 0
    blocks = int(total // BLOCK_WORDS) + 1
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        index = Items.build(*(pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in own.columns), shingle_words, least)
        found.append(_finder(index, f"array<struct<item: {kind}, share: double>>")(F.col(text_col)))
    return docs.withColumn(found_col, F.concat(*found))


def _finder(index: Items, kind: str):
    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in pieces([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
            text, item, share = index.find(piece.column("text"))
            values = pa.StructArray.from_arrays([index.ids.take(pa.array(item)), pa.array(share)], ["item", "share"])
            parts.append(pa.ListArray.from_arrays(np.searchsorted(text, np.arange(piece.num_rows + 1)).astype(np.int32), values))
        return pa.concat_arrays(parts)

    return find
