"""Scoring texts with an interpolated modified Kneser-Ney trigram model.

Spark counts the word triples in blocks of arrays, dealt out by hash, and
derives from them what the model needs to know of pairs and single words.  The model
is a folder of sorted hash arrays that the workers map into memory to score.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.files import commit, open_folder
from tidelake.llm.words import hash_words, mix, pieces
from tidelake.session import new_run_folder

# Stand for the places before a text's first word, and for its end.
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
_BLOCK_TOKENS = 1 << 22
_U64, _U32, _U16 = np.dtype("<u8"), np.dtype("<u4"), np.dtype("<u2")
# Columns of the stored counts.  A context is two words; "once" to "more" say how many things follow it that often.
CONTEXT_FIELDS = ("follows", "once", "twice", "more")
WORD_FIELDS = ("tokens", "before", *CONTEXT_FIELDS)


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(token two before, previous token, token, number of the text) of every token: the words with A-Z lower-cased, then an end."""
    words = hash_words(texts, lower=True)
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    first = words.bounds[:-1] + np.arange(len(texts))
    previous = np.append(START, tokens[:-1])[: len(tokens)]
    previous[first] = START
    earlier = np.append(START, previous[:-1])[: len(tokens)]
    earlier[first] = START
    return earlier, previous, tokens, np.repeat(np.arange(len(texts)), np.diff(words.bounds) + 1)


def _dealt(previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A value whose first bits say where a pair belongs: with its first word, but frequent ones are spread over 16 places."""
    return previous ^ (tokens << np.uint64(60))


def _pair_keys(previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    low = np.uint64(48)
    return (_dealt(previous, tokens) >> low << low) | (mix(previous * np.uint64(3) + tokens) >> np.uint64(16))


def _triple_keys(earlier: np.ndarray, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Keys of triples, which lie in the same part as their last two words."""
    low = np.uint64(48)
    return (_dealt(previous, tokens) >> low << low) | (mix(mix(earlier) + previous * np.uint64(3) + tokens) >> np.uint64(16))


def _cut(values: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The parts of sorted values that share their first ``bits`` bits."""
    part = (values >> np.uint64(64 - bits)).astype(np.int64)
    found, first = np.unique(part, return_index=True)
    for k, a, b in zip(found.tolist(), first, [*first[1:], len(part)], strict=True):
        yield k, slice(a, b)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the keys, and where in it each distinct key begins."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def _packed(values: np.ndarray) -> bytes:
    """Numbers under 2**32 with their upper halves apart, which are mostly zero and compress to nothing."""
    return np.ascontiguousarray(values.astype(_U32).reshape(-1, 1).view(_U16).T).tobytes()


def _unpacked(data: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), _U16).reshape(2, -1).T).view(_U32)[:, 0]


def _count_triples(bits: int):
    """Blocks of word triples and how often each occurs."""

    def block(*triples: np.ndarray) -> pa.RecordBatch:
        keys = _triple_keys(*triples)
        order, first = _distinct(keys)
        counts = np.diff(np.append(first, len(order)))
        chosen = order[first]
        triples = np.stack([x[chosen] for x in triples])
        rows = []
        for part, own in _cut(keys[chosen], bits):
            words, codes = np.unique(triples[:, own], return_inverse=True)
            rows.append((part, words.tobytes(), _packed(codes.ravel()), _packed(counts[own])))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["part", "words", "codes", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for piece in pieces(batches, "text"):
            held.append(text_tokens(piece.column("text"))[:3])
            size += len(held[-1][0])
            if size >= _BLOCK_TOKENS:
                yield block(*map(np.concatenate, zip(*held, strict=True)))
                held, size = [], 0
        if size:
            yield block(*map(np.concatenate, zip(*held, strict=True)))

    return run


def _save(folder: str, name: str, values: np.ndarray) -> None:
    commit(folder, f"{name}.npy", lambda stream: stream.write(_npy(values)))


def _save_counts(folder: str, name: str, keys: np.ndarray, counts: np.ndarray) -> None:
    """Store sorted keys and their counts; of what occurs once, which is most, the keys say all."""
    single = (counts if counts.ndim == 1 else counts[:, 0]) == 1
    _save(folder, f"{name}-single", keys[single])
    _save(folder, f"{name}-keys", keys[~single])
    _save(folder, f"{name}-counts", np.minimum(counts[~single], 0xFFFFFFFF).astype(_U32))


def _npy(values: np.ndarray) -> bytes:
    import io

    np.save(out := io.BytesIO(), values)
    return out.getvalue()


def _context_counts(group: np.ndarray, counts: np.ndarray, n: int) -> list[np.ndarray]:
    """The context fields of ``n`` contexts, from the counts of what follows them."""
    return [np.bincount(group, x, n).astype(np.int64) for x in (counts, counts == 1, counts == 2, counts > 2)]


def _store_triples(folder: str, bits: int):
    """Store a part's triples and pairs; return what they say of contexts and words, in blocks dealt out by those."""

    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        blocks = zip(table.column("words"), table.column("codes"), table.column("counts"), strict=True)
        triples, counts = zip(*((np.frombuffer(w.as_buffer(), _U64)[_unpacked(c)].reshape(3, -1), _unpacked(n)) for w, c, n in blocks), strict=True)
        triples, counts = np.concatenate(triples, axis=1), np.concatenate(counts).astype(np.int64)
        keys = _triple_keys(*triples)
        order, first = _distinct(keys)
        counts = np.add.reduceat(counts[order], first)
        earlier, previous, tokens = triples[:, order[first]]
        _save_counts(folder, f"triples-{part}", keys[order[first]], counts)
        often = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        contexts, group = np.unique(_pair_keys(earlier, previous), return_inverse=True)
        found = [("contexts", contexts, _context_counts(group, counts, len(contexts)))]

        # A pair counts by how many words it follows; at a text's start, where none can vary, by how often it occurs.
        pairs, one, group = np.unique(_pair_keys(previous, tokens), return_index=True, return_inverse=True)
        kinds = np.bincount(group, np.where(previous == START, counts, 1)).astype(np.int64)
        total = np.bincount(group, counts)
        _save_counts(folder, f"pairs-{part}", pairs, kinds)
        often += [int((kinds == k).sum()) for k in (1, 2, 3, 4)]
        words, group = np.unique(np.concatenate([tokens[one], previous[one]]), return_inverse=True)
        after, before = group[: len(one)], group[len(one):]
        n = len(words)
        found.append(("words", words, [np.bincount(after, total, n).astype(np.int64), np.bincount(after, minlength=n), *_context_counts(before, kinds, n)]))
        rows = []
        for kind, keys, fields in found:
            for k, own in _cut(keys, bits):
                rows.append((kind, k, keys[own].tobytes(), np.stack([x[own] for x in fields]).astype(_U64).tobytes(), often))
                often = [0] * 8
        return pa.Table.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["kind", "part", "keys", "counts", "often"])

    return run


def _store_sums(folder: str):
    """Store a part's contexts or words; return one row of totals."""

    def run(table: pa.Table) -> pa.Table:
        kind, part = table.column("kind")[0].as_py(), table.column("part")[0].as_py()
        keys = np.concatenate([np.frombuffer(x.as_buffer(), _U64) for x in table.column("keys")])
        width = len(WORD_FIELDS if kind == "words" else CONTEXT_FIELDS)
        counts = np.concatenate([np.frombuffer(x.as_buffer(), _U64).reshape(width, -1) for x in table.column("counts")], axis=1)
        order, first = _distinct(keys)
        keys, counts = keys[order[first]], np.add.reduceat(counts[:, order], first, axis=1).astype(np.int64)
        often = np.sum([x.as_py() for x in table.column("often")], axis=0).tolist()
        row = [part, 0, 0, 0, *often, 0, 0, 0, 0]
        if kind == "words":
            _save(folder, f"words-{part}-keys", keys)
            _save(folder, f"words-{part}-counts", np.ascontiguousarray(counts.T))
            tokens, before = counts[:2]
            row = [part, int(tokens.sum()), int((tokens > 0).sum()), int(before.sum()), *often, *(int((before == k).sum()) for k in (1, 2, 3, 4))]
        else:
            _save_counts(folder, f"contexts-{part}", keys, np.ascontiguousarray(counts.T))
        return pa.table([pa.array([x]) for x in row], names=[x.split()[0] for x in _TOTALS.split(", ")])

    return run


_TOTALS = ", ".join(f"{x} bigint" for x in ("part", "tokens", "words", "pairs", *(f"{kind}{k}" for kind in ("triple", "pair", "word") for k in (1, 2, 3, 4))))


def discounts(often: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more, from how many things occur once to four times."""
    n1, n2, n3, n4 = often
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *(np.clip(k - (k + 1) * y * b / a, 0.05, k - 0.05) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


@dataclass
class Model:
    """A stored model: its folder, the bits that number its parts, and totals over the training texts."""

    folder: str
    bits: int
    tokens: int
    words: int
    pairs: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float
    _open: dict = field(default_factory=dict, repr=False)

    def _part(self, name: str) -> np.ndarray | None:
        """An array of the model, mapped into memory; a remote one is first copied to the worker's own disk."""
        if name not in self._open:
            store, path = open_folder(self.folder)
            path = f"{path}/{name}.npy"
            if store.get_file_info(path).type.name == "NotFound":
                self._open[name] = None
            elif store.type_name == "local":
                self._open[name] = np.load(path, mmap_mode="r")
            else:
                with tempfile.TemporaryDirectory() as own, store.open_input_stream(path) as source:
                    with open(copy := os.path.join(own, "part.npy"), "wb") as out:
                        while data := source.read(1 << 24):
                            out.write(data)
                    self._open[name] = np.load(copy, mmap_mode="r")
        return self._open[name]

    def _find(self, kind: str, keys: np.ndarray, width: int) -> np.ndarray:
        """The stored counts of the keys; zeros for unknown ones."""
        keys, group = np.unique(keys, return_inverse=True)
        out = np.zeros((len(keys), width), np.int64)
        for part, own in _cut(keys, self.bits) if len(keys) else ():
            for name in ("keys", "single"):
                known = self._part(f"{kind}-{part}-{name}")
                if known is not None and len(known):
                    at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
                    same = known[at] == keys[own]
                    # What occurs once is followed by one thing, once.
                    out[np.flatnonzero(same) + own.start] = (
                        [1, 1, 0, 0][:width] if name == "single" else self._part(f"{kind}-{part}-counts")[at[same]].reshape(-1, width))
        return out[group]

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: number of tokens and of known ones, log10 probability by token counts alone and by the model."""
        earlier, previous, tokens, text = text_tokens(texts)
        of_word = self._find("words", np.concatenate([tokens, previous]), len(WORD_FIELDS))
        counts, kinds = of_word[: len(tokens), :2].T
        alone = np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.words + 1)))
        chance = (kinds - self.word_discounts[np.minimum(kinds, 3)]) / max(self.pairs, 1) + self.word_rest / (self.words + 1)
        pairs = self._find("pairs", _pair_keys(previous, tokens), 1)[:, 0]
        chance = _interpolated(pairs, of_word[len(tokens):, 2:], self.pair_discounts, chance)
        triples = self._find("triples", _triple_keys(earlier, previous, tokens), 1)[:, 0]
        contexts = self._find("contexts", _pair_keys(earlier, previous), len(CONTEXT_FIELDS))
        chance = _interpolated(triples, contexts, self.triple_discounts, chance)
        n = len(texts)
        return {"n_tokens": np.bincount(text, minlength=n), "n_known": np.bincount(text, counts > 0, n).astype(np.int64),
                "base_score": np.bincount(text, alone, n), "score": np.bincount(text, np.log10(chance), n)}


def _interpolated(counts: np.ndarray, contexts: np.ndarray, taken: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted shares of the contexts' totals, with what the discounts free spread by the ``lower`` chances."""
    follows = np.maximum(contexts[:, 0], 1)
    rest = np.where(contexts[:, 0] > 0, contexts[:, 1:] @ taken[1:] / follows, 1.0)
    return (counts - taken[np.minimum(counts, 3)]) / follows + rest * lower


def train(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> Model:
    """Count the word triples of all texts and store the model in ``folder`` (default: a new one in the shared work folder).

    A null text is an empty one, which is a single end.  An empty table gives
    a model in which every token is unknown.
    """
    spark = docs.sparkSession
    folder = folder or new_run_folder(spark, "ngram-model")
    bits = max(4, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length())
    blocks = docs.select(F.col(text_col).alias("text")).mapInArrow(
        _count_triples(bits), "part bigint, words binary, codes binary, counts binary")
    sums = blocks.groupBy("part").applyInArrow(
        _store_triples(folder, bits), "kind string, part bigint, keys binary, counts binary, often array<bigint>")
    totals = sums.groupBy("kind", "part").applyInArrow(_store_sums(folder), _TOTALS)
    total = {k: v or 0 for k, v in totals.drop("part").groupBy().sum().first().asDict().items()}
    total = {k[4:-1]: v for k, v in total.items()}
    of_words, of_pairs, of_triples = ([total[f"{kind}{k}"] for k in (1, 2, 3, 4)] for kind in ("word", "pair", "triple"))
    word_discounts = discounts(of_words)
    kinds = [of_words[0], of_words[1], total["words"] - of_words[0] - of_words[1]]
    rest = float(np.dot(word_discounts[1:], kinds)) / total["pairs"] if total["pairs"] else 1.0
    return Model(folder, bits, total["tokens"], total["words"], total["pairs"], discounts(of_triples), discounts(of_pairs), word_discounts, rest)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: the id column, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are log10 probabilities: ``base_score`` by smoothed token counts
    alone, ``score`` by the model; perplexity is ``10 ** (-score / n_tokens)``.
    One row per input row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = model.score(piece.column("text"))
            yield pa.RecordBatch.from_arrays([piece.column("id"), *map(pa.array, found.values())], ["id", *found])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
            .withColumnRenamed("id", id_col))
