"""Toxicity scores by non-negative positive-unlabelled learning.

The classifier learns from texts confirmed as toxic and from unlabelled texts,
of which an unknown few are toxic too.  The risk of taking an unlabelled text
for toxic is corrected by the share of toxic texts, and is never let fall
below zero, which would reward memorising the confirmed ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.tables import stored
from tidelake.llm.words import hash_words, mix, pieces

# Words are runs of ASCII letters and of bytes beyond ASCII.
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
# Features are whole words and the beginnings of longer ones, which inflected forms share.
STEMS = (4, 5, 6, 8)


@dataclass
class Model:
    """``weights`` belong to the sorted ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, feature = text_features(texts, self.features)
        logits = self.bias + np.bincount(text, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def text_features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features, as (number of the text, feature).

    With ``known``, a sorted array, features are positions in it and others are left out.
    """
    pairs = []
    if known is not None:
        likely = np.zeros(1 << 16, bool)
        likely[(known & np.uint64(0xFFFF)).astype(np.int64)] = True
    for longest in (None, *STEMS):
        words = hash_words(texts, lower=True, breaks=_BREAKS, longest=longest)
        text, hashes = words.text_of(), words.hashes
        if longest is not None:
            longer = words.ends - words.starts > longest
            text, hashes = text[longer], mix(hashes[longer] + np.uint64(longest))
        if known is not None:
            near = likely[(hashes & np.uint64(0xFFFF)).astype(np.int64)]
            text, hashes = text[near], hashes[near]
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            same = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            text, hashes = text[same], at[same]
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)]
        pairs.append((text[new], hashes[new]))
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def fit_weights(row: np.ndarray, feature: np.ndarray, toxic: np.ndarray, n_features: int, prior: float,
                steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled risk of a logistic model by Adam steps.

    ``row`` and ``feature`` list the features present in each text; ``toxic``
    tells confirmed texts from unlabelled ones.
    """
    n_toxic, n_other = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    weights = np.zeros(n_features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logits = np.bincount(row, weights[feature], len(toxic)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(logits, -50, 50)))
        as_clean = np.logaddexp(0, logits)
        rest = as_clean[~toxic].sum() / n_other - prior * as_clean[toxic].sum() / n_toxic
        slope = np.where(toxic, -prior * chance / n_toxic, chance / n_other)
        if rest < 0:
            slope = -slope
        else:
            slope += np.where(toxic, prior * (chance - 1) / n_toxic, 0)
        gradient = np.append(np.bincount(feature, slope[row], n_features), slope.sum()) + decay * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, toxic_ids: DataFrame, prior: float, id_col: str = "doc_id", text_col: str = "text",
          max_toxic: int = 4000, max_unlabelled: int = 8000, max_features: int = 2000) -> Model:
    """Fit a model to confirmed toxic texts and unlabelled ones.

    ``docs`` are the texts to learn from, ``toxic_ids`` the ids of those
    confirmed as toxic, ``prior`` the share of toxic texts among all.  At most
    ``max_toxic`` and ``max_unlabelled`` texts are used, drawn by a hash of the
    id, equal texts once.  With no confirmed text every score is the prior.
    """
    def drawn(ids: DataFrame, most: int, toxic: bool) -> DataFrame:
        return ids.select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(most).withColumn("toxic", F.lit(toxic))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            text, feature = text_features(piece.column("text"))
            toxic = piece.column("toxic").to_numpy(zero_copy_only=False)[text]
            found, group = np.unique(feature, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), *(pa.array(np.bincount(group, x, len(found)).astype(np.int64)) for x in (toxic, ~toxic))],
                ["feature", "toxic", "other"])

    drawn_ids = drawn(toxic_ids, max_toxic, True).unionByName(drawn(docs, max_unlabelled, False))
    # No more than max_toxic + max_unlabelled ids are broadcast.
    sample = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn_ids), "id")
        .select("toxic", "text").dropDuplicates(), "toxicity-sample")
    prior = min(max(prior, 1e-3), 0.999)
    counts = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not counts.get(True):
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))
    lift = F.log((F.col("toxic") + 0.5) / counts[True] / ((F.col("other") + 0.5) / max(counts.get(False, 1), 1)))
    top = (sample.mapInArrow(present, "feature bigint, toxic bigint, other bigint")
           .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
           .where("toxic >= 3").withColumn("lift", lift).where("lift > 0.7")
           .orderBy(F.desc(F.col("lift") * F.col("toxic")), "feature").limit(max_features).select("feature").toPandas())
    features = np.sort(top["feature"].to_numpy(np.int64).view(np.uint64))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            text, feature = text_features(piece.column("text"), features)
            order = np.argsort(text, kind="stable")
            bounds = np.searchsorted(text[order], np.arange(piece.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("toxic"), pa.ListArray.from_arrays(bounds, feature[order].astype(np.int32))], ["toxic", "features"])

    rows = sample.mapInArrow(known, "toxic boolean, features array<int>").toPandas()
    size = rows["features"].map(len).to_numpy()
    feature = np.concatenate([np.asarray(x, np.int64) for x in rows["features"]])
    weights, bias = fit_weights(np.repeat(np.arange(len(rows)), size), feature, rows["toxic"].to_numpy(bool), len(features), prior)
    return Model(features, weights, bias)


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each text's chance of being toxic; a null or empty text gets the model's base rate.

    All rows and columns stay; a column named ``score_col`` is replaced.
    """
    @F.pandas_udf("double")
    def chance(texts):
        return _scores(texts, model)

    return docs.withColumn(score_col, chance(F.col(text_col)))


def _scores(texts, model: Model):
    import pandas as pd

    column = pa.array(texts, pa.string(), from_pandas=True)
    batch = pa.RecordBatch.from_arrays([column], ["text"])
    parts = [model.score(piece.column("text")) for piece in pieces([batch], "text")]
    return pd.Series(np.concatenate(parts) if parts else np.zeros(0))
