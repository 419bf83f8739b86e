"""Clusters of texts that share most of their word sequences, by MinHash bands.

A text is the set of its runs of three words.  Two texts share one of their
band keys, and so a cluster, almost surely (99.7 %) if their sets have a Jaccard
similarity of 0.8, and seldom (12 %) if it is 0.5.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.components import connected_components
from tidelake.llm.tables import stored
from tidelake.llm.words import Words, mix, range_hashes

SHINGLE_WORDS = 3
BANDS, BAND_SIZE = 32, 8
_SEEDS = mix(np.arange(1, 2 * BANDS * BAND_SIZE + 1, dtype=np.uint64)).reshape(2, -1)


def band_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Which texts have words, and for each of those one key per band."""
    filled = np.flatnonzero(np.diff(words.bounds))
    if not len(filled):
        return filled, np.zeros((0, BANDS), np.uint64)
    at, stop = np.arange(len(words.hashes)), words.bounds[words.text_of() + 1]
    opens = np.zeros(len(at), bool)
    opens[words.bounds[filled]] = True
    starts = np.flatnonzero(opens | (at + SHINGLE_WORDS <= stop))
    runs = range_hashes(words.hashes, starts, np.minimum(starts + SHINGLE_WORDS, stop[starts]))
    first = np.flatnonzero(opens[starts])
    least = np.stack([np.minimum.reduceat((runs ^ a) * (b | np.uint64(1)), first) for a, b in _SEEDS.T], axis=1)
    bands = mix(least + _SEEDS[0]).reshape(len(filled), BANDS, BAND_SIZE).sum(axis=2, dtype=np.uint64)
    return filled, mix(bands + np.arange(BANDS, dtype=np.uint64))


def join_near_copies(texts: DataFrame) -> DataFrame:
    """Replace ``cluster`` (bigint, common to equal texts) by one that near copies share too; ``keys`` has the band keys.

    All texts with a common key are linked to the one of smallest cluster, so
    the links grow with the number of texts, whatever the size of a cluster.
    """
    keyed = texts.select("cluster", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low <> high").select("key", "low")
    roots = connected_components(keyed.join(shared, "key").select("low", F.col("cluster").alias("high")))
    joined = texts.join(stored(roots, "near-copies").withColumnRenamed("node", "cluster"), "cluster", "left")
    return joined.withColumn("cluster", F.coalesce("root", "cluster")).select(*texts.columns)
