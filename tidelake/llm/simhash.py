"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidelake.llm.components import connected_components
from tidelake.llm.tables import stored
from tidelake.llm.words import pieces

HASH_SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased.

    Repeated shingles count each time.  A text with fewer words than a shingle
    has one shingle of all its words; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        runs = [words[at + k: at + k + min(_BLOCK, n - at)] for k in range(min(shingle_words, len(words)))]
        shingles = map(b" ".join, zip(*runs, strict=True))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(runs[0]))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint: bigint) of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            marks = [fingerprint((x.as_py() or "").encode(), shingle_words) for x in piece.column("text")]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(np.array(marks, np.uint64).view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, fingerprint bigint")


def _links(marks: DataFrame, max_distance: int) -> DataFrame:
    """Links (low, high) that connect all distinct fingerprints at most ``max_distance`` bits apart.

    Of the two 32-bit halves of two such fingerprints, one half differs by at
    most one bit.  Each half is therefore indexed 32 times, each time without
    one of its bits.  Where two fingerprints share an index key, their distance
    is verified.  A key that more than two share is not expanded into pairs:
    its members meet at the fingerprints one flipped bit away from each, where
    no more than 65 can meet and all that do lie within two bits.
    """
    variants = marks.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        "fingerprint",
        F.expr("(cast(bit as bigint) << 32) | (shiftrightunsigned(fingerprint, bit & 32) & 4294967295L & ~(1L << (bit & 31)))").alias("key"))
    shared = stored(
        variants.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"), F.count("*").alias("n")).where("n > 1"),
        "shared-variants")
    close = F.expr(f"bit_count(low ^ high) <= {max_distance}")
    pairs = shared.where("n = 2").where(close).select("low", "high").distinct()
    crowded = variants.join(shared.where("n > 2").select("key"), "key", "left_semi").select("fingerprint").distinct()
    if max_distance == 2:
        meeting = F.expr("if(bit = 64, fingerprint, fingerprint ^ (1L << bit))")
    else:
        meeting = F.expr("struct(bit, fingerprint & ~(1L << bit))")
    met = (crowded.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(64 if max_distance == 2 else 63))).alias("bit"))
           .groupBy(meeting.alias("at")).agg(F.collect_list("fingerprint").alias("all")).where("size(all) > 1")
           .select(F.array_min("all").alias("low"), F.explode("all").alias("high")).where(close & F.expr("low <> high")).distinct())
    return pairs.unionByName(met)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked at ``max_distance`` (0 to 2) or fewer differing bits.

    Returns one row per input row: the id column, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id that links lead to, the row's own
    included.  Repeated rows stay repeated.  Texts without words (null, empty
    or blank) share fingerprint 0 and so form one group with whatever lies
    close to it.  Other columns are ignored.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    marks = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    if max_distance:
        roots = stored(connected_components(_links(marks, max_distance)), "roots").withColumnRenamed("node", "fingerprint")
        linked = roots.join(marks, "fingerprint")
        least = linked.groupBy("root").agg(F.min("least").alias("component_id"))
        groups = linked.join(least, "root").select("fingerprint", "component_id")
        marks = marks.join(groups, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    else:
        marks = marks.withColumnRenamed("least", "component_id")
    return marked.join(marks, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep of each group of near duplicates the document with the smallest id, all its columns unchanged.

    Rows that repeat an id are one document and leave one row.  Documents with
    a null id are told apart by their text.
    """
    keyed = docs.withColumn("_key", F.coalesce(F.col(id_col).cast("bigint"), F.expr(f"-1 - (xxhash64({text_col}) & {2**62 - 1})")))
    groups = near_duplicates(keyed, "_key", text_col, shingle_words, max_distance)
    first = groups.where("_key = component_id").select("_key").distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)
