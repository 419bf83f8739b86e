"""Grouping spelling variants: words one edit apart, found by walking a shared trie level by level.

The trie is a table of edges (parent, letter, child) that Spark distributes.  A
state of the walk is a pair of trie nodes whose prefixes are one edit apart, so
it stands for all words that begin with either prefix.  Each level joins the
states of the level before with the edges, and adds the pairs that differ for
the first time at this level.  States where both prefixes are whole words are
neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.tables import stored
from tidelake.llm.words import pieces

# Letters of the words that are compared: ASCII and Latin-1 ones.
LETTERS = "A-Za-zÀ-ÿ"
# Distinct words that a task holds before it passes their counts on.
MOST_HELD = 500_000
# The trie is this deep; words that are at least as long are compared by their parts.
DEEPEST, PARTS = 40, 16


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) of every run of letters with ``least_letters`` or more that occurs ``least_count`` times or more.

    Only A-Z are lower-cased.  A null text holds no word.
    """
    find = re.compile(f"[{LETTERS}]{{{least_letters},}}").findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        held: Counter[str] = Counter()
        for piece in pieces(batches, "text"):
            for text in piece.column("text"):
                held.update(find((text.as_py() or "").encode().lower().decode()))
                if len(held) > MOST_HELD:
                    yield counted()
                    held.clear()
        yield counted()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _trie(words: DataFrame) -> DataFrame:
    """Every edge of the trie once; ``ends`` says whether the child is a whole word.

    A node is known by the hash of its prefix.
    """
    steps = words.where(F.length("word") <= DEEPEST).select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("level"))
    edges = steps.select(
        "level", F.expr("xxhash64(left(word, level - 1))").alias("parent"), F.expr("substring(word, level, 1)").alias("letter"),
        F.expr("xxhash64(left(word, level))").alias("child"), F.expr("level = length(word)").alias("ends"))
    return edges.groupBy("level", "parent", "letter", "child").agg(F.max("ends").alias("ends"))


def _begun(edges: DataFrame) -> DataFrame:
    """States whose prefixes differ for the first time at this level.

    Either one letter is replaced by another, or only the longer word has the
    letter; then the shorter one may not go on with the same letter, which
    would put the difference further on.
    """
    other = edges.select("parent", F.col("letter").alias("letter2"), F.col("child").alias("shorter"), F.col("ends").alias("ends2"))
    replaced = edges.join(other, "parent").where("letter < letter2").select(
        F.col("child").alias("longer"), "shorter", F.lit(None).cast("string").alias("not_next"), F.expr("ends and ends2").alias("whole"))
    return replaced.unionByName(edges.select(F.col("child").alias("longer"), F.col("parent").alias("shorter"), F.col("letter").alias("not_next"), F.lit(False).alias("whole")))


def _advanced(states: DataFrame, ahead: DataFrame, behind: DataFrame) -> DataFrame:
    """States whose two words go on with the same letter."""
    longer = ahead.select(F.col("parent").alias("longer"), "letter", "child", "ends")
    shorter = behind.select(F.col("parent").alias("shorter"), "letter", F.col("child").alias("child2"), F.col("ends").alias("ends2"))
    return (states.join(longer, "longer").where("not_next is null or letter <> not_next").select("shorter", "letter", "child", "ends")
            .join(shorter, ["shorter", "letter"])
            .select(F.col("child").alias("longer"), F.col("child2").alias("shorter"), F.lit(None).cast("string").alias("not_next"), F.expr("ends and ends2").alias("whole")))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs of long words: all but one of ``PARTS`` parts of the two are equal."""
    long = words.where(F.length("word") >= DEEPEST).select("word", F.explode(F.expr("array(length(word), length(word) - 1)")).alias("size"))
    keyed = long.select("word", "size", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")).select("word", F.expr(
        f"xxhash64(size, part, left(word, size * part div {PARTS}), right(word, size - size * (part + 1) div {PARTS}))").alias("key"))
    other = keyed.select("key", F.col("word").alias("near"))
    return keyed.join(other, "key").where("word < near").where(F.levenshtein("word", "near", 1) == 1).select("word", "near").distinct()


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near) of all distinct words that differ by one inserted, deleted or replaced letter, each pair both ways."""
    named = words.select("word", F.xxhash64("word").alias("id"))
    edges = stored(_trie(words).hint("rebalance", "level"), "trie", by="level")
    deepest = edges.agg(F.max("level")).first()[0] or 0
    levels = []
    for level in range(1, deepest + 1):
        ahead = edges.where(F.col("level") == level)
        states = _begun(ahead)
        if levels:
            states = states.unionByName(_advanced(levels[-1], ahead, edges.where(F.col("level").isin(level - 1, level))))
        levels.append(stored(states, "word-pairs"))
    # The last letter of the longer word is the one that the shorter lacks.
    last = named.select(F.col("id").alias("longer"), F.expr("xxhash64(left(word, length(word) - 1))").alias("shorter")).join(named.select(F.col("id").alias("shorter")), "shorter")
    found = reduce(DataFrame.unionByName, [states.where("whole").select("longer", "shorter") for states in levels], last.select("longer", "shorter"))
    pairs = (found.join(named.select(F.col("id").alias("longer"), "word"), "longer").join(named.select(F.col("id").alias("shorter"), F.col("word").alias("near")), "shorter")
             .where(F.levenshtein("word", "near", 1) == 1).select("word", "near").unionByName(_long_neighbours(words)))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms lead from each word that has one.

    Every round follows twice as many forms at once.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if followed.where("moved").isEmpty():
            return followed.select("word", "root")
        roots = followed.select("word", "root")


def group_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2, least_ratio: int = 10) -> DataFrame:
    """Find for each word of the texts the common word that it is a variant of.

    Returns one row per word (see :func:`count_words`): ``word``, its count
    ``n``, ``n_near`` neighbours, ``form``, the most frequent neighbour (ties: the
    first in code-point order) if it occurs at least ``least_ratio`` times as
    often, with its count ``form_n``, and ``root``, where the forms lead to in the
    end, or the word itself.  Null texts hold no words, repeated rows count each
    time, and a table without words gives no rows.  Other columns are ignored.
    """
    if least_ratio < 2:
        raise ValueError("least_ratio must be at least 2, or forms could lead back to the word")
    words = stored(count_words(docs, text_col, least_letters, least_count), "words")
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    judged = stored(words.join(best, "word", "left").selectExpr(
        "word", "n", "coalesce(n_near, 0L) as n_near", f"if(-best.rank >= {least_ratio} * n, best.near, null) as form", f"if(-best.rank >= {least_ratio} * n, -best.rank, null) as form_n"), "word-forms")
    return judged.join(_roots(judged.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
