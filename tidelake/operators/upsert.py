"""Keyed merge of new rows into existing rows.

A merge replaces every existing row whose key equals a new row's key and
inserts the other new rows.  Keys compare null-safely (null equals null), so
groups with missing key parts are upserted like any other.  Spark plans the
null-safe anti-join as an ordinary equi-join (sort-merge or hash), never as a
nested loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A batch holds the same key more than once, so the merge is ambiguous."""


def null_safe_match(left: DataFrame, right: DataFrame, keys: tuple[str, ...] | list[str]) -> Column:
    """Join condition: every key part equal, null matching null."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def assert_unique_keys(batch: DataFrame, keys: tuple[str, ...] | list[str]) -> None:
    """Raise :class:`DuplicateKeyError` when a key occurs twice in the batch.

    ``groupBy`` treats nulls as equal, matching the merge's null-safe keys.
    The check is one aggregation over the batch; only a single offending key
    is brought back.
    """
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"batch holds key {dup[0].asDict()} more than once")


def merge_by_key(target: DataFrame, batch: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``batch``, plus every batch row."""
    t = target.alias("t")
    b = batch.alias("b")
    kept = t.join(b, null_safe_match(t, b, keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def latest_per_key(updates: DataFrame, keys: tuple[str, ...] | list[str],
                   order_col: str = "batch_id") -> DataFrame:
    """The row with the highest ``order_col`` for each key (null-safe keys).

    Equivalent to applying the batches one after another in increasing order:
    a later batch always replaces an earlier one's row.  Implemented as an
    aggregation of a struct ordered by ``order_col`` first, so it is a single
    shuffle with map-side partial maxima and no per-key sort or row list.
    """
    others = [c for c in updates.columns if c not in keys and c != order_col]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_row")
    return (updates.groupBy(*keys).agg(best)
                   .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]))
