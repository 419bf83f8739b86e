"""DataFrame -> DataFrame building blocks of the three layers."""

from tidelake.operators.aggregates import (
    aggregate_logs, aggregate_posts, aggregate_transactions)
from tidelake.operators.gold import gold_join, join_transactions_logs
from tidelake.operators.layers import bronze_view
from tidelake.operators.rollups import (
    customer_any_value, customer_rollup, customer_rollup_no_fanout, customer_rollup_over_gold,
    reduce_customer_windows)
from tidelake.operators.upsert import DuplicateKeyError, merge_by_key, null_safe_match

__all__ = [
    "DuplicateKeyError", "aggregate_logs", "aggregate_posts", "aggregate_transactions",
    "bronze_view", "customer_any_value", "customer_rollup", "customer_rollup_no_fanout",
    "customer_rollup_over_gold", "gold_join", "join_transactions_logs", "merge_by_key",
    "null_safe_match", "reduce_customer_windows",
]
