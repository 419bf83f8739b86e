"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidelake.plans import (audit, backfill, chain, changes, erasure, gold, ingest, maintenance, outbox, retention,
                            rollback, silver, streams)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Decoding and bronze.
    "event_decode": ingest.event_decode,
    "event_decode_malformed": ingest.event_decode_malformed,
    "bronze_transactions": ingest.bronze_transactions,
    "bronze_logs": ingest.bronze_logs,
    "bronze_posts": ingest.bronze_posts,
    "transactions_date_range": ingest.transactions_date_range,
    # Silver.
    "silver_transactions": silver.silver_transactions,
    "silver_logs": silver.silver_logs,
    "silver_posts": silver.silver_posts,
    "silver_transactions_incremental": silver.silver_transactions_incremental,
    "silver_logs_incremental": silver.silver_logs_incremental,
    "silver_posts_incremental": silver.silver_posts_incremental,
    # Gold and serving.
    "customer_rollup_from_messages": chain.customer_rollup_from_messages,
    "join_transactions_logs": gold.join_transactions_logs,
    "gold_enriched": gold.gold_enriched,
    "gold_customer_lookup": gold.gold_customer_lookup,
    "customer_rollup": gold.customer_rollup,
    "customer_rollup_date_range": gold.customer_rollup_date_range,
    "customer_rollup_no_fanout": gold.customer_rollup_no_fanout,
    "customer_any_value": gold.customer_any_value,
    "gold_json_export": gold.gold_json_export,
    # Maintenance.
    "keyed_upsert": maintenance.keyed_upsert,
    "gold_refresh_after_upsert": maintenance.gold_refresh_after_upsert,
    "table_overwrite": maintenance.table_overwrite,
    "table_file_inventory": maintenance.table_file_inventory,
    "lake_backfill": backfill.lake_backfill,
    "customer_erasure": erasure.customer_erasure,
    "lake_batch_rollback": rollback.lake_batch_rollback,
    "bronze_retention": retention.bronze_retention,
    "gold_change_export": changes.gold_change_export,
    # Reports on the lake.
    "event_field_audit": audit.event_field_audit,
    "lake_reconciliation": audit.lake_reconciliation,
    "gold_window_history": audit.gold_window_history,
    # Outbox.
    "event_derive_fields": outbox.event_derive_fields,
    "event_publish": outbox.event_publish,
    "outbox_roundtrip": outbox.outbox_roundtrip,
    # Streaming.
    "bronze_ingest_stream": streams.bronze_ingest_stream,
    "bronze_transactions_stream": streams.bronze_transactions_stream,
    "bronze_logs_stream": streams.bronze_logs_stream,
    "bronze_posts_stream": streams.bronze_posts_stream,
    "silver_transactions_stream": streams.silver_transactions_stream,
    "silver_logs_stream": streams.silver_logs_stream,
    "silver_posts_stream": streams.silver_posts_stream,
    "silver_change_feed": streams.silver_change_feed,
    "stream_silver_watermark": streams.stream_silver_watermark,
    "stream_late_data": streams.stream_late_data,
    "gold_stream": streams.gold_stream,
    "stream_gold_join": streams.stream_gold_join,
    "end_to_end_stream": streams.end_to_end_stream,
    "stream_restart": streams.stream_restart,
    "pipeline_continuous": streams.pipeline_continuous,
    "outbox_to_gold_stream": streams.outbox_to_gold_stream,
    "table_compaction": streams.table_compaction,
    "external_table": streams.external_table,
    "catalog_find_table": streams.catalog_find_table,
    "catalog_schemas": streams.catalog_schemas,
}
