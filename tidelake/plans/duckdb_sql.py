"""DuckDB SQL stating what the jobs return.

Each constant is an independent formulation of one job over the input
tables registered as views under their own names (``messages``,
``tx_windows``, ...), with the session time zone set to UTC.  The tests run
them in DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

# Decoding: a body counts only if it is valid UTF-8 text holding one JSON
# object; each field is kept only when its JSON type and text fit the
# declared type (integers in 32 bits, finite floats, yyyy-MM-dd dates, ISO
# date-times with up to six fraction digits and an optional offset).
_INT = ("CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') "
        "THEN TRY_CAST(json_extract_string(j, '$.{f}') AS INTEGER) END AS \"{f}\"")
_FLOAT = ("CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
          "AND NOT isinf(TRY_CAST(json_extract_string(j, '$.{f}') AS FLOAT)) "
          "THEN TRY_CAST(json_extract_string(j, '$.{f}') AS FLOAT) END AS \"{f}\"")
_TEXT = "json_extract_string(j, '$.{f}') AS \"{f}\""
_DATE = ("CASE WHEN regexp_full_match(json_extract_string(j, '$.{f}'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN TRY_CAST(json_extract_string(j, '$.{f}') AS DATE) END AS \"{f}\"")
_TS = ("CASE WHEN regexp_full_match(json_extract_string(j, '$.{f}'), "
       "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?([Zz]|[+-][0-9]{{2}}:[0-9]{{2}})?') "
       "THEN TRY_CAST(json_extract_string(j, '$.{f}') AS TIMESTAMPTZ) END AS \"{f}\"")

_FIELD_KINDS = [
    ("transactionID", _INT), ("customerID", _INT), ("customerEmail", _TEXT),
    ("customerFirstName", _TEXT), ("customerLastName", _TEXT), ("amount", _FLOAT),
    ("lastTransactionDate", _DATE), ("type", _TEXT), ("logID", _INT), ("status", _TEXT),
    ("message", _TEXT), ("logDate", _DATE), ("postID", _INT), ("pseudonym", _TEXT),
    ("content", _TEXT), ("postDate", _DATE), ("timestamp", _TS),
]
_FIELDS_SQL = ",\n       ".join(kind.format(f=name) for name, kind in _FIELD_KINDS)

DECODED_MESSAGES_SQL = f"""
WITH texts AS (
  SELECT sequence_number, partition_id, enqueued_at, body, TRY(decode(body)) AS txt
  FROM messages
), objects AS (
  SELECT *, CASE WHEN json_valid(txt) THEN
              CASE WHEN json_type(txt) = 'OBJECT' THEN txt::JSON END END AS j
  FROM texts
)
SELECT sequence_number, partition_id, enqueued_at, body,
       {_FIELDS_SQL}
FROM objects
"""

_EVENT_COLUMNS = ", ".join(f'"{name}"' for name, _ in _FIELD_KINDS)

EVENT_DECODE_SQL = f"SELECT {_EVENT_COLUMNS} FROM ({DECODED_MESSAGES_SQL})"

EVENT_DECODE_MALFORMED_SQL = f"""
SELECT sequence_number, partition_id, enqueued_at, body FROM ({DECODED_MESSAGES_SQL})
WHERE {" AND ".join(f'"{name}" IS NULL' for name, _ in _FIELD_KINDS)}
"""

BRONZE_TRANSACTIONS_SQL = f"""
SELECT customerID, customerEmail, customerFirstName, customerLastName, transactionID, amount,
       lastTransactionDate, type, "timestamp"
FROM ({DECODED_MESSAGES_SQL})
"""

BRONZE_LOGS_SQL = f"""
SELECT customerID, customerEmail, logID, status, message, logDate, "timestamp"
FROM ({DECODED_MESSAGES_SQL})
"""

BRONZE_POSTS_SQL = f"""
SELECT customerID, customerEmail, pseudonym, postID, content, postDate, type, "timestamp"
FROM ({DECODED_MESSAGES_SQL})
"""

TRANSACTIONS_DATE_RANGE_SQL = f"""
SELECT * FROM ({BRONZE_TRANSACTIONS_SQL})
WHERE lastTransactionDate BETWEEN DATE '2023-11-14' AND DATE '2024-01-14'
"""

# 30-minute windows aligned to the epoch.
_WINDOW_START = 'to_timestamp((epoch_us("timestamp") // 1800000000) * 1800)'

SILVER_TRANSACTIONS_SQL = f"""
SELECT customerID, customerEmail, customerFirstName, customerLastName, lastTransactionDate,
       {_WINDOW_START} AS window_start,
       {_WINDOW_START} + INTERVAL 30 MINUTE AS window_end,
       CAST(SUM(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount,
       COUNT(transactionID) AS transaction_count
FROM ({DECODED_MESSAGES_SQL})
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""

SILVER_LOGS_SQL = f"""
SELECT customerID, customerEmail, logDate,
       {_WINDOW_START} AS window_start,
       {_WINDOW_START} + INTERVAL 30 MINUTE AS window_end,
       COUNT(logID) AS log_count
FROM ({DECODED_MESSAGES_SQL})
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""

SILVER_POSTS_SQL = f"""
SELECT customerID, customerEmail,
       {_WINDOW_START} AS window_start,
       {_WINDOW_START} + INTERVAL 30 MINUTE AS window_end,
       COUNT(postID) AS post_count
FROM ({DECODED_MESSAGES_SQL})
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""


def _gold_sql(tx: str, logs: str, posts: str) -> str:
    return f"""
SELECT t.customerID, t.customerEmail, t.customerFirstName, t.customerLastName,
       t.lastTransactionDate, t.total_amount, t.transaction_count, l.log_count, p.post_count,
       t.window_start, t.window_end
FROM ({tx}) t
JOIN ({logs}) l ON t.customerID = l.customerID AND t.window_start = l.window_start
                AND t.window_end = l.window_end
JOIN ({posts}) p ON t.customerID = p.customerID AND t.window_start = p.window_start
                 AND t.window_end = p.window_end
"""


def _rollup_sql(gold: str, where: str = "") -> str:
    return f"""
SELECT customerID, MAX(customerEmail) AS customerEmail,
       MAX(customerFirstName) AS customerFirstName, MAX(customerLastName) AS customerLastName,
       MAX(lastTransactionDate) AS lastTransactionDate,
       SUM(total_amount) AS total_amount, CAST(SUM(transaction_count) AS BIGINT) AS transaction_count,
       CAST(SUM(log_count) AS BIGINT) AS log_count, CAST(SUM(post_count) AS BIGINT) AS post_count
FROM ({gold}) g {where}
GROUP BY customerID
"""


GOLD_FROM_WINDOWS_SQL = _gold_sql("SELECT * FROM tx_windows", "SELECT * FROM log_windows",
                                  "SELECT * FROM post_windows")

JOIN_TRANSACTIONS_LOGS_SQL = """
SELECT t.customerID, t.customerEmail, t.customerFirstName, t.customerLastName,
       t.lastTransactionDate, t.window_start, t.window_end, t.total_amount, t.transaction_count,
       l.log_count
FROM tx_windows t
JOIN log_windows l ON t.customerID = l.customerID AND t.window_start = l.window_start
                  AND t.window_end = l.window_end
"""

GOLD_CUSTOMER_LOOKUP_SQL = f"SELECT * FROM ({GOLD_FROM_WINDOWS_SQL}) WHERE customerID = 29"

CUSTOMER_ROLLUP_SQL = _rollup_sql(GOLD_FROM_WINDOWS_SQL)

CUSTOMER_ROLLUP_DATE_RANGE_SQL = _rollup_sql(
    GOLD_FROM_WINDOWS_SQL,
    "WHERE lastTransactionDate BETWEEN DATE '2023-11-14' AND DATE '2024-01-14'")

CUSTOMER_ROLLUP_FROM_MESSAGES_SQL = _rollup_sql(
    _gold_sql(SILVER_TRANSACTIONS_SQL, SILVER_LOGS_SQL, SILVER_POSTS_SQL))

CUSTOMER_ROLLUP_NO_FANOUT_SQL = """
WITH t AS (
  SELECT customerID, window_start, window_end, SUM(total_amount) AS amount,
         SUM(transaction_count) AS tcount
  FROM tx_windows WHERE customerID IS NOT NULL GROUP BY ALL
), l AS (
  SELECT customerID, window_start, window_end, SUM(log_count) AS lcount
  FROM log_windows WHERE customerID IS NOT NULL GROUP BY ALL
), p AS (
  SELECT customerID, window_start, window_end, SUM(post_count) AS pcount
  FROM post_windows WHERE customerID IS NOT NULL GROUP BY ALL
), kept AS (
  SELECT t.*, l.lcount, p.pcount FROM t
  JOIN l USING (customerID, window_start, window_end)
  JOIN p USING (customerID, window_start, window_end)
), names AS (
  SELECT w.customerID, MAX(w.customerEmail) AS customerEmail,
         MAX(w.customerFirstName) AS customerFirstName, MAX(w.customerLastName) AS customerLastName,
         MAX(w.lastTransactionDate) AS lastTransactionDate
  FROM tx_windows w JOIN kept k USING (customerID, window_start, window_end)
  GROUP BY w.customerID
)
SELECT n.customerID, n.customerEmail, n.customerFirstName, n.customerLastName,
       n.lastTransactionDate, SUM(k.amount) AS total_amount,
       CAST(SUM(k.tcount) AS BIGINT) AS transaction_count,
       CAST(SUM(k.lcount) AS BIGINT) AS log_count, CAST(SUM(k.pcount) AS BIGINT) AS post_count
FROM kept k JOIN names n USING (customerID)
GROUP BY ALL
"""

_TX_KEY = ("customerID", "customerEmail", "customerFirstName", "customerLastName",
           "lastTransactionDate", "window_start", "window_end")
_TX_KEY_EQ = " AND ".join(f"u.{k} IS NOT DISTINCT FROM w.{k}" for k in _TX_KEY)

KEYED_UPSERT_SQL = f"""
WITH latest AS (
  SELECT * EXCLUDE (batch_id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(_TX_KEY)} ORDER BY batch_id DESC) AS rn
    FROM tx_window_updates) WHERE rn = 1
)
SELECT customerID, customerEmail, customerFirstName, customerLastName, lastTransactionDate,
       window_start, window_end, total_amount, transaction_count
FROM tx_windows w WHERE NOT EXISTS (SELECT 1 FROM latest u WHERE {_TX_KEY_EQ})
UNION ALL
SELECT customerID, customerEmail, customerFirstName, customerLastName, lastTransactionDate,
       window_start, window_end, total_amount, transaction_count
FROM latest
"""

GOLD_REFRESH_AFTER_UPSERT_SQL = _gold_sql(KEYED_UPSERT_SQL, "SELECT * FROM log_windows",
                                          "SELECT * FROM post_windows")

TABLE_OVERWRITE_SQL = """
SELECT customerID, customerEmail, customerFirstName, customerLastName, lastTransactionDate,
       window_start, window_end, total_amount, transaction_count
FROM tx_window_updates WHERE batch_id = (SELECT MAX(batch_id) FROM tx_window_updates)
"""

EVENT_DERIVE_FIELDS_SQL = """
SELECT outbox_id, 'Processed transaction ' || CAST(transactionID AS VARCHAR) AS message,
       'Lolo' || customerFirstName || '_' || customerLastName || 'Umami85' AS pseudonym,
       lastTransactionDate AS logDate, lastTransactionDate AS postDate
FROM tx_outbox
"""

OUTBOX_ROUNDTRIP_SQL = """
SELECT customerID, customerEmail, customerFirstName, customerLastName, transactionID, amount,
       lastTransactionDate, type, "timestamp"
FROM tx_outbox
"""

TABLE_FILE_INVENTORY_ROWS_SQL = f"""
SELECT lastTransactionDate, COUNT(*) AS row_count
FROM ({DECODED_MESSAGES_SQL}) GROUP BY ALL
"""

GOLD_FROM_MESSAGES_SQL = _gold_sql(SILVER_TRANSACTIONS_SQL, SILVER_LOGS_SQL, SILVER_POSTS_SQL)


def _gold_before(instant: str) -> str:
    """Gold of the messages enqueued before an instant."""
    return GOLD_FROM_MESSAGES_SQL.replace(
        "FROM messages", f"FROM (SELECT * FROM messages WHERE enqueued_at < TIMESTAMPTZ '{instant}')")


_ROUND_ENDS = ("2025-03-10 00:00:00+00", "2025-03-17 00:00:00+00", "2025-03-24 00:00:00+00", "infinity")
PIPELINE_CONTINUOUS_SQL = " UNION ALL ".join(
    f"SELECT {i} AS round, * FROM ({_gold_before(end)})" for i, end in enumerate(_ROUND_ENDS, 1))

_REBUILT = ("window_start >= TIMESTAMPTZ '2025-03-16 00:00:00+00'"
            " AND window_start < TIMESTAMPTZ '2025-03-23 00:00:00+00'")
LAKE_BACKFILL_SQL = f"""
SELECT * FROM ({GOLD_FROM_MESSAGES_SQL}) WHERE {_REBUILT}
UNION ALL
SELECT * FROM ({_gold_before("2025-03-17 00:00:00+00")}) WHERE NOT ({_REBUILT})
"""

BRONZE_INGEST_STREAM_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL})
SELECT 'bronze_transactions' AS table_name, lastTransactionDate AS partition_date,
       COUNT(*) AS row_count FROM d GROUP BY ALL
UNION ALL
SELECT 'bronze_logs', logDate, COUNT(*) FROM d GROUP BY ALL
UNION ALL
SELECT 'bronze_posts', postDate, COUNT(*) FROM d GROUP BY ALL
"""

SILVER_CHANGE_FEED_SQL = f"""
SELECT DISTINCT 'transactions' AS silver_table, customerID, window_start
FROM ({SILVER_TRANSACTIONS_SQL})
UNION ALL
SELECT DISTINCT 'logs', customerID, window_start FROM ({SILVER_LOGS_SQL})
UNION ALL
SELECT DISTINCT 'posts', customerID, window_start FROM ({SILVER_POSTS_SQL})
"""

STREAM_LATE_DATA_SQL = f"""
SELECT customerID, customerEmail, customerFirstName, customerLastName, lastTransactionDate,
       {_WINDOW_START} AS window_start,
       {_WINDOW_START} + INTERVAL 30 MINUTE AS window_end,
       CAST(SUM(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount,
       COUNT(transactionID) AS transaction_count,
       COUNT(*) FILTER (WHERE enqueued_at >= {_WINDOW_START} + INTERVAL 30 MINUTE) AS late_count
FROM ({DECODED_MESSAGES_SQL})
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
HAVING late_count > 0
"""
