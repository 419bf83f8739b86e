"""A small hand-made message set covering window edges, nulls, repeats and fan-out.

All names, e-mails and amounts are made up for the tests.  Times are on
2024-01-01 UTC; the business date fills all three date fields.
"""

from __future__ import annotations

import datetime as dt
import json

from tidelake.schema import MESSAGE_SCHEMA

# (transactionID, customerID, e-mail, first, last, amount, date, logID, postID, time)
GOLDEN = [
    (1001, 1, "a@example.com", "Ann", "Lee", 10.00, "2023-11-14", 1, 1, "10:00:00"),
    (1002, 1, "a@example.com", "Ann", "Lee", 20.50, "2023-11-14", 2, None, "10:29:59.999999"),
    (1003, 1, "b@example.com", "Zoe", "Kim", 5.25, "2024-01-14", 3, 3, "10:15:00"),
    (1001, 1, "a@example.com", "Ann", "Lee", 7.00, "2024-01-15", 4, 4, "10:30:00"),
    (1005, 29, "c@example.com", "Max", "Roy", None, "2023-11-13", None, 5, "10:05:00"),
    (1006, None, "d@example.com", "Sam", "Fox", 1.00, "2023-12-01", 6, 6, "10:05:00"),
    (1007, 2, "e@example.com", "Eva", "Ito", 3.00, "2023-12-01", 7, 7, None),
    None,  # an undecodable message
]

# Expected per-customer rollup over gold (fan-out over-counting included).
GOLDEN_ROLLUP = {
    (1, "b@example.com", "Zoe", "Lee", dt.date(2024, 1, 15), 150.0, 13, 13, 9),
    (29, "c@example.com", "Max", "Roy", dt.date(2023, 11, 13), None, 1, 0, 1),
}


def body(row) -> bytes:
    if row is None:
        return b"{not json"
    tx, cust, email, first, last, amount, date, log_id, post_id, time = row
    event = {
        "transactionID": tx, "customerID": cust, "customerEmail": email,
        "customerFirstName": first, "customerLastName": last, "amount": amount,
        "lastTransactionDate": date, "type": "achat", "logID": log_id, "status": "INFO",
        "message": f"Processed transaction {tx}", "logDate": date, "postID": post_id,
        "pseudonym": f"Lolo{first}_{last}Umami85", "content": "Great customer service!",
        "postDate": date, "timestamp": None if time is None else f"2024-01-01T{time}",
    }
    return json.dumps(event).encode()


def messages(spark, indexes, enqueued_base=dt.datetime(2024, 1, 1, 12, 0)):
    """Message rows for the golden rows at the given 0-based indexes."""
    rows = []
    for i in indexes:
        rows.append((i + 1, str(i % 4), enqueued_base + dt.timedelta(seconds=i),
                     None, "application/json", body(GOLDEN[i])))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def land(spark, folder: str, indexes) -> None:
    """Append the golden rows at ``indexes`` as a new file in a landing folder."""
    messages(spark, indexes).coalesce(1).write.mode("append").parquet(folder)
