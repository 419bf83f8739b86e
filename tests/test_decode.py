"""Decoding of hand-written bodies, made up for the test, with literal expected values."""

import datetime

import pytest
from pyspark.sql import functions as F

from tidelake.functions.decode import decode_messages

UTC_TIME = datetime.datetime(2025, 3, 3, 5, 36, 1, 500000)


@pytest.mark.parametrize(("body", "expected"), [
    ('{"transactionID": 5}', {"transactionID": 5}),
    ('{"transactionid": 5, "other": 1, "type": " A "}', {"type": " A "}),
    ("{'transactionID': 5}", {}),
    ('{"transactionID": 5} trailing', {}),
    ('{"transactionID": 5}{"transactionID": 6}', {}),
    ('{"transactionID": 5},{"transactionID": 6}', {}),
    ('[{"transactionID": 5}]', {}),
    ('{"transactionID": 5', {}),
    ("null", {}),
    ("", {}),
    ("plain text", {}),
    ('{"transactionID": "5", "logID": 3000000000, "postID": 7}', {"postID": 7}),
    ('{"lastTransactionDate": "2023-02-30", "logDate": "2023-02-03"}', {"logDate": datetime.date(2023, 2, 3)}),
    ('{"timestamp": 1741000000}', {}),
    (r'{"timestamp": "2025-03-03T05:36:01Z\n", "logDate": "2023-02-03\n"}', {}),
    (r'{"timestamp": "2025-03-03T05:36:01\n"}', {}),
    ('{"timestamp": "03/03/2025 05:36"}', {}),
    ('{"timestamp": "2025-03-03T05:36:01.5"}', {"timestamp": UTC_TIME}),
    ('{"timestamp": "2025-03-03T07:36:01.500000+02:00"}', {"timestamp": UTC_TIME}),
    ('{"timestamp": "2025-03-03T05:36:01.500000Z"}', {"timestamp": UTC_TIME}),
])
def test_body_gives_exactly_the_expected_fields(spark, body, expected):
    row = decode_messages(spark.createDataFrame([(bytearray(body.encode()),)], "body binary")).withColumn(
        "timestamp", F.col("timestamp").cast("string")).first().asDict()
    found = {k: v for k, v in row.items() if v is not None}
    if "timestamp" in found:
        found["timestamp"] = datetime.datetime.fromisoformat(found["timestamp"])
    assert found == expected
