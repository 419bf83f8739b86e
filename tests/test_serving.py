"""Serving jobs whose results SQL cannot state exactly."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from tests.compare import duck, normalise
from tidelake.plans import duckdb_sql, gold
from tidelake.schema import SERVING_COLUMNS


def gold_rows(folder):
    return duck(folder).execute(
        f"SELECT {', '.join(SERVING_COLUMNS)} FROM ({duckdb_sql.GOLD_FROM_WINDOWS_SQL})"
    ).fetchall()


def test_json_export_parses_back_to_gold(spark, medium):
    records = [r.record for r in gold.gold_json_export(spark, medium).collect()]
    parsed = []
    for text in records:
        obj = json.loads(text)
        assert set(obj) == set(SERVING_COLUMNS)
        date = obj["lastTransactionDate"]
        obj["lastTransactionDate"] = None if date is None else dt.date.fromisoformat(date)
        parsed.append(tuple(obj[c] for c in SERVING_COLUMNS))
    assert normalise(parsed) == normalise(gold_rows(medium))


def test_json_export_writes_nulls(spark, data_root):
    odd = str(data_root / "odd")
    records = [json.loads(r.record) for r in gold.gold_json_export(spark, odd).collect()]
    assert records and all(len(r) == 9 for r in records)


def test_any_value_comes_from_the_customers_rows(spark, medium):
    values = defaultdict(lambda: defaultdict(set))
    for row in gold_rows(medium):
        for i, c in enumerate(SERVING_COLUMNS[1:], start=1):
            v = row[i]
            values[row[0]][c].add(round(v, 6) if isinstance(v, float) else v)
    got = gold.customer_any_value(spark, medium).collect()
    assert {r.customerID for r in got} == set(values)
    for r in got:
        for c in SERVING_COLUMNS[1:]:
            v = r[c]
            assert (round(v, 6) if isinstance(v, float) else v) in values[r.customerID][c], c
