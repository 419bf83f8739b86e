"""Physical plans: pruning, pushdown, a single parse and no Python in the hot path."""

from __future__ import annotations

import pytest

from tidelake.plans import gold, ingest, outbox, silver


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    """Show scan filters in full instead of cutting them at 100 characters."""
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reads_only_partitions_in_range(spark, small):
    plan = physical(ingest.transactions_date_range(spark, small))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "PartitionFilters: [isnotnull(lastTransactionDate" in scan
    assert ">= 2023-11-14" in scan and "<= 2024-01-14" in scan


def test_lookup_filter_reaches_every_scan(spark, small):
    plan = physical(gold.gold_customer_lookup(spark, small))
    assert plan.count("EqualTo(customerID,29)") == 3


def test_silver_parses_each_body_once(spark, small):
    plan = physical(silver.silver_transactions(spark, small))
    assert plan.count("from_json(") == 1


def test_rollup_pushes_date_range_into_scan(spark, small):
    plan = physical(gold.customer_rollup_date_range(spark, small))
    assert "GreaterThanOrEqual(lastTransactionDate,2023-11-14)" in plan


@pytest.mark.parametrize("job", [
    ingest.event_decode, silver.silver_logs, gold.customer_rollup, gold.customer_any_value,
    gold.gold_customer_lookup, outbox.event_derive_fields,
])
def test_no_python_udf(spark, small, job):
    plan = physical(job(spark, small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert marker not in plan


def test_every_job_has_a_docstring():
    from tidelake.plans.jobs import JOBS
    assert len(JOBS) >= 45
    assert all(job.__doc__ for job in JOBS.values())


@pytest.mark.parametrize("job", [
    gold.gold_enriched, gold.customer_rollup, gold.customer_rollup_no_fanout,
    gold.join_transactions_logs, silver.silver_posts,
])
def test_no_nested_loop_or_cartesian_join(spark, small, job):
    plan = physical(job(spark, small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_gold_join_shuffles_each_input_once(spark, small):
    plan = physical(gold.gold_customer_lookup(spark, small, customer_id=-1))
    assert plan.count("Exchange hashpartitioning(customerID") == 3
