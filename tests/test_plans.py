"""Physical-plan properties the queries rely on at scale."""

import pytest

from lakegate.plans import audit, golden, quality, sentiment, validation
from tests.conftest import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_text(golden.golden_table(spark, tables("sf0.001")))
    assert "StringEndsWith(source_file,.xml)" in plan
    assert "StringEndsWith(source_file,.json)" in plan
    assert "StringEndsWith(source_file,.csv)" in plan
    # Extra customer fields are never read for the golden table.
    for line in plan.splitlines():
        if "customer_details.parquet" in line and "ReadSchema" in line:
            assert "Phones" not in line and "Address" not in line


QUERIES = [
    golden.golden_table,
    golden.attach_rollups,
    golden.report_total_spend,
    golden.report_sentiment_distribution,
    quality.record_reconciliation,
    quality.duplicate_key_conflicts,
    audit.stale_running_runs,
    audit.threshold_alerts,
    sentiment.build_prompt_batches,
    validation.validate_purchases,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_pairing_joins_or_python_rows(spark, query):
    plan = plan_text(query(spark, tables("sf0.001")))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert operator not in plan


def test_dedup_aggregates_before_the_shuffle(spark):
    plan = plan_text(golden.dedup_purchases(spark, tables("sf0.001")))
    # A partial aggregate runs on the map side, below the exchange on the key.
    assert "partial_min" in plan


def test_pairs_are_not_joined_by_their_text(spark):
    plan = golden.attach_sentiment(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    last_join = next(line for line in plan.splitlines() if "Join " in line)
    assert "CustomerID" in last_join and "Feedback" not in last_join
