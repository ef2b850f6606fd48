"""Run-audit and alert queries over the run ledger history and monitoring datapoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import audit
from lakegate.session import work_folder
from lakegate.sources.ledger import RunLedger
from lakegate.sources.tables import read_table


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all run events to a ledger and return the state that it then has for each run."""
    ledger = RunLedger(spark, work_folder(spark, "run_ledger"))
    ledger.append(read_table(spark, tables_dir, "run_events"))
    return ledger.latest()


def stale_running_runs(spark: SparkSession, tables_dir: str, max_hours: float = 24.0) -> DataFrame:
    """Runs still RUNNING more than ``max_hours`` after their start, as of the latest ledger write."""
    events = read_table(spark, tables_dir, "run_events")
    as_of = events.agg(F.max("written_at")).scalar()
    return audit.stale_running_runs(audit.run_ledger(events), as_of, max_hours)


def threshold_alerts(spark: SparkSession, tables_dir: str, dq_limit: float = audit.DEFAULT_DQ_LIMIT) -> DataFrame:
    metrics = read_table(spark, tables_dir, "ops_metrics")
    events = read_table(spark, tables_dir, "run_events")
    return audit.threshold_alerts(metrics, events, dq_limit)
