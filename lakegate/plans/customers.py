"""Customer queries for other systems and for campaigns: changes, history, scores and the monthly trend."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.datasets import CUSTOMERS, PURCHASES, Dataset
from lakegate.operators import customers, persons, reports, restatement
from lakegate.operators.validate import validate, valid_side
from lakegate.operators.versions import processed, with_suffix
from lakegate.plans.golden import GoldenBuild, build
from lakegate.session import cut_lineage
from lakegate.sources.tables import RecordTables

LAST_BUILD = datetime(2025, 1, 1, tzinfo=timezone.utc)


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How recently, how often and for how much each customer bought, each scored from 1 to 5."""
    # The rollup is read once for each score.
    return customers.rfm_scores(cut_lineage(build(spark, tables_dir).purchase_roll))


def city_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, purchases and distinct buyers per city and month of purchase."""
    b = build(spark, tables_dir)
    return reports.monthly_spend_by_city(b.customers, b.deduplicated(PURCHASES), b.busy_customers)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names, cities and e-mail addresses that each customer has had, and when."""
    return customers.customer_history(build(spark, tables_dir).valid(CUSTOMERS))


def customer_change_feed(spark: SparkSession, tables_dir: str, since: datetime = LAST_BUILD) -> DataFrame:
    """Profiles that differ from what the files stored before ``since`` gave."""
    tables = RecordTables.from_folder(spark, tables_dir)
    earlier = {d: processed(df.where(F.col("uploaded_at") < F.lit(since)), d) for d, df in tables.items()}
    return customers.profile_changes(GoldenBuild(spark, records=earlier).profiles, GoldenBuild(spark, tables).profiles)


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which customer ids probably belong to one person, by shared e-mail, phone, or name and city."""
    return persons.identity_groups(build(spark, tables_dir).valid(CUSTOMERS))


def person_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile for each person across all their customer ids, so that nobody is counted or contacted twice."""
    b = build(spark, tables_dir)
    records = b.valid(CUSTOMERS)
    return persons.person_profiles(records, persons.identity_groups(records), b.purchases, b.feedback)


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's spend as known when the month ended and as known now, after late files and corrections."""
    tables = RecordTables.from_folder(spark, tables_dir)

    def all_versions(dataset: Dataset) -> DataFrame:
        records = restatement.with_time_in_force(with_suffix(tables.of(dataset), dataset.suffix))
        return valid_side(validate(records, dataset))

    return restatement.month_close_restatement(all_versions(PURCHASES), all_versions(CUSTOMERS))
