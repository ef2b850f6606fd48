"""The golden build: clean inputs, rollups, the customer fan-out and its reports.

``GoldenBuild`` declares every step as a lazy DataFrame over the raw record
tables (or the validated zones), so each named query below is one logical
plan that Catalyst optimizes end to end: columns are pruned down to the
Parquet scan, the referential filter is a semi join, rollups are aggregated
before they are joined at customer grain, and the purchase x feedback fan-out
happens once, last. Labels are written to the label store before the golden
join reads them back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.datasets import CUSTOMERS, FEEDBACK, PURCHASES, Dataset
from lakegate.operators import conform, dedup, reports
from lakegate.operators.sentiment import lexicon_classifier, update_label_store
from lakegate.operators.validate import validate, valid_side
from lakegate.operators.versions import processed
from lakegate.session import cut_lineage, work_folder
from lakegate.sources.tables import RecordTables

DEDUP_COLUMNS = {
    CUSTOMERS.name: ["customer_key", "Name", "City", "source_file", "uploaded_at", "record_pos"],
    PURCHASES.name: [
        "customer_key",
        "Product",
        "PurchaseDate",
        "Amount",
        "PurchaseRawDate",
        "source_file",
        "uploaded_at",
        "record_pos",
    ],
    FEEDBACK.name: ["customer_key", "Feedback", "Rating", "source_file", "uploaded_at", "record_pos"],
}


class GoldenBuild:
    """Every step of the golden build over one set of raw records.

    ``records`` gives the raw rows per dataset. By default they are the
    processed records of the raw tables (current version of each file with the
    dataset's suffix); the build job passes the validated zones instead.
    Each classifier needs a ``label_store`` of its own; only the word list has a
    default one.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: RecordTables | None = None,
        records: dict[Dataset, DataFrame] | None = None,
        label_store: str | None = None,
        classifier: Callable[[DataFrame], DataFrame] = lexicon_classifier,
    ):
        self.spark = spark
        if records is None:
            records = {d: processed(df, d) for d, df in tables.items()}
        self.records = records
        if label_store is None and classifier is not lexicon_classifier:
            raise ValueError("a classifier other than the word list needs its own label_store")
        self.label_store_path = label_store or work_folder(spark, "label_store/lexicon", fresh=False)
        self.classifier = classifier

    # -- validation and deduplication ------------------------------------
    def validated(self, dataset: Dataset) -> DataFrame:
        return validate(self.records[dataset], dataset)

    def valid(self, dataset: Dataset) -> DataFrame:
        return valid_side(self.validated(dataset))

    @cached_property
    def validated_all(self) -> dict[Dataset, DataFrame]:
        return {d: self.validated(d) for d in (CUSTOMERS, PURCHASES, FEEDBACK)}

    def deduplicated(self, dataset: Dataset) -> DataFrame:
        cols = DEDUP_COLUMNS[dataset.name]
        return dedup.first_arrival(self.valid(dataset).select(*cols), dataset.dedup_key)

    @cached_property
    def customers(self) -> DataFrame:
        return self.deduplicated(CUSTOMERS)

    @cached_property
    def customer_ids(self) -> DataFrame:
        # The keys of the deduplicated customers (unique already): the build
        # computes them anyway, so every semi join shares that one aggregate.
        return self.customers.select("customer_key")

    def _busy(self, dataset: Dataset, key: str) -> DataFrame | None:
        sampled = self.records[dataset].sample(conform.SAMPLED, seed=1)
        return conform.busy_keys(valid_side(validate(sampled, dataset)), key)

    @cached_property
    def busy_customers(self) -> DataFrame | None:
        """Customers with more purchases than one task should join."""
        return self._busy(PURCHASES, "customer_key")

    @cached_property
    def frequent_texts(self) -> DataFrame | None:
        """Feedback texts that more rows have than one task should join."""
        return self._busy(FEEDBACK, "Feedback")

    @cached_property
    def purchases(self) -> DataFrame:
        return conform.known_only(
            self.deduplicated(PURCHASES), self.customer_ids, busy=self.busy_customers, by=("Product", "PurchaseDate")
        )

    @cached_property
    def feedback(self) -> DataFrame:
        return conform.known_only(self.deduplicated(FEEDBACK), self.customer_ids)

    def materialize(self) -> "GoldenBuild":
        """Cut the lineage of the clean inputs when several actions will read them.

        The clean customers, purchases and feedback are checkpointed into the
        session's checkpoint folder, so writing the golden table and counting
        the clean records do not each re-read and re-validate the raw files.
        """
        self.__dict__["customers"] = cut_lineage(self.customers)
        self.__dict__["purchases"] = cut_lineage(self.purchases)
        self.__dict__["feedback"] = cut_lineage(self.feedback)
        return self

    # -- rollups and the customer grain ----------------------------------
    @cached_property
    def purchase_roll(self) -> DataFrame:
        return conform.purchase_rollup(self.purchases)

    @cached_property
    def feedback_roll(self) -> DataFrame:
        return conform.feedback_rollup(self.feedback)

    @cached_property
    def profiles(self) -> DataFrame:
        return conform.customer_profiles(self.customers, self.purchase_roll, self.feedback_roll)

    @cached_property
    def complete(self) -> DataFrame:
        return conform.complete_customers(self.customers, self.purchase_roll, self.feedback_roll)

    # -- the wide table ---------------------------------------------------
    @cached_property
    def wide(self) -> DataFrame:
        return conform.join_customer_details(self.customers, self.purchases, self.feedback, self.busy_customers)

    @cached_property
    def wide_with_rollups(self) -> DataFrame:
        return conform.attach_rollups(self.wide, self.purchase_roll, self.feedback_roll, self.busy_customers)

    @cached_property
    def complete_rows(self) -> DataFrame:
        return conform.drop_incomplete_rows(self.wide_with_rollups)

    # -- labels -----------------------------------------------------------
    @cached_property
    def labels(self) -> DataFrame:
        """Stored label per distinct known feedback text (labelled once, then reused)."""
        return update_label_store(self.spark, self.feedback, self.label_store_path, self.classifier)

    @cached_property
    def labelled_feedback(self) -> DataFrame:
        return conform.attach_sentiment(self.feedback, self.labels, self.frequent_texts)

    @cached_property
    def labelled_rows(self) -> DataFrame:
        """The complete rows with the label of their feedback text.

        Feedback is labelled before it is paired with purchases, so that the many pairs
        needn't be shuffled by their long texts.
        """
        wide = conform.join_customer_details(self.customers, self.purchases, self.labelled_feedback, self.busy_customers)
        rows = conform.attach_rollups(wide, self.purchase_roll, self.feedback_roll, self.busy_customers)
        return conform.drop_incomplete_rows(rows).select(*conform.GOLDEN_COLUMNS)

    @cached_property
    def golden(self) -> DataFrame:
        """Complete customers' purchase x feedback pairs with rollups and sentiment.

        Equivalent to ``attach_sentiment(drop_incomplete_rows(attach_rollups(...)))``
        but planned with inner joins at customer grain and labels attached to
        feedback rows before the fan-out, so no null-padded row and no
        label join at fan-out size is ever produced.
        """
        rows = conform.fan_out(self.complete, self.purchases, self.labelled_feedback, self.busy_customers)
        return conform.drop_incomplete_rows(rows, subset=conform.WIDE_COLUMNS + conform.ROLLUP_COLUMNS)

    # -- report inputs at their own grain ---------------------------------
    @cached_property
    def golden_customers(self) -> DataFrame:
        return self.complete.select("CustomerID", "City", "TotalSpend")

    @cached_property
    def golden_feedback_rows(self) -> DataFrame:
        fb = self.labelled_feedback.select(F.col("customer_key").alias("CustomerID"), "Feedback", "Rating", "Sentiment")
        return fb.join(self.complete.select("CustomerID", "City"), "CustomerID")

    def clean_record_count(self) -> DataFrame:
        parts = [self.customers, self.purchases, self.feedback]
        counted = [p.agg(F.count(F.lit(1)).alias("n")) for p in parts]
        union = counted[0].unionByName(counted[1]).unionByName(counted[2])
        return union.agg(F.sum("n").cast("long").alias("record_count"))


def build(spark: SparkSession, tables_dir: str) -> GoldenBuild:
    return GoldenBuild(spark, RecordTables.from_folder(spark, tables_dir))


# ---------------------------------------------------------------- queries


def dedup_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).customers


def dedup_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).deduplicated(PURCHASES)


def dedup_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).deduplicated(FEEDBACK)


def distinct_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).customer_ids


def known_customer_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).purchases


def known_customer_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).feedback


def purchase_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).purchase_roll


def feedback_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).feedback_roll


def rename_raw_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = build(spark, tables_dir).valid(PURCHASES)
    return valid.select(
        "source_file",
        "uploaded_at",
        "record_pos",
        "customer_key",
        "Product",
        "Amount",
        "PurchaseRawDate",
        "PurchaseDate",
    )


def join_customer_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).wide


def attach_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).wide_with_rollups


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).complete_rows


def attach_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).labelled_rows


def golden_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).golden


def clean_record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).clean_record_count()


def report_total_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_spend_by_city(build(spark, tables_dir).golden_customers)


def report_avg_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = build(spark, tables_dir)
    rated = b.feedback.select(F.col("customer_key").alias("CustomerID"), "Feedback", "Rating")
    return reports.avg_rating_by_city(rated.join(b.complete.select("CustomerID", "City"), "CustomerID"))


def report_sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sentiment_distribution(build(spark, tables_dir).golden_feedback_rows)


def report_customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build(spark, tables_dir).profiles


def approx_distinct_customers_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = build(spark, tables_dir)
    return reports.approx_distinct_buyers_by_city(b.customers, b.purchases)


def approx_spend_percentiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_spend_percentiles_by_city(build(spark, tables_dir).profiles)
