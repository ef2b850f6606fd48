"""Sentiment queries: the offline lexicon, the label store, prompt batches and agreement with hand labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.datasets import FEEDBACK
from lakegate.functions.text import lexicon_score, normalize_sentiment_label as normalize, score_to_label
from lakegate.operators import sentiment
from lakegate.operators.conform import attach_sentiment
from lakegate.operators.validate import valid_side, validate_feedback
from lakegate.plans.golden import build
from lakegate.session import work_folder
from lakegate.sources.tables import RecordTables, read_table


def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each distinct valid feedback text (any version or suffix) with the offline word list."""
    fb = valid_side(validate_feedback(RecordTables.from_folder(spark, tables_dir).of(FEEDBACK)))
    return sentiment.lexicon_sentiment(fb).select("Feedback", "score", "Sentiment")


def sentiment_label_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored label of every distinct known feedback text (labelling only texts new to the store)."""
    b = build(spark, tables_dir)
    return b.labels.join(b.feedback.select("Feedback").distinct(), "Feedback", "left_semi")


def build_prompt_batches(spark: SparkSession, tables_dir: str, batch_size: int = sentiment.DEFAULT_BATCH_SIZE) -> DataFrame:
    batches = sentiment.build_prompt_batches(build(spark, tables_dir).feedback, batch_size)
    return batches.select("batch_id", "texts", "prompt")


def classify_with_model(
    spark: SparkSession, tables_dir: str, model: Callable[[str], str], batch_size: int = sentiment.DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Label distinct known feedback texts with a caller-supplied ``prompt -> reply`` model.

    The labels are stored first, so that reading them again calls no model. Texts whose
    call failed are ``Unknown``, and aren't stored.
    """
    texts = build(spark, tables_dir).feedback.select("Feedback").distinct()
    store = work_folder(spark, "label_store/model")
    labels = sentiment.update_label_store(spark, texts, store, sentiment.model_classifier(model, batch_size))
    return attach_sentiment(texts, labels)


def normalize_sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = read_table(spark, tables_dir, "tone_labels")
    lines = labels.select(F.col("text").alias("line")).unionByName(labels.select(F.col("label").alias("line"))).distinct()
    return lines.select("line", normalize(F.col("line")).alias("Sentiment"))


def sentiment_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per human label: how many hand-labelled texts the offline classifier labels the same way."""
    labels = read_table(spark, tables_dir, "tone_labels")
    predicted = score_to_label(lexicon_score(F.col("text")))
    per_label = labels.groupBy("label").agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(predicted == F.col("label")).cast("long").alias("agreed")
    )
    return per_label.withColumn("share", (F.col("agreed") / F.col("labelled")).cast("double"))
