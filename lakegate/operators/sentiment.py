"""Sentiment labelling of feedback texts.

Labels are computed per distinct text, never per row, and stored before any
join: a label store keeps one label per text, only new texts are labelled, and
later runs reuse stored labels, so retries neither call a model again nor
change answers.

Two classifiers are offered. The offline default scores a fixed word list with
native expressions. The model classifier packs texts into bounded batches,
builds one prompt per batch, calls a caller-supplied ``prompt -> reply``
function once per batch inside ``mapInPandas`` (Arrow batches, one Python
worker per task, no driver round trip) and pairs reply lines with texts by
position, failing safe to ``Unknown``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from lakegate.functions.text import lexicon_score, normalize_sentiment_label, score_to_label

# Instruction line of the classification prompt; a blank line and one '- text'
# line per feedback text follow it.
PROMPT_HEADER = "Classify sentiment (Positive / Negative / Neutral) for each line:"
DEFAULT_BATCH_SIZE = 50
# Texts are numbered, and the model is called, in this many tasks. Raise both for
# very many texts; each bucket may end with a batch that isn't full.
DEFAULT_BUCKETS = 32
DEFAULT_CALLERS = 32
_BUCKET_STRIDE = 1 << 32

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("Feedback", T.StringType()),
        T.StructField("Sentiment", T.StringType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]
)


def lexicon_sentiment(texts: DataFrame, text_col: str = "Feedback") -> DataFrame:
    """Score and label each distinct text with the offline word list."""
    distinct = texts.select(text_col).distinct()
    scored = distinct.withColumn("score", lexicon_score(F.col(text_col)))
    return scored.withColumn("Sentiment", score_to_label(F.col("score")))


def lexicon_classifier(texts: DataFrame) -> DataFrame:
    """Classifier interface: distinct ``Feedback`` texts in, ``(Feedback, Sentiment)`` out."""
    return lexicon_sentiment(texts).select("Feedback", "Sentiment")


def flatten_lines(text_col: F.Column) -> F.Column:
    return F.regexp_replace(text_col, "[\r\n]", " ")


def build_prompt_batches(
    texts: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Pack distinct texts into batches of at most ``batch_size`` with one prompt each.

    Texts are hashed into buckets and numbered within their bucket, so no step
    orders all texts in one task. Returns ``batch_id``, ``texts`` (flattened,
    in prompt order), ``originals`` (the texts as given) and ``prompt``.
    """
    distinct = texts.select(F.col("Feedback").alias("original")).distinct()
    keyed = distinct.select(
        "original",
        flatten_lines(F.col("original")).alias("text"),
        F.pmod(F.xxhash64("original"), F.lit(buckets)).alias("bucket"),
    )
    order = Window.partitionBy("bucket").orderBy("text", "original")
    numbered = keyed.withColumn("n", F.row_number().over(order) - 1)
    numbered = numbered.withColumn(
        "batch_id", F.col("bucket") * F.lit(_BUCKET_STRIDE) + F.floor(F.col("n") / F.lit(batch_size)).cast("long")
    )
    grouped = numbered.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct("n", "text", "original"))).alias("_items")
    )
    lines = F.transform(F.col("texts"), lambda t: F.concat(F.lit("- "), t, F.lit("\n")))
    return (
        grouped.select(
            "batch_id",
            F.transform("_items", lambda i: i["text"]).alias("texts"),
            F.transform("_items", lambda i: i["original"]).alias("originals"),
        )
        .withColumn("prompt", F.concat(F.lit(PROMPT_HEADER + "\n\n"), F.array_join(lines, "")))
    )


def reply_lines(reply: F.Column) -> F.Column:
    """Strip the reply, split it into lines and drop blank lines."""
    stripped = F.regexp_replace(reply, r"(?U)\A\s+|\s+\z", "")
    return F.filter(F.split(stripped, "\n"), lambda line: line.rlike(r"(?U)\S"))


def align_batch_replies(batches: DataFrame, reply_col: str = "reply") -> DataFrame:
    """One label per (batch_id, pos): reply line i labels text i when the line count matches."""
    lines = reply_lines(F.col(reply_col))
    matched = F.coalesce(F.size(lines) == F.size("texts"), F.lit(False))
    answered = F.col(reply_col).isNotNull().alias("answered")
    prepared = batches.select("batch_id", "texts", "originals", lines.alias("_lines"), matched.alias("_matched"), answered)
    exploded = prepared.select(
        "batch_id", "_lines", "_matched", "answered", "originals", F.posexplode("texts").alias("_i", "text")
    )
    label = F.when(
        F.col("_matched"), normalize_sentiment_label(F.element_at("_lines", F.col("_i") + 1))
    ).otherwise(F.lit("Unknown"))
    return exploded.select(
        "batch_id",
        (F.col("_i") + 1).cast("int").alias("pos"),
        "text",
        F.element_at("originals", F.col("_i") + 1).alias("original"),
        label.alias("Sentiment"),
        "answered",
    )


def call_model_per_batch(batches: DataFrame, model: Callable[[str], str]) -> DataFrame:
    """Adds ``reply``: one model call per batch; a failed call leaves the reply null."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            replies = []
            for prompt in frame["prompt"]:
                try:
                    replies.append(model(prompt))
                except Exception:  # a failed call labels its batch Unknown
                    replies.append(None)
            yield frame.assign(reply=replies)

    schema = T.StructType(batches.schema.fields + [T.StructField("reply", T.StringType())])
    return batches.mapInPandas(run, schema)


def model_classifier(
    model: Callable[[str], str], batch_size: int = DEFAULT_BATCH_SIZE, callers: int = DEFAULT_CALLERS
) -> Callable[[DataFrame], DataFrame]:
    """Classifier interface backed by a ``prompt -> reply`` function, called in ``callers`` tasks."""

    def classify(texts: DataFrame) -> DataFrame:
        batches = build_prompt_batches(texts, batch_size)
        # With a number given, adaptive execution doesn't merge these small partitions.
        batches = batches.repartition(callers, "batch_id")
        replied = call_model_per_batch(batches, model)
        labels = align_batch_replies(replied)
        return labels.select(F.col("original").alias("Feedback"), "Sentiment", "answered")

    return classify


def read_label_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored labels, one per text (the earliest stored label wins)."""
    try:
        stored = spark.read.schema(LABEL_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LABEL_SCHEMA).select("Feedback", "Sentiment")
    first = stored.groupBy("Feedback").agg(F.min(F.struct("labelled_at", "Sentiment")).alias("_l"))
    return first.select("Feedback", F.col("_l.Sentiment").alias("Sentiment"))


def update_label_store(
    spark: SparkSession,
    texts: DataFrame,
    path: str,
    classifier: Callable[[DataFrame], DataFrame] = lexicon_classifier,
) -> DataFrame:
    """Label the texts not yet in the store, append them, and return the whole store.

    Labels that the classifier marks as not ``answered`` aren't stored, so that a later run asks again.
    Joining the store to rows by text selects the labels those rows need, so
    the texts are not recomputed to filter the store.
    """
    wanted = texts.select("Feedback").filter(F.col("Feedback").isNotNull()).distinct()
    stored = read_label_store(spark, path)
    new = wanted.join(stored.select("Feedback"), "Feedback", "left_anti")
    labels = classifier(new)
    if "answered" in labels.columns:
        labels = labels.where("answered")
    labelled = labels.select("Feedback", "Sentiment", F.current_timestamp().alias("labelled_at"))
    labelled.write.mode("append").parquet(path)
    return read_label_store(spark, path)
