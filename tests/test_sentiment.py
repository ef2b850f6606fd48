"""Prompt batching, reply alignment and the label store."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakegate.functions.text import lexicon_score, normalize_sentiment_label
from lakegate.operators import sentiment
from lakegate.plans.golden import GoldenBuild


def texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "Feedback string")


def test_lexicon_whole_words_any_case(spark):
    df = spark.createDataFrame([("GOOD good goodness",), ("Bad, poor; great!",), ("Ünïcode gréat",)], "t string")
    scores = [r[0] for r in df.select(lexicon_score(F.col("t"))).collect()]
    assert scores == [2, -1, 0]


def test_normalize_label(spark):
    df = spark.createDataFrame([("not positive, negative",), ("mixed",), ("NEUTRAL",), (None,)], "l string")
    assert [r[0] for r in df.select(normalize_sentiment_label(F.col("l"))).collect()] == ["Positive", "Unknown", "Neutral", "Unknown"]


def test_batches_cover_every_text_once(spark):
    values = [f"text {i}\nwith a break" if i % 17 == 0 else f"text {i}" for i in range(237)]
    batches = sentiment.build_prompt_batches(texts(spark, values), batch_size=50, buckets=3).collect()
    seen = [o for b in batches for o in b["originals"]]
    assert sorted(seen) == sorted(values)
    assert all(1 <= len(b["texts"]) <= 50 for b in batches)
    for b in batches:
        assert all("\n" not in t and "\r" not in t for t in b["texts"])
        expected = sentiment.PROMPT_HEADER + "\n\n" + "".join(f"- {t}\n" for t in b["texts"])
        assert b["prompt"] == expected


def test_alignment_fails_safe(spark):
    rows = [
        (1, ["a", "b"], ["a", "b"], "- positive\n- Negative\n"),
        (2, ["a", "b"], ["a", "b"], "- positive"),  # too short
        (3, ["a", "b"], ["a", "b"], "Sure:\n- positive\n- negative"),  # preamble makes it too long
        (4, ["a"], ["a"], None),  # failed call
        (5, ["a", "b"], ["a", "b"], "\n\n- neutral\n\n  \n- something else\n"),  # blank lines dropped
    ]
    batches = spark.createDataFrame(rows, "batch_id long, texts array<string>, originals array<string>, reply string")
    out = {(r["batch_id"], r["pos"]): r["Sentiment"] for r in sentiment.align_batch_replies(batches).collect()}
    assert out[(1, 1)] == "Positive" and out[(1, 2)] == "Negative"
    assert out[(2, 1)] == out[(2, 2)] == "Unknown"
    assert out[(3, 1)] == out[(3, 2)] == "Unknown"
    assert out[(4, 1)] == "Unknown"
    assert out[(5, 1)] == "Neutral" and out[(5, 2)] == "Unknown"


def test_model_called_once_per_batch_and_failure_is_unknown(spark):
    def model(prompt):
        if "boom" in prompt:
            raise RuntimeError("made-up model failure")
        return "\n".join("- positive" for line in prompt.split("\n") if line.startswith("- "))

    labels = sentiment.model_classifier(model, batch_size=2)(texts(spark, ["x", "y", "boom", "z"]))
    got = {r["Feedback"]: r["Sentiment"] for r in labels.collect()}
    assert set(got) == {"x", "y", "boom", "z"}
    assert got["boom"] == "Unknown"
    assert {v for k, v in got.items() if k != "boom"} <= {"Positive", "Unknown"}


def test_label_store_keeps_existing_labels(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-labels-", dir="/tmp"), "store")
    calls = []

    def first(new):
        calls.append(new.count())
        return new.select("Feedback", F.lit("Positive").alias("Sentiment"))

    def second(new):
        calls.append(new.count())
        return new.select("Feedback", F.lit("Negative").alias("Sentiment"))

    a = sentiment.update_label_store(spark, texts(spark, ["one", "two"]), path, first)
    assert {r["Sentiment"] for r in a.collect()} == {"Positive"}
    b = sentiment.update_label_store(spark, texts(spark, ["two", "three"]), path, second)
    got = {r["Feedback"]: r["Sentiment"] for r in b.collect()}
    assert got == {"one": "Positive", "two": "Positive", "three": "Negative"}
    assert calls == [2, 1]


def test_model_needs_its_own_label_store(spark):
    with pytest.raises(ValueError):
        GoldenBuild(spark, records={}, classifier=sentiment.model_classifier(lambda prompt: ""))
