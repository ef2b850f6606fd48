"""Sentiment helpers as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offline word lists of the default classifier: each occurrence of a positive
# word adds one to the score, each negative word subtracts one.
POSITIVE_WORDS = ("great", "love", "good", "excellent")
NEGATIVE_WORDS = ("terrible", "poor", "bad")

# A word is a maximal run of Unicode letters.
WORD = r"\p{L}+"

LABELS = ("Positive", "Negative", "Neutral", "Unknown")


def lexicon_score(text: Column) -> Column:
    """Positive-word count minus negative-word count, case-insensitive, whole words only."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)
    pos = F.size(F.filter(words, lambda w: w.isin(*POSITIVE_WORDS)))
    neg = F.size(F.filter(words, lambda w: w.isin(*NEGATIVE_WORDS)))
    return F.when(text.isNotNull(), (pos - neg).cast("int"))


def score_to_label(score: Column) -> Column:
    return F.when(score > 0, "Positive").when(score < 0, "Negative").otherwise("Neutral")


def normalize_sentiment_label(line: Column) -> Column:
    """Label of one model reply line: the first of positive, negative, neutral it contains."""
    low = F.lower(line)
    return (
        F.when(low.contains("positive"), "Positive")
        .when(low.contains("negative"), "Negative")
        .when(low.contains("neutral"), "Neutral")
        .otherwise("Unknown")
    )
