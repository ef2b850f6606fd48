"""Operators that filter or change documents leave all other columns as they are, whatever their names."""

import random

import pytest

from lakegate.llm import decontamination, pseudonyms, quality, simhash

NAMES = ["group", "own", "centre", "inverse", "capitals", "word_length", "symbols", "repeated_lines", "n_words", "kept", "distance", "language",
         "row", "key", "_row_key", "component", "fingerprint", "first", "missing", "text_key", "_key", "items", "n_hit", "total", "n_replaced"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choice(["an", "der", "ti", "on"]) for _ in range(rng.randint(1, 4))) for _ in range(90)) for _ in range(30)]
    texts += ["", None, texts[0], "too short"]
    rows = [(i, "en" if i % 3 else None, text, "s", *(f"{name} {i}" for name in NAMES)) for i, text in enumerate(texts)]
    schema = "doc_id long, lang string, text string, source string, " + ", ".join(f"`{name}` string" for name in NAMES)
    return spark.createDataFrame(rows, schema)


def check(result, docs, ids):
    assert result.columns == docs.columns
    given = {row[0]: row for row in docs.collect()}
    found = result.collect()
    assert sorted(row[0] for row in found) == ids
    assert all(tuple(row) == tuple(given[row[0]]) for row in found)


def test_quality(docs):
    check(quality.of_good_quality(docs), docs, [*range(30), 32])


def test_near_duplicates(docs):
    check(simhash.without_near_duplicates(docs), docs, [*range(31), 33])


def test_decontamination(spark, docs):
    text = docs.where("doc_id = 5").first().text
    benchmark = spark.createDataFrame([("q", text, "x")], "item_id string, text string, `window` string")
    check(decontamination.without_contaminated(docs, benchmark), docs, [i for i in range(34) if i != 5])


def test_pseudonyms(docs):
    check(pseudonyms.with_pseudonyms(docs, b"k" * 32, counted=False), docs, list(range(34)))
