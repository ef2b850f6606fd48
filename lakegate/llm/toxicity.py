"""A toxicity score for whole texts: a linear classifier on character n-grams, trained on labelled texts.

An n-gram's naive Bayes log-count ratio tells how many more toxic texts have it
than others. In each text it is scaled by how densely the text uses the n-gram,
since some texts are toxic by one word and others by many milder ones; a logistic
regression on these values gives the weights. The score uses a text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.llm.tables import text_blocks
from lakegate.llm.wordarrays import window_hashes
from lakegate.session import stored

#: The classifier is fitted on so many labelled texts at most, those first by a hash of their id.
MOST_LABELLED = 20_000
SIZES = (4, 5)
#: N-grams are told apart by so many bits of their hash.
BITS = 20
#: The regression takes n-grams that one class has at least so many times as often
#: (as a logarithm), and of these so many at most, those with the surest ratios.
LEAST_RATIO = 1.0
MOST_FEATURES = 5_000
LEAST_SURENESS = 3.0  #: standard errors that a ratio must differ from zero
SMOOTHING = 1.0
#: Shorter texts count as so long, so that a single n-gram doesn't make them dense.
LEAST_LENGTH = 200
PENALTY = 3e-4
STEPS = 400
FOLDS = 5


@dataclass
class ToxicityModel:
    weights: np.ndarray  #: for each value of an n-gram's hash
    bias: float


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold whose labels are never learned from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def text_ngrams(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of each text that are ``wanted``: numbers of texts and hashes, both ordered, and densities.

    A density is the logarithm of an n-gram's occurrences in 1,000 characters, plus one.
    """
    lowered = [text.lower() for text in texts.to_pylist()]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([len(text) for text in lowered], np.int64)
    row = np.repeat(np.arange(len(lowered)), lengths)
    found = []
    for size in SIZES:
        grams = (window_hashes(codes, size) >> np.uint64(64 - BITS)).astype(np.int64)
        at = np.flatnonzero(wanted[grams])
        at = at[row[at] == row[at + size - 1]]
        found.append((row[at] << BITS) | grams[at])
    both, times = np.unique(np.concatenate(found), return_counts=True)
    rows = both >> BITS
    return rows, both & ((1 << BITS) - 1), np.log1p(1000 * times / np.maximum(lengths[rows], LEAST_LENGTH))


def _class_counts(sample: DataFrame) -> np.ndarray:
    """Texts with each n-gram: those not toxic in the first row, toxic ones in the second."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, wanted = np.zeros((2, 1 << BITS), np.int64), np.ones(1 << BITS, bool)
        for batch, texts in text_blocks(batches):
            rows, grams, _ = text_ngrams(texts, wanted)
            toxic = batch.column("toxic").to_numpy()[rows]
            for label in (0, 1):
                counts[label] += np.bincount(grams[toxic == label], minlength=1 << BITS)
        some = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, counts[:, some])], ["gram", "clean", "toxic"])

    rows = sample.mapInArrow(count, "gram long, clean long, toxic long").groupBy("gram")
    found = rows.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    counts = np.zeros((2, 1 << BITS))
    counts[:, found["gram"].to_numpy(np.int64)] = found[["clean", "toxic"]].to_numpy().T
    return counts


def _regression(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression with a quadratic penalty, by accelerated gradient steps (Adam)."""
    size = int(columns.max()) + 1 if len(columns) else 0
    weights = np.zeros(size + 1)
    weights[size] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1 if len(labels) and size else 1):
        sums = np.bincount(rows, weights[columns] * values, len(labels)) + weights[size]
        error = (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - labels) / len(labels)
        slope = np.append(np.bincount(columns, error[rows] * values, size), error.sum())
        slope[:size] += PENALTY * weights[:size]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:size], float(weights[size])


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) that aren't held out.

    Rows without id or label teach nothing; of several labels of a document the
    highest counts. Without labels all scores are one third, and so not toxic.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED), "toxicity-labels")
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"), "toxicity-sample")

    counts = _class_counts(sample)
    smoothed = counts + SMOOTHING
    ratio = np.log(smoothed[1] / smoothed[1].sum()) - np.log(smoothed[0] / smoothed[0].sum())
    sureness = np.where(np.abs(ratio) < LEAST_RATIO, 0, np.abs(ratio) / np.sqrt((1 / smoothed).sum(axis=0)))
    surest = np.argsort(-sureness, kind="stable")[:MOST_FEATURES]
    wanted = np.zeros(1 << BITS, bool)
    wanted[surest[sureness[surest] > LEAST_SURENESS]] = True

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            rows, grams, densities = text_ngrams(texts, wanted)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (grams.astype(np.int32), densities)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *lists], ["toxic", "grams", "densities"])

    table = sample.mapInArrow(features, "toxic int, grams array<int>, densities array<double>").toArrow().combine_chunks()
    lists = table.column("grams").to_pylist() if table.num_rows else []
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists]).astype(np.int64)
    grams = np.concatenate([np.array(x, np.int64) for x in lists]) if lists else np.zeros(0, np.int64)
    densities = np.array([x for row in table.column("densities").to_pylist() for x in row], float)
    used, columns = np.unique(grams, return_inverse=True)
    found, bias = _regression(rows, columns, ratio[grams] * densities, table.column("toxic").to_numpy().astype(float))
    weights = np.zeros(1 << BITS)
    weights[used] = found * ratio[used]
    return ToxicityModel(weights, bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of each row of ``docs``.

    A null text scores as an empty one. Equal texts have equal scores.
    """
    wanted = model.weights != 0

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            rows, grams, densities = text_ngrams(texts, wanted)
            sums = np.bincount(rows, model.weights[grams] * densities, len(texts)) + model.bias
            scores = 1 / (1 + np.exp(-np.clip(sums, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])
    rated = docs.select("doc_id", "text").mapInArrow(rate, schema)
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0)
    return rated.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))
