"""The language of whole texts, by the character n-grams that they share with known ones.

The similarity of two texts is a string kernel: the number of distinct n-grams of one to
four characters that both have, divided by the geometric mean of how many each has. A
few known texts of each language serve as landmarks (the Nyström method): a text's
similarities to them stand for those to all. On these, one ridge regression for each
language tells it from the rest.

A text's n-grams are a row of zeros and ones. The landmarks' rows and the regressions are
multiplied once, so that scoring a batch of texts takes one product of two matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegate.llm.tables import text_blocks
from lakegate.llm.wordarrays import window_hashes
from lakegate.session import stored

SIZES = (1, 2, 3, 4)
#: N-grams are told apart by so many bits of their hash.
BITS = 16
#: The regressions are fitted on so many known texts at most, as many of each language as
#: there are, and so many of these at most are landmarks.
MOST_KNOWN = 8_000
MOST_LANDMARKS = 256
PENALTY = 1e-2
#: Directions in which landmarks differ by less than this share of the largest are left out.
LEAST_SPREAD = 1e-6
FOLDS = 4
UNDETERMINED = "und"

#: So many texts are one batch, and so many characters are worked on at once.
BATCH = 64
STRETCH = 1 << 19


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  #: by an n-gram's hash and language
    bias: np.ndarray


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that is never learned from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 2, F.lit(False))


def presence(texts: list[str]) -> np.ndarray:
    """For each text and n-gram hash, whether the text has such an n-gram. Case is ignored."""
    lowered = [text.lower() for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(text) for text in lowered])
    found = np.zeros((len(texts), 1 << BITS), bool)
    for first in range(0, len(codes), STRETCH):
        for size in SIZES:
            grams = window_hashes(codes[first : first + STRETCH + size - 1].astype(np.uint64), size)
            start = np.arange(first, first + len(grams))
            row = np.searchsorted(ends, start, side="right")
            inside = start + size <= ends[row]
            found[row[inside], (grams[inside] >> np.uint64(64 - BITS)).astype(np.int64)] = True
    return found


def _lengths(rows: np.ndarray) -> np.ndarray:
    """The square root of each row's sum, at least one."""
    return np.sqrt(np.maximum(rows.sum(axis=1), 1))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for block, texts in text_blocks(batches):
        for first in range(0, len(texts), BATCH):
            yield block.slice(first, BATCH), presence(texts.slice(first, BATCH).to_pylist())


def _known_texts(docs: DataFrame) -> DataFrame:
    """``text``, ``lang`` and ``rank`` of known texts, about equally many of each language, in the order of a hash."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    counts = stored(labelled.groupBy("lang").count(), "language")
    share = max(MOST_KNOWN // max(counts.count(), 1), 1)
    # Half as many again as needed pass the first test, the exact number the second.
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    likely = labelled.select("doc_id", "text", "lang").join(counts, "lang").where(chance * F.col("count") < 1.5 * share + 10)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    likely = likely.where(F.col("text").rlike(r"\p{L}")).withColumn("rank", F.row_number().over(order))
    return stored(likely.where(F.col("rank") <= share).select("text", "lang", "rank"), "language")


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the documents that aren't held out.

    Rows without an id or language, and texts without a letter, teach nothing.
    """
    known = _known_texts(docs)
    languages = [row["lang"] for row in known.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in np.packbits(rows, axis=1)])], ["grams"])

    chosen = known.where(F.col("rank") <= max(MOST_LANDMARKS // len(languages), 1)).orderBy("lang", "rank")
    grams = chosen.mapInArrow(packed, "grams binary").toArrow()["grams"].to_pylist()
    landmarks = np.unpackbits(np.frombuffer(b"".join(grams), np.uint8).reshape(len(grams), -1), axis=1)
    landmarks = (landmarks / _lengths(landmarks)[:, None]).astype(np.float32)

    def similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _batches(batches):
            values = rows.astype(np.float32) @ landmarks.T / _lengths(rows)[:, None]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(list(values.astype(float)))], ["lang", "values"])

    table = known.orderBy("lang", "rank").mapInArrow(similarities, "lang string, values array<double>").toArrow()
    values = np.stack(table["values"].to_numpy())
    spread, axes = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    wide = spread > LEAST_SPREAD * spread[-1]
    axes = axes[:, wide] / np.sqrt(spread[wide])

    features = np.column_stack([values @ axes, np.ones(len(values))])
    targets = np.array(table["lang"].to_pylist())[:, None] == np.array(languages)
    squares = features.T @ features + PENALTY * np.eye(features.shape[1])
    found = np.linalg.solve(squares, features.T @ targets.astype(float))
    return LanguageModel(languages, (landmarks.T @ (axes @ found[:-1])).astype(np.float32), found[-1])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of each row of ``docs``.

    The language is ``und`` and the score 0 where the text is null or has no letter, or the
    model knows no language. Equal texts have equal results; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch, rows in _batches(batches):
            values = np.zeros((len(rows), len(names)))
            values[:, :-1] = rows.astype(np.float32) @ model.weights / _lengths(rows)[:, None] + model.bias
            values[:, -1] = np.where(batch["lettered"].to_numpy(zero_copy_only=False), -np.inf if model.languages else 0, np.inf)
            best = values.argmax(axis=1)
            score = np.where(best == len(names) - 1, 0.0, np.clip(values.max(axis=1), 0, 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names[best]), pa.array(score)], ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    found = docs.select("doc_id", "text", lettered).mapInArrow(predict, schema)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
