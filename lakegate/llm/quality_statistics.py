"""Statistics of whole texts that show machine-made, repetitive or broken documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.llm.tables import text_blocks
from lakegate.llm.wordarrays import mixed, window_hashes, word_arrays

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  #: not a continuation byte of a UTF-8 character


def _sums(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many of ``marks`` are set between each two edges."""
    return np.diff(np.concatenate(([0], np.cumsum(marks)))[edges])


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text of a column without nulls."""
    words = word_arrays(texts)
    length = np.concatenate(([0], np.cumsum(_FIRST_BYTE[words.data])))
    chars = length[words.end] - length[words.start]
    lines = [[line for line in text.split("\n") if line.strip(" \t\r\v\f")] for text in texts.to_pylist()]

    # A 3-word window counts within its own text only: the text's number is mixed into its hash.
    row = words.row
    windows = window_hashes(words.hashes(), 3)
    inside = row[2:] == row[: len(windows)] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    _, same, times = np.unique(windows[at] ^ mixed(row[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(row), bool)
    for k in range(3):
        repeated[at[times[same] > 1] + k] = True

    return {
        "n_words": words.counts,
        "word_chars": np.diff(np.concatenate(([0], np.cumsum(chars)))[words.first]),
        "n_symbols": _sums(_SYMBOL[words.data], words.offsets),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": _sums(repeated, words.first),
        "n_lines": np.array([len(x) for x in lines], np.int64),
        "n_upper": _sums(_UPPER[words.data], words.offsets),
    }


def with_text_counts(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``row``, the other columns of ``docs`` as a structure, its ``text`` if wanted, and the ``COUNTS`` of this.

    A null text has no words. ``docs`` may have columns of any name.
    """
    rest = docs.select(F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"), "text")
    kept = rest.schema.names if keep_text else ["row"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            counts = text_counts(texts)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], [*kept, *COUNTS]
            )

    schema = T.StructType([*(rest.schema[c] for c in kept), *(T.StructField(c, T.LongType()) for c in COUNTS)])
    return rest.mapInArrow(count, schema)
