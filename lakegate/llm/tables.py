"""Reading document tables, and their texts in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakegate.session import table_path

#: Texts are worked on in blocks of about this many bytes, which bounds a task's
#: arrays whatever the number of rows in an Arrow batch. A longer text is a block
#: of its own.
BLOCK_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batches cut into slices of about ``BLOCK_BYTES`` of text, each with its text column."""
    for batch in batches:
        column = batch.column(text)
        if column.null_count == len(column):
            yield batch, pa.array([""] * len(column), pa.string())
            continue
        ends = column.fill_null("").cast(pa.string())
        offsets = memoryview(ends.buffers()[1]).cast("i")[ends.offset : ends.offset + len(ends) + 1]
        first = 0
        for row in range(1, len(ends) + 1):
            if row == len(ends) or offsets[row + 1] - offsets[first] > BLOCK_BYTES:
                yield batch.slice(first, row - first), ends.slice(first, row - first)
                first = row
