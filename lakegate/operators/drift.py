"""Which fields and types of values JSON records have, and since when."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FOUND = "path string, type string, source_file string, records long, first_seen timestamp, last_seen timestamp"


class _Number(str):
    """A number as written."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def value_types(text: str | None) -> set[tuple[str, str]]:
    """The path and type of each value in a JSON text; ``invalid`` if it isn't JSON."""
    try:
        top = json.loads(text or "", parse_int=_Number, parse_float=_Number, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return {("", "invalid")}
    found, left = set(), [(None, top)]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            kind = "object"
            left += [(key if path is None else f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            kind = "array"
            left += [(f"{path or ''}[]", member) for member in value]
        elif isinstance(value, _Number):
            kind = "integer" if value.lstrip("-").isdigit() else "decimal"
        else:
            kind = {str: "string", bool: "boolean", type(None): "null"}[type(value)]
        found.add((path or "", kind))
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts for each path, type and file of a batch, so that few rows are shuffled."""
    for batch in batches:
        seen: dict[tuple, list] = {}
        times = batch.column("uploaded_at").cast(pa.int64()).to_pylist()
        for text, file, time in zip(batch.column("element").to_pylist(), batch.column("source_file").to_pylist(), times, strict=True):
            for path, kind in value_types(text):
                # Half a surrogate pair, which an escape can give, has no UTF-8 form.
                key = path.encode(errors="replace").decode(), kind, file
                seen.setdefault(key, []).append(time)
        known = [[t for t in found if t is not None] for found in seen.values()]
        time_type = batch.schema.field("uploaded_at").type
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[i] for key in seen], pa.string()) for i in range(3)]
            + [
                pa.array([len(found) for found in seen.values()], pa.int64()),
                pa.array([min(t, default=None) for t in known], pa.int64()).cast(time_type),
                pa.array([max(t, default=None) for t in known], pa.int64()).cast(time_type),
            ],
            ["path", "type", "source_file", "records", "first_seen", "last_seen"],
        )


def schema_drift(records: DataFrame) -> DataFrame:
    """For each path and type of value in ``element``: records and files that have it, and when first and last.

    A path joins keys by dots and writes ``[]`` for any member of an array. Numbers
    are told apart as written, which Spark's own JSON values don't keep.
    """
    found = records.select("element", "source_file", "uploaded_at").mapInArrow(_counted, _FOUND)
    times = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    by_file = found.groupBy("path", "type", "source_file").agg(F.sum("records").alias("records"), *times)
    return by_file.groupBy("path", "type").agg(
        F.sum("records").alias("records"), F.count("source_file").alias("files"), *times
    )
