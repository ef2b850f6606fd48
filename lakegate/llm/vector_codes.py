"""Short codes for vectors: each quarter of a vector is replaced by the number of its nearest codebook entry.

The codebooks are fitted to all vectors in a few rounds. In each, every part of every
vector goes to its nearest entry, and entries move to the mean of their parts. All
arithmetic is on integers, so results don't depend on the order of rows or tasks.

Few distances are computed after the first round. Each part keeps a lower bound of its
distance to each group of entries, stamped with the round in which it was measured. Since
the codebooks of all rounds are kept, a bound is corrected by how far entries lie from
where they were in that round. Entries that move to and fro thus cost less than if the
lengths of their steps were added up. Only groups whose bound fails are measured again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.session import stored

#: Components become whole numbers of this fraction.
SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Entries with consecutive numbers share a bound; so many are a group.
GROUP = 16
GROUPS = ENTRIES // GROUP
#: Vectors are worked on in blocks of so many.
BLOCK = 4096
#: Relative error allowed for in square roots, so that bounds hold in spite of rounding.
MARGIN = 1e-12


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squares, in floats while these hold all the whole numbers that occur, else in Python's integers."""
    most = int(max(abs(points).max(initial=0), abs(entries).max(initial=0)))
    kind = float if 4 * points.shape[1] * most**2 < 2**53 else object
    points, entries = points.astype(kind), entries.astype(kind)
    squares = (points**2).sum(axis=1)[:, None] - 2 * points @ entries.T + (entries**2).sum(axis=1)
    return squares.astype(np.int64)


def displacements(history: list[np.ndarray]) -> np.ndarray:
    """By round, part and group: how far its entries lie at most from where they were in that round, rounded up."""
    now = history[-1].astype(float)
    moved = np.zeros((len(history), PARTS, GROUPS), np.int64)
    for age, then in enumerate(history):
        lengths = np.ceil(np.sqrt(((now - then) ** 2).sum(axis=2)) * (1 + MARGIN)).astype(np.int64)
        for group in range(-(-lengths.shape[1] // GROUP)):
            moved[age, :, group] = lengths[:, group * GROUP : (group + 1) * GROUP].max(axis=1)
    return moved


def assign(
    points: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each point, the first of equally near ones, and the squared distances.

    ``codes`` are the points' entries so far, whose groups are measured first. ``moved`` has
    the displacements since each round. ``bounds`` and ``stamps``, by point and group, are
    brought up to date where a group is measured.
    """
    now = len(moved) - 1
    low = bounds - moved[stamps, np.arange(GROUPS)]
    own = codes // GROUP
    nearest, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    for first in (True, False):
        for group in range(-(-len(entries) // GROUP)):
            begin = group * GROUP
            reach = np.sqrt(least.astype(float)) * (1 + MARGIN)
            rows = np.flatnonzero(own == group if first else (own != group) & (low[:, group] <= reach))
            squares = squared_distances(points[rows], entries[begin : begin + GROUP])
            index = squares.argmin(axis=1)
            found = squares[np.arange(len(rows)), index]
            bounds[rows, group] = np.floor(np.sqrt(found.astype(float)) * (1 - MARGIN))
            stamps[rows, group] = now
            index += begin
            better = (found < least[rows]) | (found == least[rows]) & (index < nearest[rows])
            nearest[rows[better]], least[rows[better]] = index[better], found[better]
    return nearest, least


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    matrix = matrix.reshape(len(matrix), -1)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), kind))


def _assigned(coded: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``coded`` with all parts assigned to the latest codebooks."""
    moved, entries = displacements(history), history[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), BLOCK):
                batch = whole.slice(first, BLOCK)
                points = _matrix(batch["vector"]).reshape(len(batch), PARTS, -1)
                codes = _matrix(batch["codes"]).astype(np.int64)
                bounds = _matrix(batch["bounds"]).reshape(-1, PARTS, GROUPS).astype(np.int64)
                stamps = _matrix(batch["stamps"]).reshape(-1, PARTS, GROUPS).astype(np.int64)
                error = np.zeros(len(batch), np.int64)
                for part in range(PARTS):
                    state = codes[:, part], bounds[:, part], stamps[:, part]
                    codes[:, part], squares = assign(points[:, part], entries[part], moved[:, part], *state)
                    error += squares
                columns = {name: batch[name] for name in ("vec_id", "label", "vector")}
                columns |= {"codes": _lists(codes, pa.int16()), "bounds": _lists(bounds, pa.int64())}
                columns |= {"stamps": _lists(stamps, pa.int8()), "error": pa.array(error)}
                yield pa.RecordBatch.from_pydict(columns)

    return coded.mapInArrow(run, coded.schema)


def _moved_entries(coded: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Each entry's mean over its parts, rounded down; entries without parts stay."""
    width = entries.shape[2]
    names = ["part", "entry", "n", *(f"sum{i}" for i in range(width))]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*entries.shape[:2], 1 + width), np.int64)
        for batch in batches:
            points = _matrix(batch["vector"]).reshape(len(batch), PARTS, width)
            codes = _matrix(batch["codes"])
            for part in range(PARTS):
                np.add.at(total[part, :, 0], codes[:, part], 1)
                np.add.at(total[part, :, 1:], codes[:, part], points[:, part])
        part, entry = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), *map(pa.array, total[part, entry].T)], names)

    rows = coded.select("vector", "codes").mapInArrow(sums, ", ".join(f"{name} long" for name in names))
    entries = entries.copy()
    for part, entry, n, *total in rows.groupBy("part", "entry").agg(*(F.sum(name) for name in names[2:])).collect():
        entries[part, entry] = [x // n for x in total]
    return entries


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """A code for each vector, and the codebooks by part, entry and position.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Each row
    gives ``vec_id``, ``label``, ``code`` (one byte for each part) and ``error``, the squared
    distance to the vector that the code stands for. Vectors that are null, or hold a null or
    a component that isn't finite, are left out. The codebooks start as the vectors with the
    smallest ids; repeated rows count as often as they occur, null ids come last.

    All vectors should have one length, which ``PARTS`` divides. Any of another length than
    the most frequent get a null code. An error beyond 64 bits ends the job.
    """
    whole = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")
    kept = stored(vectors.where(whole).select("vec_id", "label", numbers), "vector-codes")
    lengths = kept.groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = common["length"] if common else 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")

    coded = kept.where(F.size("vector") == length).select(
        "vec_id",
        "label",
        "vector",
        F.array_repeat(F.lit(0).cast("short"), PARTS).alias("codes"),
        F.array_repeat(F.lit(-1).cast("long"), PARTS * GROUPS).alias("bounds"),
        F.array_repeat(F.lit(0).cast("byte"), PARTS * GROUPS).alias("stamps"),
        F.lit(0).cast("long").alias("error"),
    )
    first = coded.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").collect()
    start = np.array([row["vector"] for row in first], np.int64).reshape(len(first), PARTS, length // PARTS)
    history = [start.transpose(1, 0, 2)]
    for _ in range(ROUNDS if first else 0):
        coded = stored(_assigned(coded, history), "vector-codes")
        history.append(_moved_entries(coded, history[-1]))
    if first:
        coded = _assigned(coded, history)
    digits = F.array_join(F.transform("codes", lambda x: F.lpad(F.hex(x), 2, "0")), "")
    others = kept.where(F.size("vector") != length).select(
        "vec_id", "label", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")
    )
    return coded.select("vec_id", "label", F.unhex(digits).alias("code"), "error").unionAll(others), history[-1]
