"""First-arrival deduplication.

Per key the surviving row is the first by an arrival order (by default
``uploaded_at, source_file, record_pos``). It is computed as an aggregate,
``min(struct(order..., payload...))`` grouped by the key, rather than a window:
the aggregate is partially evaluated on every mapper before the shuffle, so a
key that holds a large share of the rows is reduced to one row per map task and
never lands whole in one task. The result does not depend on row order or
partitioning, and running it twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.datasets import ARRIVAL_ORDER

_PACKED = "_first"


def first_arrival(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per distinct key, the first by ``order``; columns keep their order."""
    keys = list(keys)
    order = [c for c in order if c not in keys]
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + payload])
    first = df.groupBy(*keys).agg(F.min(packed).alias(_PACKED))
    return first.select(*keys, *[F.col(f"{_PACKED}.{c}").alias(c) for c in order + payload]).select(*df.columns)
