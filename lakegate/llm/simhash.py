"""Near-duplicate documents by SimHash: texts whose fingerprints differ in few bits, and all linked through them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.operators.components import connected_components
from lakegate.llm.gray_index import linked
from lakegate.llm.tables import text_blocks
from lakegate.session import stored

SHINGLE = 4
MOST_BITS = 4
SEED = 42

#: Shingles of a text that are hashed before their bits are added up.
_AT_ONCE = 1 << 16
#: Fingerprints that a task gathers before it searches the whole buckets among them.
_GATHERED = 1 << 17


def text_fingerprint(text: bytes) -> int:
    """64 bits, each set if it is set in more than half of the hashes of the text's shingles; 0 without words."""
    words = text.lower().split()  # of bytes: A to Z only, and ASCII white space only
    shingles = max(len(words) - SHINGLE + 1, min(len(words), 1))
    bits, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, shingles, _AT_ONCE):
        part = words[at : at + _AT_ONCE + SHINGLE - 1]
        runs = zip(*(part[k:] for k in range(SHINGLE)), strict=False) if shingles > 1 else [words[:SHINGLE]]
        hashes = np.array([digest(b" ".join(run), SEED) for run in runs], ">u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > shingles).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, *kept: str) -> DataFrame:
    """``fingerprint`` and the columns ``kept`` of each row; a null text has no words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            found = [text_fingerprint(text) for text in texts.cast(pa.binary()).to_pylist()]
            columns = [*map(batch.column, kept), pa.array(found, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "fingerprint"])

    schema = T.StructType([*(docs.schema[name] for name in kept), T.StructField("fingerprint", T.LongType())])
    return docs.select(*kept, "text").mapInArrow(compute, schema)


def _gray_rank(bits: Column) -> Column:
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _buckets(bits: Column, most: int) -> Column:
    """Keys of which two fingerprints share one if they differ in ``most`` bits at most.

    The 64 bits are cut into ``most + 2`` blocks. That many differences leave at
    least two blocks equal, so each pair of blocks gives a key.
    """
    edges = [64 * k // (most + 2) for k in range(most + 3)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    pairs = [a | b for a, b in combinations(masks, 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in pairs]
    return F.array(*(F.xxhash64(F.lit(k), bits.bitwiseAND(F.lit(mask).cast("long"))) for k, mask in enumerate(signed)))


def fingerprint_links(prints: DataFrame, most: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of ``fingerprint`` that differ in ``most`` bits at most.

    Not all pairs: within a bucket each fingerprint is linked once to the first of its group.
    """
    rows = prints.select("fingerprint").distinct()
    rows = rows.select(F.explode(_buckets(F.col("fingerprint"), most)).alias("bucket"), "fingerprint")
    rows = rows.repartition("bucket").sortWithinPartitions("bucket", _gray_rank(F.col("fingerprint")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def links(last: bool) -> pa.RecordBatch:
            rows = np.concatenate(waiting, axis=1) if waiting else np.zeros((2, 0), np.int64)
            # The last bucket may go on in the next batch.
            end = rows.shape[1] if last else int(np.argmax(rows[0] == rows[0, -1]))
            waiting[:] = [rows[:, end:]]
            buckets, prints = rows[:, :end]
            same = buckets[1:] == buckets[:-1]
            shared = np.append(same, False) | np.append(False, same) if end else np.zeros(0, bool)
            buckets, prints = buckets[shared], prints[shared]
            to = linked(buckets, prints.view(np.uint64), most) if len(prints) else np.zeros(0, np.int64)
            new = to != np.arange(len(to))
            return pa.RecordBatch.from_arrays([pa.array(prints[new]), pa.array(prints[to[new]])], ["a", "b"])

        for batch in batches:
            waiting.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(part.shape[1] for part in waiting) >= _GATHERED:
                yield links(last=False)
        yield links(last=True)

    return rows.mapInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, *kept: str, most: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of each row of ``docs``.

    ``component_id`` is the smallest id of the documents that are linked with the
    row's, directly or through others, itself included. Repeated rows and equal
    texts are linked; so are all texts without words. A row without id belongs to a
    component, but gives it no name. ``component`` tells components apart by a
    fingerprint, also where no row has an id. The columns ``kept`` follow.
    """
    prints = stored(fingerprints(docs, "doc_id", *kept), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(prints, most), "a", "b").withColumnRenamed("node", "fingerprint")
    named = firsts.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = stored(named, "fingerprint-groups")
    ids = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = stored(named.join(ids, "component").select("fingerprint", "component", "component_id"), "fingerprint-groups")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(ids, "fingerprint").select("doc_id", digits, "component_id", "component", *kept)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each component: that with the smallest id; rows without id come last.

    Of rows with equal id and text one stays.
    """
    rows = docs.select(
        "doc_id",
        "text",
        F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        F.md5(F.concat_ws("|", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")).alias("key"),
    )
    found = near_duplicates(rows, "key").groupBy("component")
    first = found.agg(F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "key")).alias("first"))
    kept = stored(first.select("first.key"), "near-duplicates")
    kept = rows.select("key", "row").join(kept, "key", "left_semi").dropDuplicates(["key"])
    return kept.select(*(F.col("row")[c].alias(c) for c in docs.columns))
