"""From raw documents to packed training sequences.

``STAGES`` are applied in turn. Each takes the session, the documents that the
stage before left, and the folder with the other tables. All but the last return
documents with the columns that they came with, also others than the stages need.
Null and empty texts fail the quality rules, so later stages see none of them. Of
repeated rows one stays. Without documents every stage gives an empty table. ``run`` writes each
stage's result as Parquet into the session's shared work folder and reads it
again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.llm.decontamination import without_contaminated
from lakegate.llm.packing import pack
from lakegate.llm.pseudonyms import with_pseudonyms
from lakegate.llm.quality import of_good_quality
from lakegate.llm.queries import pseudonym_key, tokenizer_file
from lakegate.llm.simhash import without_near_duplicates
from lakegate.llm.tables import read_table
from lakegate.session import stored


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return of_good_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without substantial passages of the benchmark."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return with_pseudonyms(docs, pseudonym_key(spark), counted=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", pseudonymize),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
