"""Each corpus operator over its whole table, with the parameters of a production run.

A query takes a SparkSession and the folder with the tables. Tokenizer files are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm import (
    decontamination,
    language,
    merkle,
    packing,
    pseudonyms,
    quality,
    repeated_passages,
    simhash,
    token_counts,
    toxicity,
    vector_codes,
)
from lakegate.llm.tables import read_table
from lakegate.session import stored

#: The session setting with the secret key for pseudonyms, in hexadecimal digits.
KEY_SETTING = "spark.lakegate.pseudonymKey"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key set for the session. Without one a new key is drawn, and values stay linked within one run only."""
    key = spark.conf.get(KEY_SETTING, None)
    return bytes.fromhex(key) if key else secrets.token_bytes(32)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    return toxicity.score(docs, toxicity.fit(docs, read_table(spark, folder, "labels")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts.with_token_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_passages.remove_repeated(read_table(spark, folder, "documents"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pseudonyms.with_pseudonyms(read_table(spark, folder, "documents"), pseudonym_key(spark))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_verdicts(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.contamination(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs for all documents, and whether they hold after a fifth of the texts lost their capitals."""
    text = F.col("text")
    changed = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0) & text.isNotNull()
    proofs = merkle.manifest(
        read_table(spark, folder, "documents"), changed, F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join("path", ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors, with each one's error and that of all vectors of its label."""
    coded, codebooks = vector_codes.compress(read_table(spark, folder, "embeddings"))
    coded = stored(coded, "vector-codes")
    labels = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "vector-codes")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()).alias("codebooks_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    return language.identify(docs, language.fit(docs))
