"""Typed access to the fields of a raw JSON element.

A purchase element is kept as its exact JSON text. It is parsed once into a
VARIANT with ``try_parse_json`` (malformed text gives null instead of failing
the job). Each field is then read with ``try_variant_get``, which tells a
missing key (SQL null) from a key holding JSON null, and typed with
``schema_of_variant``, which tells a JSON string from a number. A JSON integer
literal always parses to an integer type; a literal with a fraction or an
exponent parses to DECIMAL or DOUBLE even when its value is whole.

``with_json_fields`` adds the fields in stages — the field values, then their
types, then their text — each stage a projection over the previous one. Every
later expression refers to a column instead of repeating the field lookup, so
each field is read once per row and the query plan stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.rules import decimal_text, positive_finite

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FLOAT_TYPES = ("FLOAT", "DOUBLE")
OBJECT_START = r"\A[ \t\r\n]*\{"


def keep_repeated_keys(spark: SparkSession) -> None:
    """Let an object with a repeated key keep the last value, as JSON readers usually do.

    Otherwise it can't be parsed, nor any other element of its file. Spark offers
    this only as a session setting, which stays on.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_type_name(variant_type: Column) -> Column:
    """Map a ``schema_of_variant`` result to a JSON type name."""
    return (
        F.when(variant_type.startswith("OBJECT"), F.lit("object"))
        .when(variant_type.startswith("ARRAY"), F.lit("array"))
        .when(variant_type == "STRING", F.lit("string"))
        .when(variant_type == "BOOLEAN", F.lit("boolean"))
        .when(variant_type == "VOID", F.lit("null"))
        .when(variant_type.isNotNull(), F.lit("number"))
    )


def is_number_type(variant_type: Column) -> Column:
    return variant_type.isin(*INTEGER_TYPES, *FLOAT_TYPES) | variant_type.startswith("DECIMAL")


def field(name: str) -> Column:
    """The field as a VARIANT: null when the key is absent or the element is not an object."""
    return F.col(f"_f_{name}")


def field_type(name: str) -> Column:
    return F.col(f"_t_{name}")


def field_text(name: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.col(f"_s_{name}")


def with_json_fields(df: DataFrame, text_col: str, parsed_col: str, names: Sequence[str]) -> DataFrame:
    """Adds ``_is_object`` and, per name, ``_f_<name>``, ``_t_<name>`` and ``_s_<name>``."""
    parsed, text = F.col(parsed_col), F.col(text_col)
    # Checking the first token is much cheaper than describing the whole value.
    is_object = F.coalesce(parsed.isNotNull() & text.rlike(OBJECT_START), F.lit(False))
    df = df.select("*", is_object.alias("_is_object"))
    df = df.select(
        "*", *[F.when(F.col("_is_object"), F.try_variant_get(parsed, f"$.{n}", "variant")).alias(f"_f_{n}") for n in names]
    )
    df = df.select("*", *[F.schema_of_variant(field(n)).alias(f"_t_{n}") for n in names])
    return df.select(
        "*",
        *[F.when(field_type(n) == "STRING", F.try_variant_get(field(n), "$", "string")).alias(f"_s_{n}") for n in names],
    )


def has_key(name: str) -> Column:
    """The key exists (a JSON null value counts as present)."""
    return F.coalesce(field(name).isNotNull(), F.lit(False))


def integer_value(name: str) -> Column:
    """The value of a JSON integer literal within 64 bits, else null."""
    return F.when(field_type(name).isin(*INTEGER_TYPES), F.try_variant_get(field(name), "$", "bigint"))


def digit_id_value(name: str, as_int: Column, text: Column) -> Column:
    """The id of an unsigned JSON integer literal or a JSON string of ASCII digits within 64 bits, else null.

    ``as_int`` is a column of the field's ``integer_value``: it is used several times, and each
    conversion of a VARIANT is slow. A parsed ``-0`` is 0, so for that value the sign is looked
    up in the element's ``text``.
    """
    as_text = F.when(field_text(name).rlike(r"\A[0-9]+\z"), field_text(name).try_cast("bigint"))
    signed = text.rlike(rf'"{name}"[ \t\r\n]*:[ \t\r\n]*-0')
    return F.coalesce(F.when((as_int > 0) | ((as_int == 0) & ~signed), as_int), as_text)


def amount_value(name: str) -> Column:
    """A JSON number, or a string holding only a decimal number, as the nearest double; else null."""
    number = F.when(is_number_type(field_type(name)), F.try_variant_get(field(name), "$", "double"))
    from_text = F.when(decimal_text(field_text(name)), field_text(name).try_cast("double"))
    return F.coalesce(number, from_text)


def positive_amount_ok(value: Column) -> Column:
    """The amount is finite and above zero."""
    return positive_finite(value)
