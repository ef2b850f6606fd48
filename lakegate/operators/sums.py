"""Exact sums of amounts of any size.

A double stands for the decimal number that it prints as. Amounts are summed as whole
numbers of a decimal unit, apart for each of a few units, since no single decimal type holds
both 1e300 and 0.0001. The sums of all units then make up one number, which is rounded
once. The order of rows never matters.

Rows are grouped twice: first by the wanted keys and ``UNIT``, with ``F.sum("_amount")``
as ``_amount``, then by the keys alone, with ``exact_total()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "_unit"
#: A unit is ten to this power times its number. An amount has up to 17 digits and so
#: fills at most 26 of a decimal's 38, which leaves room for a million million rows.
DIGITS = 9
WHOLE = "decimal(38,0)"
#: The unit of infinite amounts: larger than any double, so that their sum is infinite again.
INFINITE = 99


def exponent_text(number: Column) -> Column:
    """The digits after a number's E, null for the many without one: to convert an empty text fails, which is slow."""
    return F.nullif(F.regexp_extract(number, r"E(-?[0-9]+)\z", 1), F.lit(""))


def with_units(rows: DataFrame, amount: str) -> DataFrame:
    """Adds ``_unit`` and ``_amount``, a positive amount as a whole number of its unit; both null for null."""
    text = F.col(amount).cast("string")
    digits = F.substring_index(text, "E", 1)
    fraction = F.length(F.substring_index(digits, ".", -1))
    power = F.coalesce(exponent_text(text).try_cast("int"), F.lit(0)) - fraction
    unit = F.floor(power / DIGITS).cast("int")
    number = F.concat(F.replace(digits, F.lit("."), F.lit("")), F.repeat(F.lit("0"), power - unit * DIGITS))
    finite = F.col(amount) < float("inf")
    return rows.select(
        "*",
        F.when(finite, unit).when(F.col(amount).isNotNull(), INFINITE).alias(UNIT),
        F.when(finite, number.try_cast(WHOLE)).when(F.col(amount).isNotNull(), 1).cast(WHOLE).alias("_amount"),
    )


def exact_total() -> Column:
    """The sum of all units' sums as double, as an aggregate; null without any."""
    sums = F.map_from_entries(F.collect_list(F.when(F.col(UNIT).isNotNull(), F.struct(UNIT, "_amount"))))
    units = F.map_keys(sums)

    def carried(state: Column, unit: Column) -> Column:
        """From the smallest unit up: what is beyond its digits goes to the next."""
        here = F.coalesce(F.try_element_at(sums, unit), F.lit(0)).cast(WHOLE) + state["carry"]
        text = F.lpad(here.cast(WHOLE).cast("string"), 38, "0")
        carry = text.substr(1, 38 - DIGITS).cast(WHOLE)
        return F.struct(carry.alias("carry"), F.concat(text.substr(39 - DIGITS, DIGITS), state["digits"]).alias("digits"))

    start = F.struct(F.lit(0).cast(WHOLE).alias("carry"), F.lit("").alias("digits"))
    lowest = F.array_min(units)
    written = F.aggregate(
        F.sequence(lowest, F.array_max(units)),
        start,
        carried,
        lambda state: F.concat(state["carry"].cast("string"), state["digits"], F.lit("E"), (lowest * DIGITS).cast("string")),
    )
    return F.when(F.size(units) > 0, written.cast("double"))
