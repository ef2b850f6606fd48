"""Which customer ids belong to one person, and what is known of each person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.functions.rules import non_blank, strip_unicode
from lakegate.operators.components import connected_components
from lakegate.operators.sums import UNIT, exact_total, with_units
from lakegate.session import stored


def _phone_digits(phones: Column) -> Column:
    digits = F.transform(phones, lambda phone: F.regexp_replace(phone, "[^0-9]", ""))
    return F.filter(F.coalesce(digits, F.array().cast("array<string>")), lambda phone: phone != "")


def contact_values(records: DataFrame) -> DataFrame:
    """``customer_key`` with each value that tells a person: an e-mail address, a phone, or name and city."""

    def value(kind: str, text: Column, more: Column | None = None) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("text"), (F.lit("") if more is None else more).alias("more"))

    def plain(name: str) -> Column:
        return F.lower(strip_unicode(F.col(name)))

    values = F.concat(
        F.array(value("email", plain("Email")), value("name", plain("Name"), plain("City"))),
        F.transform(_phone_digits(F.col("Phones")), lambda phone: value("phone", phone)),
    )
    return records.select("customer_key", F.inline(values)).where("text != ''").distinct()


def identity_groups(records: DataFrame) -> DataFrame:
    """``person_key`` and ``members`` for each distinct ``customer_key`` of valid customer records.

    Ids that share a value are linked to the smallest of them, which takes one
    link for each id instead of one for each pair. Links chain over any distance.
    A person's key is their smallest id.
    """
    values = stored(contact_values(records), "persons")
    shared = values.groupBy("kind", "text", "more").agg(F.min("customer_key").alias("first"), F.count("*").alias("ids"))
    shared = stored(shared.where("ids > 1").drop("ids"), "persons")
    links = values.join(shared, ["kind", "text", "more"]).select("customer_key", "first").where("customer_key != first")
    alone = values.select("customer_key", F.col("customer_key").alias("first"))
    edges = stored(links.unionAll(alone).distinct(), "persons")
    found = stored(connected_components(edges, "customer_key", "first"), "persons")
    sizes = found.groupBy("component").agg(F.count("*").alias("members"))
    return found.join(sizes, "component").select(
        F.col("node").alias("customer_key"), F.col("component").alias("person_key"), "members"
    )


def person_profiles(records: DataFrame, persons: DataFrame, purchases: DataFrame, feedback: DataFrame) -> DataFrame:
    """One profile for each person: latest details, all ids and phones, and the activity under all ids.

    ``persons`` has the groups of ``identity_groups``; ``purchases`` and ``feedback``
    are those of known customers. Activity is summed for each id before ids are
    joined, so busy customers take one row there.
    """
    keys = persons.select("customer_key", "person_key")
    place = F.struct("uploaded_at", "source_file", "record_pos")
    has_email = non_blank(F.col("Email"))
    details = records.join(keys, "customer_key").groupBy("person_key").agg(
        F.array_sort(F.collect_set("customer_key")).alias("ids"),
        F.max_by("Name", place).alias("Name"),
        F.max_by("City", place).alias("City"),
        F.max_by("Email", F.when(has_email, place)).alias("Email"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(_phone_digits(F.col("Phones")))))).alias("phones"),
    )
    counted = [F.sum("_amount").alias("_amount"), F.sum("n").alias("n"), F.max("last").alias("last")]
    bought = with_units(purchases, "Amount").groupBy("customer_key", UNIT).agg(
        F.sum("_amount").alias("_amount"), F.count("*").alias("n"), F.max("PurchaseDate").alias("last")
    )
    bought = bought.join(keys, "customer_key").groupBy("person_key", UNIT).agg(*counted).groupBy("person_key").agg(
        F.sum("n").alias("purchases"), exact_total().alias("spend"), F.max("last").alias("last_purchase")
    )
    rated = feedback.groupBy("customer_key").agg(
        F.count("*").alias("n"), F.sum("Rating").alias("stars"), F.count("Rating").alias("ratings")
    )
    rated = rated.join(keys, "customer_key").groupBy("person_key").agg(
        F.sum("n").alias("feedbacks"), F.try_divide(F.sum("stars"), F.sum("ratings")).alias("avg_rating")
    )
    return details.join(bought, "person_key", "left").join(rated, "person_key", "left").select(
        *details.columns,
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        "spend",
        "last_purchase",
        F.coalesce("feedbacks", F.lit(0)).cast("long").alias("feedbacks"),
        F.col("avg_rating").cast("double").alias("avg_rating"),
    )
