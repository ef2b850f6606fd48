"""Resolution of not-modified revisits in web archives.

A crawler that is told "304 Not Modified" stores a revisit without a body. Each
is joined, as of its time, to the latest earlier full response of the same
canonical address. If their validators agree, the body is that response's, and
its headers are updated with those that a 304 may change.

An address with very many captures is handled in periods: a response is looked
for in the revisit's own period first, and the last one of the periods before is
carried over. So no task needs all captures of an address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegate.session import stored

PERIOD_SECONDS = 7 * 24 * 3600

#: Headers that describe the stored body or one connection; a 304 doesn't change them.
KEPT_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authorization",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]


def canonical_url(url: Column) -> Column:
    """The address without fragment and default port, its scheme and host in lower case; an empty path is ``/``."""
    parts = r"(?s)^([^:/?#]+)://([^/?#]*)([^?#]*)(\?[^#]*)?"
    scheme, host, path, query = (F.regexp_extract(url, parts, k) for k in range(1, 5))
    site = F.regexp_replace(F.lower(F.concat(scheme, F.lit("://"), host)), r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    plain = F.concat(site, F.when(path == "", "/").otherwise(path), query)
    return F.when(F.regexp_like(url, F.lit(parts)), plain).otherwise(url)


def _header(name: str) -> Column:
    """A header's value, whatever its name's case; null without one."""
    return F.try_element_at(F.filter(F.map_entries("headers"), lambda e: F.lower(e["key"]) == name), F.lit(1))["value"]


def _lowered(headers: Column) -> Column:
    """Headers by lower-case name; of names that then are equal, the last counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(entries, lambda e, k: ~F.exists(F.slice(entries, k + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """The full response behind each revisit in ``captures``.

    ``captures`` has ``capture_id``, ``url``, ``captured_at``, ``status``,
    ``headers`` (a map) and ``body``. Status 200 is a full response, 304 a revisit;
    others are neither. Returns for each revisit ``capture_id``, ``url``,
    ``captured_at``, ``response_id``, ``outcome``, ``headers`` and ``body``:

    - ``resolved``: an ETag or else a Last-Modified date, on both sides, is equal;
    - ``changed``: it differs, so the body isn't known;
    - ``unchecked``: no validator is on both sides;
    - ``no_response``: nothing was captured before, or address or time is missing.

    Only resolved revisits have a body, and merged headers; others keep their own.
    A response at the revisit's own time isn't earlier. Of responses at one time
    that with the largest id counts. Repeated revisits are each resolved; ids of
    responses must be unique.
    """
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    etag = F.regexp_replace(_header("etag"), "^W/", "")
    light = captures.select(
        "capture_id",
        canonical_url(F.col("url")).alias("address"),
        at.alias("at"),
        F.floor(at / (PERIOD_SECONDS * 1_000_000)).alias("period"),
        F.col("status"),
        etag.alias("etag"),
        _header("last-modified").alias("modified"),
    ).where("status IN (200, 304)")
    response = F.struct("at", F.col("capture_id").alias("id"), "etag", "modified")
    light = stored(light.withColumn("response", F.when(F.col("status") == 200, response)), "captures")

    placed = light.where("address IS NOT NULL AND at IS NOT NULL")
    before = Window.partitionBy("address", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    near = placed.withColumn("near", F.max("response").over(before)).where("status = 304")
    periods = placed.groupBy("address", "period").agg(F.max("response").alias("last"))
    earlier = Window.partitionBy("address").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select("address", "period", F.max("last").over(earlier).alias("carried"))
    matched = near.join(carried, ["address", "period"]).withColumn("found", F.coalesce("near", "carried"))
    agree = F.coalesce(F.col("etag") == F.col("found.etag"), F.col("modified") == F.col("found.modified"))
    outcome = F.when(F.col("found").isNull(), "no_response").when(agree, "resolved").when(~agree, "changed").otherwise("unchecked")
    found = matched.select("capture_id", "at", "address", F.col("found.id").alias("response_id"), outcome.alias("outcome"))
    found = stored(found.distinct(), "resolved-revisits")

    # Repeated rows have the same answer; those without address or time have none.
    revisits = captures.where("status = 304").select(
        "capture_id", "url", "captured_at", _lowered(F.col("headers")).alias("own"), canonical_url(F.col("url")).alias("address"), at.alias("at")
    )
    known = revisits.join(found, ["capture_id", "at", "address"], "left")
    bodies = captures.where("status = 200").select(
        F.col("capture_id").alias("response_id"), _lowered(F.col("headers")).alias("stored"), "body", F.lit("resolved").alias("outcome")
    )
    full = known.join(bodies, ["response_id", "outcome"], "left")
    permitted = F.map_filter("own", lambda name, _: ~name.isin(KEPT_HEADERS))
    rest = F.map_filter("stored", lambda name, _: ~F.map_contains_key(permitted, name))
    return full.select(
        "capture_id",
        "url",
        "captured_at",
        "response_id",
        F.coalesce("outcome", F.lit("no_response")).alias("outcome"),
        F.when(F.col("stored").isNull(), F.col("own")).otherwise(F.map_concat(rest, permitted)).alias("headers"),
        "body",
    )
