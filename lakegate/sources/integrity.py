"""Files in a landing folder that cannot be processed as a whole.

A file fails when it holds nothing but white space, when its bytes are not valid
UTF-8, or when it isn't a whole document of its format: a JSON file that is not one
array, XML that isn't well-formed up to its last tag, a CSV file cut off within quotes.
A malformed element of a whole JSON array is a bad record, not a bad file. Failing
files are reported while the rest carry on:

- listing and sizes come from the ``binaryFile`` source without its content
  column, so no file body is loaded;
- UTF-8 and quotes are checked line by line on a splittable text scan and
  combined per file with a partial aggregate;
- JSON and XML documents are read whole, each by one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.functions.documents import Unreadable, is_whole_xml, json_elements
from lakegate.operators.arrivals import format_of
from lakegate.sources.files import _key_from_path, _raw_reader

#: Why a file can't be processed; of several reasons the first is reported.
EMPTY, NOT_UTF8, UNPARSABLE = STATUSES = ("empty", "not_utf8", "unparsable")


def _listing(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its size; zero-length files included.

    A file scan yields no split, hence no row, for an empty file, so the file
    list comes from the scan's file index (metadata only) and the sizes from a
    ``binaryFile`` scan that leaves the content column unread.
    """
    scan = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    listed = spark.createDataFrame([(p,) for p in scan.inputFiles()], "path string")
    listed = listed.select(_key_from_path(root, F.col("path")).alias("object_key"))
    sizes = scan.select(_key_from_path(root).alias("object_key"), F.col("length").alias("size_bytes"))
    return listed.join(sizes, "object_key", "left").select(
        "object_key", F.coalesce("size_bytes", F.lit(0)).cast("long").alias("size_bytes")
    ).withColumn("format", format_of(F.col("object_key")))


def _bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Files whose lines show that they are blank, not UTF-8 or (CSV) have a quote that never closes."""
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    per_file = lines.groupBy(_key_from_path(root).alias("object_key")).agg(
        F.count_if(~F.is_valid_utf8("value")).alias("bad"),
        F.count_if(F.col("value").rlike(r"\S")).alias("filled"),
        F.sum(quotes).alias("quotes"),
    )
    cut_off = F.col("object_key").endswith(".csv") & (F.col("quotes") % 2 == 1)
    status = F.when(F.col("filled") == 0, EMPTY).when(F.col("bad") > 0, NOT_UTF8).when(cut_off, UNPARSABLE)
    return per_file.select("object_key", status.alias("status")).where("status is not null")


def _bad_documents(spark: SparkSession, root: str) -> DataFrame:
    """JSON and XML files that aren't one whole document."""

    def is_array(text):
        try:
            json_elements(text)
        except Unreadable:
            return False
        return True

    arrays = _raw_reader(spark, ".json").text(root, wholetext=True)
    arrays = arrays.select(_key_from_path(root).alias("object_key"), F.udf(is_array, "boolean")("value").alias("whole"))
    trees = _raw_reader(spark, ".xml").format("binaryFile").load(root)
    trees = trees.select(_key_from_path(root).alias("object_key"), F.udf(lambda body: is_whole_xml(body), "boolean")("content").alias("whole"))
    return arrays.unionAll(trees).where(~F.col("whole")).select("object_key", F.lit(UNPARSABLE).alias("status"))


def unreadable_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per supported file under ``root`` that cannot be processed, with its status."""
    listing = _listing(spark, root).filter(F.col("format") != "unsupported")
    empty = listing.filter(F.col("size_bytes") == 0).select("object_key", F.lit(EMPTY).alias("status"))
    failures = reduce(DataFrame.unionAll, [empty, _bad_lines(spark, root), _bad_documents(spark, root)])
    rank = F.array_position(F.array(*map(F.lit, STATUSES)), F.col("status"))
    first = failures.groupBy("object_key").agg(F.min_by("status", rank).alias("status"))
    return listing.join(first, "object_key").select("object_key", "format", "size_bytes", "status")
