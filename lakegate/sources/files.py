"""File readers and writers for XML, JSON and CSV records.

Readers take declared all-string schemas (nothing is inferred) and return one
row per record with its lineage: the object key it came from and its 1-based
position in that file. Writers put each source file's records, in order, into one
file in a folder of its own (a Spark partition directory).

Raw files are read where they land: ``read_raw_*`` list a folder recursively,
select files by case-sensitive suffix and derive the object key from the file
path relative to the root. Zone files are read with ``read_*`` from the
partitioned layout the writers produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.datasets import ADDRESS
from lakegate.functions.documents import Unreadable, json_elements
from lakegate.functions.jsonvalue import json_type_name, keep_repeated_keys
from lakegate.operators.ordering import position_in_file

CUSTOMER_FIELDS = ("CustomerID", "Name", "City", "Email")
#: Children of a customer that aren't plain text: repeated ones, and one with children of its own.
CUSTOMER_NESTED = {"Phones": T.StringType(), "Address": ADDRESS}
FEEDBACK_FIELDS = ("CustomerID", "Rating", "Feedback", "Channel")
#: The partition folder of a file version, named by its key and upload time. It is a single
#: level, since a store takes its time for each folder and zones hold very many.
FOLDER = "file_version"
#: On a local disk, Hadoop by default writes a checksum file beside each file. Where its native
#: library is missing, it also starts a process for each file and folder to set permissions, which
#: takes far longer than to write a small file. Other stores aren't affected.
LOCAL_DISK = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
XML_ROOT = "Customers"
XML_ROW = "Customer"

# CSV options shared by reader and writer: RFC 4180 quoting with doubled
# quotes, values never trimmed, quoted line breaks kept inside the record.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _key_from_path(root: str, path: Column | None = None) -> Column:
    """Object key: the scanned file's path relative to ``root``."""
    marker = root.rstrip("/") + "/"
    if "://" in marker:
        marker = marker.split("://", 1)[1]
    path = F.col("_metadata.file_path") if path is None else path
    start = F.locate(marker, path)
    return F.when(start > 0, path.substr(start + F.lit(len(marker)), F.lit(1 << 30)))


def _raw_reader(spark: SparkSession, suffix: str):
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}")


# ---------------------------------------------------------------------- XML


def _xml_schema(fields, with_partitions: bool) -> T.StructType:
    cols = [T.StructField(f, T.ArrayType(CUSTOMER_NESTED.get(f, T.StringType()))) for f in fields]
    if with_partitions:
        cols.append(T.StructField(FOLDER, T.StringType()))
    return T.StructType(cols)


def _xml_options() -> dict[str, str]:
    return {"rowTag": XML_ROW, "ignoreSurroundingSpaces": "false", "encoding": "UTF-8", "mode": "PERMISSIVE"}


def _child_values(fields) -> list[Column]:
    """Of a repeated child the first counts, but for phones; an address without any value is null."""
    first = {f: F.get(F.col(f), 0) for f in fields}
    if "Phones" in first:
        first["Phones"] = F.col("Phones")
    if "Address" in first:
        parts = F.coalesce(*(first["Address"][part] for part in ADDRESS.names))
        first["Address"] = F.when(parts.isNotNull(), first["Address"])
    return [value.alias(f) for f, value in first.items()]


def read_raw_xml(spark: SparkSession, root: str, suffix: str = ".xml", fields=CUSTOMER_FIELDS) -> DataFrame:
    """One all-string row per ``Customer`` element, at any depth, of every ``*.xml`` under ``root``."""
    df = _raw_reader(spark, suffix).options(**_xml_options()).schema(_xml_schema(fields, False)).format("xml").load(root)
    df = df.select("*", _key_from_path(root).alias("source_file"))
    df = position_in_file(df, "source_file")
    return df.select("source_file", "record_pos", *_child_values(fields))


def read_xml(spark: SparkSession, path: str, fields=CUSTOMER_FIELDS, extra=()) -> DataFrame:
    """Read a zone folder written by ``write_xml``."""
    schema = _xml_schema(list(fields) + list(extra), True)
    df = spark.read.options(**_xml_options()).schema(schema).format("xml").load(path)
    df = position_in_file(df, FOLDER)
    return df.select(*_file_version(), "record_pos", *_child_values(list(fields) + list(extra)))


def write_xml(df: DataFrame, path: str, fields=CUSTOMER_FIELDS, extra=(), mode: str = "overwrite") -> None:
    """Write records as UTF-8 XML, ``<Customers>`` root, one ``<Customer>`` per record, in file order."""
    ordered = ordered_by_file(df).select(FOLDER, *fields, *extra)
    options = {"rootTag": XML_ROOT, "rowTag": XML_ROW, "encoding": "UTF-8"}
    _writer(ordered, mode).partitionBy(FOLDER).options(**options).format("xml").save(path)


# --------------------------------------------------------------------- JSON

def read_raw_json_arrays(spark: SparkSession, root: str, suffix: str = ".json") -> DataFrame:
    """One row per element of every JSON array file under ``root``, non-objects included.

    Elements keep their text. One that is malformed is a row like the others, of null
    ``json_type``. A file that isn't a whole JSON array yields no rows (see ``unreadable_files``).
    """

    def split(text):
        try:
            return json_elements(text)
        except Unreadable:
            return None

    keep_repeated_keys(spark)
    files = _raw_reader(spark, suffix).text(root, wholetext=True)
    elements = files.select(
        _key_from_path(root).alias("source_file"), F.posexplode(F.udf(split, "array<string>")("value")).alias("_pos", "element")
    )
    return elements.select(
        "source_file",
        (F.col("_pos") + 1).cast("int").alias("record_pos"),
        "element",
        json_type_name(F.schema_of_variant(F.try_parse_json("element"))).alias("json_type"),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone folder written by ``write_json_lines``: one element per line."""
    df = spark.read.schema(f"value string, {FOLDER} string").format("text").load(path)
    df = position_in_file(df.filter(F.col("value") != ""), FOLDER)
    return df.select(*_file_version(), "record_pos", F.col("value").alias("element"))


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write each element's JSON text, one per line, in file order.

    Line breaks in an element become spaces: JSON allows them between its values only.
    """
    # Replacing is much faster than translate(), which looks up every character.
    line = F.replace(F.replace("element", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")).alias("value")
    _writer(ordered_by_file(df).select(FOLDER, line), mode).partitionBy(FOLDER).text(path)


def write_json_arrays(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export form: one JSON array document per source file, one element per line.

    The first and last element of each file are found with a small per-file
    aggregate, so the document is streamed line by line by the writer and no
    file is ever held as one value in memory. Each source file is written by
    one task, as a single document requires.
    """
    df = with_version(df) if "version" not in df.columns else df
    ends = df.groupBy("source_file", "version").agg(F.min("record_pos").alias("_first"), F.max("record_pos").alias("_last"))
    marked = df.join(ends, ["source_file", "version"])
    line = F.concat(
        F.when(F.col("record_pos") == F.col("_first"), F.lit("[")).otherwise(F.lit(",")),
        F.col("element"),
        F.when(F.col("record_pos") == F.col("_last"), F.lit("]")).otherwise(F.lit("")),
    )
    ordered = marked.repartition("source_file", "version").sortWithinPartitions("source_file", "version", "record_pos")
    _writer(ordered.select("source_file", "version", line.alias("value")), mode).partitionBy(
        "source_file", "version"
    ).format("text").save(path)


# ---------------------------------------------------------------------- CSV


#: A value of a CSV line with the comma before it, quoted or not.
CSV_VALUE = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def _csv_records(reader: DataFrameReader, path: str, fields, partitions: str, file: Column, *file_cols: str) -> DataFrame:
    """``file_cols``, ``record_pos`` and ``fields`` of each record, bound by each file's own header.

    Files may order their columns differently and have others, in any number. A field
    that a header lacks is null, and so is an empty one. Since the schema names a single
    column, the reader also gives the whole text of each record that has several.
    """
    reader = reader.options(**CSV_OPTIONS).option("header", "false").option("columnNameOfCorruptRecord", "_line")
    df = reader.schema(f"_only string, _line string{partitions}").format("csv").load(path)

    def values(only: Column, line: Column) -> Column:
        quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_VALUE), F.lit(1))
        plain = F.transform(quoted, lambda v: F.when(v.startswith('"'), F.replace(v.substr(F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))).otherwise(v))
        return F.coalesce(plain, F.array(only))

    def places(first: Column) -> Column:
        header = F.transform(values(first["_only"], first["_line"]), lambda name: F.coalesce(name, F.lit("")))
        return F.array(*[F.nullif(F.array_position(header, F.lit(f)), F.lit(0)).cast("int") - 1 for f in fields])

    # Headers are read along with the positions: to look them up afterwards would read all files again.
    lines = position_in_file(df.select("_only", "_line", file, *file_cols[1:]), *file_cols, of_first=places)
    records = lines.where("record_pos > 1").withColumn("_values", values(F.col("_only"), F.col("_line")))
    bound = [F.nullif(F.get("_values", F.col("_of_first")[i]), F.lit("")).alias(f) for i, f in enumerate(fields)]
    return records.select(*file_cols, (F.col("record_pos") - 1).alias("record_pos"), *bound)


def read_raw_csv(spark: SparkSession, root: str, suffix: str = ".csv", fields=FEEDBACK_FIELDS) -> DataFrame:
    """One all-string row per CSV record of every ``*.csv`` under ``root``, bound by header name."""
    key = _key_from_path(root).alias("source_file")
    return _csv_records(_raw_reader(spark, suffix), root, fields, "", key, "source_file")


def read_csv(spark: SparkSession, path: str, fields=FEEDBACK_FIELDS) -> DataFrame:
    """Read a zone folder of CSV files, each with its header."""
    df = _csv_records(spark.read, path, fields, f", {FOLDER} string", F.col(FOLDER), FOLDER)
    return df.select(*_file_version(), "record_pos", *fields)


def write_csv(df: DataFrame, path: str, fields=FEEDBACK_FIELDS, mode: str = "overwrite") -> None:
    """Write records as CSV with a header, quoting where needed, values not trimmed, in file order."""
    ordered = ordered_by_file(df).select(FOLDER, *fields)
    _writer(ordered, mode).partitionBy(FOLDER).options(**CSV_OPTIONS).format("csv").save(path)


# ------------------------------------------------------------------ helpers


def _writer(df: DataFrame, mode: str):
    """``mode``: 'overwrite' replaces the folder, 'partitions' replaces only the
    partition folders being written, 'append' adds files."""
    writer = df.write.options(**LOCAL_DISK)
    if mode == "partitions":
        return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.mode(mode)


def with_version(df: DataFrame) -> DataFrame:
    """Adds ``version``: the upload time in microseconds, a time-zone-free partition value."""
    return df.withColumn("version", F.unix_micros("uploaded_at"))


def _file_version() -> list[Column]:
    """``source_file`` and ``uploaded_at``, as the name of a file version's folder has them."""
    key = F.regexp_extract(FOLDER, r"(?s)\A(.*)@", 1)
    micros = F.substring_index(FOLDER, "@", -1).try_cast("long")
    return [F.nullif(key, F.lit("")).alias("source_file"), F.timestamp_micros(micros).alias("uploaded_at")]


def ordered_by_file(df: DataFrame) -> DataFrame:
    """Adds ``FOLDER``; one task gets all records of a file version, in order.

    The number of tasks is set, since Spark would otherwise merge small ones by their bytes,
    while it is the number of files that takes the time. Files are dealt by hash: for ranges
    Spark would first read all records once more to sample them. A task that writes a very
    large file sorts it with spilling and streams it out.
    """
    df = df if "version" in df.columns else with_version(df)
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("source_file", "version")]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = df.withColumn(FOLDER, F.concat_ws("@", *parts))
    return named.repartition(tasks, FOLDER).sortWithinPartitions(FOLDER, "record_pos")
