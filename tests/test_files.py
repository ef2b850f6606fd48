"""File writers and readers round-trip records unchanged, in order, one folder per source file."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from lakegate.sources import files
from lakegate.operators.validate import validate_customers, validate_feedback, validate_purchases
from tests.records import customers, feedback, purchases

T1 = dt.datetime(2024, 6, 1, 8, 30, 0, 123456)


def folder():
    return tempfile.mkdtemp(prefix="run-files-", dir="/tmp")


def as_dict(df, *cols):
    return {(r["source_file"], r["record_pos"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_xml_round_trip(spark):
    # Made-up values with markup characters, surrounding spaces and a missing child.
    rows = [("  7 ", "Ana <&> \"Q\"", " Köln ", "a@x.org"), ("8", "Bé", "Oslo", None), ("9", "Çe", "Lima", "c@x.org")]
    df = customers(spark, [r[:3] for r in rows]).drop("Email")
    df = df.join(spark.createDataFrame([(i + 1, r[3]) for i, r in enumerate(rows)], "record_pos int, Email string"), "record_pos")
    df = df.unionByName(df.withColumn("source_file", F.lit("raw/customer_details/other.xml")))
    out = folder()
    files.write_xml(df, out)
    back = files.read_xml(spark, out)
    assert as_dict(back, "CustomerID", "Name", "City", "Email") == as_dict(df, "CustomerID", "Name", "City", "Email")
    written = [f for _, _, fs in os.walk(out) for f in fs if f.endswith(".xml")]
    heads = [open(os.path.join(dp, f), encoding="utf-8").read(200) for dp, _, fs in os.walk(out) for f in fs if f.endswith(".xml")]
    assert written and all("<Customers>" in h for h in heads)
    assert len(written) == 2  # one file per source file


def test_json_lines_round_trip_keeps_types(spark):
    elements = ['{"CustomerID": 1, "Product": 123, "Amount": "2e2"}', '"just text"', "[1, 2]", '{"a": {"b": null}}']
    df = purchases(spark, elements)
    out = folder()
    files.write_json_lines(df, out)
    back = files.read_json_lines(spark, out)
    assert as_dict(back, "element") == as_dict(df, "element")


def test_csv_round_trip_no_trimming(spark):
    rows = [("1", " 4 ", '  say "hi", then\nleave  ', "web"), ("2", "5", "plain", None), ("3", "1", "", "email")]
    df = feedback(spark, rows)
    out = folder()
    files.write_csv(df, out)
    back = files.read_csv(spark, out)
    want = {k: tuple(None if v == "" else v for v in vals) for k, vals in as_dict(df, *files.FEEDBACK_FIELDS).items()}
    assert as_dict(back, *files.FEEDBACK_FIELDS) == want


def test_json_array_export_round_trip(spark):
    elements = ['{"CustomerID": 1, "Product": 123}', '"just text"', "[1, 2]"]
    df = purchases(spark, elements).unionByName(purchases(spark, ["null"], source="raw/purchases/q.json"))
    out = folder()
    files.write_json_arrays(df, out)
    docs = spark.read.text(out, wholetext=True).select("source_file", F.from_json("value", "array<variant>").alias("a"))
    got = {
        (r["source_file"], i + 1): r2
        for r in docs.select("source_file", F.transform("a", lambda v: F.to_json(v)).alias("a")).collect()
        for i, r2 in enumerate(r["a"])
    }
    want = {
        (r["source_file"], r["record_pos"]): r["e"]
        for r in df.select("source_file", "record_pos", F.to_json(F.parse_json("element")).alias("e")).collect()
    }
    assert got == want


def test_one_file_for_each_source(spark):
    df = purchases(spark, [str(i) for i in range(3000)])
    df = df.unionByName(df.withColumn("source_file", F.lit("raw/purchases/q.json")).where("record_pos < 9"))
    out = folder()
    files.write_json_lines(df.repartition(7), out)
    written = [name for _, _, names in os.walk(out) for name in names if name.startswith("part-")]
    assert len(written) == 2


def test_repeated_key_loses_no_element(spark):
    root = folder()
    with open(os.path.join(root, "p.json"), "w") as file:
        file.write('[{"a": 1}, {"a": 1, "a": 2}, 5]')
    found = files.read_raw_json_arrays(spark, root).orderBy("record_pos").collect()
    assert [json.loads(row["element"]) for row in found] == [{"a": 1}, {"a": 2}, 5]


def test_csv_fields_are_found_by_each_files_header(spark, tmp_path):
    folder = tmp_path / "raw" / "feedback"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text("CustomerID,Rating,Feedback,Channel\n1,5,\"good, really\",web\n2,4\n")
    (folder / "b.csv").write_text("Feedback,Region,CustomerID,Rating\n\"two\nlines\",north,3,2\n")
    (folder / "c.csv").write_text("CustomerID,Rating,Feedback,Channel\n")
    rows = files.read_raw_csv(spark, str(tmp_path / "raw")).collect()
    found = sorted((r.source_file.rsplit("/", 1)[1], r.record_pos, r.CustomerID, r.Rating, r.Feedback, r.Channel) for r in rows)
    assert found == [
        ("a.csv", 1, "1", "5", "good, really", "web"),
        ("a.csv", 2, "2", "4", None, None),
        ("b.csv", 1, "3", "2", "two\nlines", None),
    ]


def test_malformed_element_loses_no_other(spark):
    root = folder()
    with open(os.path.join(root, "p.json"), "w") as file:
        file.write('[{"a": 1}, {"a": oops, "b": [1, 2]},\n {"a": -0, "b": 2.50}]')  # made up for the test
    found = files.read_raw_json_arrays(spark, root).orderBy("record_pos").collect()
    assert [(r.record_pos, r.element, r.json_type) for r in found] == [
        (1, '{"a": 1}', "object"),
        (2, '{"a": oops, "b": [1, 2]}', None),
        (3, '{"a": -0, "b": 2.50}', "object"),
    ]


def test_csv_files_may_have_any_number_of_columns(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(",".join(f"x{i}" for i in range(60)) + ",Rating,CustomerID\n" + '"a, ""b""",' * 60 + '" 4\n",7\n')
    (tmp_path / "one.csv").write_text("CustomerID\n8\n")
    found = {r.CustomerID: r.Rating for r in files.read_raw_csv(spark, str(tmp_path)).collect()}
    assert found == {"7": " 4\n", "8": None}


def test_small_files_are_written_by_many_tasks(spark):
    df = purchases(spark, ["1", "2"]).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(60))))
    df = df.withColumn("source_file", F.format_string("raw/purchases/%d@x.json", "n")).drop("n")
    out = folder()
    files.write_json_lines(df, out)
    written = [name for _, _, names in os.walk(out) for name in names if name.startswith("part-")]
    assert len(written) == 60 and len({name.split("-")[1] for name in written}) > 4
    back = files.read_json_lines(spark, out)
    assert back.exceptAll(df.select(back.columns)).isEmpty() and back.count() == 120


def test_no_checksum_files_on_a_local_disk(spark):
    out = folder()
    for mode in ("overwrite", "partitions"):
        files.write_json_lines(purchases(spark, ["1", "2"]), out, mode=mode)
        assert [r.element for r in files.read_json_lines(spark, out).orderBy("record_pos").collect()] == ["1", "2"]
        assert not [name for _, _, names in os.walk(out) for name in names if name.endswith(".crc")]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_are_not_sampled_to_deal_out_files(spark):
    ordered = plan(files.ordered_by_file(purchases(spark, ["1", "2"])))
    assert "hashpartitioning" in ordered and "rangepartitioning" not in ordered


def test_csv_headers_need_no_further_reading_of_the_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Rating,CustomerID\n4,7\n5,8\n")
    (tmp_path / "b.csv").write_text("CustomerID,Rating\n9,3\n")
    found = files.read_raw_csv(spark, str(tmp_path))
    assert sorted((r.source_file, r.record_pos, r.CustomerID, r.Rating) for r in found.collect()) == [
        ("a.csv", 1, "7", "4"), ("a.csv", 2, "8", "5"), ("b.csv", 1, "9", "3"),
    ]
    # Once for the positions and headers, once for the records.
    assert plan(files.read_raw_csv(spark, str(tmp_path))).count("FileScan csv") == 2
