"""The unreadable-file report on a landing folder of made-up files."""

import os
import tempfile

from lakegate.sources import files, integrity


def write(root, key, body: bytes):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(body)


def test_reports_failing_files_and_reads_the_rest(spark):
    root = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    # All bodies below are made up for the test.
    write(root, "raw/purchases/good.json", b'[{"CustomerID": 1, "Amount": 2}, 5]')
    write(root, "raw/purchases/cut.json", b'[{"CustomerID": 1, "Amo')
    write(root, "raw/purchases/empty.json", b"")
    write(root, "raw/feedback/latin1.csv", b"CustomerID,Rating,Feedback,Channel\r\n1,5,caf\xe9,web\r\n")
    write(root, "raw/feedback/good.csv", b"CustomerID,Rating,Feedback,Channel\r\n1,5,fine,web\r\n")
    write(root, "raw/customer_details/cut.xml", b"<Customers><Customer><CustomerID>1</CustomerID><Na")
    write(root, "raw/customer_details/between.xml", b"<Customers><Customer><CustomerID>1</CustomerID></Customer>\n")
    write(root, "raw/customer_details/blank.xml", b" \r\n")
    write(root, "raw/feedback/cut.csv", b'CustomerID,Rating,Feedback,Channel\r\n1,5,"so')
    write(root, "raw/purchases/object.json", b'{"status": "running", "rows": []}')
    write(root, "raw/purchases/one_bad_element.json", b'[{"CustomerID": oops}]')  # a bad record, not a bad file
    write(root, "raw/customer_details/good.xml", b"<Customers><Customer><CustomerID>2</CustomerID></Customer></Customers>")
    write(root, "raw/feedback/notes.txt", b"\xff\xfe")  # unsupported suffix: not checked
    got = {r["object_key"]: r["status"] for r in integrity.unreadable_files(spark, root).collect()}
    assert got == {
        "raw/purchases/cut.json": "unparsable",
        "raw/purchases/empty.json": "empty",
        "raw/feedback/latin1.csv": "not_utf8",
        "raw/customer_details/cut.xml": "unparsable",
        "raw/customer_details/between.xml": "unparsable",
        "raw/customer_details/blank.xml": "empty",
        "raw/feedback/cut.csv": "unparsable",
        "raw/purchases/object.json": "unparsable",
    }
    elements = files.read_raw_json_arrays(spark, root).collect()
    assert sorted((e["source_file"], e["record_pos"], e["json_type"]) for e in elements) == [
        ("raw/purchases/good.json", 1, "object"),
        ("raw/purchases/good.json", 2, "number"),
        ("raw/purchases/one_bad_element.json", 1, None),
    ]
