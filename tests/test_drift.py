from datetime import datetime

from lakegate.operators.drift import schema_drift, value_types


def test_types_at_any_depth():
    assert value_types('{"a": 1, "a": 2.0, "L": [{"s": null}, true, -3], "": {"b": "x"}}') == {
        ("", "object"),
        ("a", "decimal"),
        ("L", "array"),
        ("L[].s", "null"),
        ("L[]", "object"),
        ("L[]", "boolean"),
        ("L[]", "integer"),
        (".b", "string"),
    }
    assert value_types("[1e3]") == {("", "array"), ("[]", "decimal")}


def test_text_that_is_not_json():
    assert all(value_types(text) == {("", "invalid")} for text in (None, "", "{", "NaN", "{'a': 1}"))


def test_records_files_and_times(spark):
    rows = [('{"a": [1, 2]}', "x", datetime(2024, 1, 1)), ('{"a": 1}', "x", datetime(2024, 1, 3)), ('{"a": [3]}', "y", datetime(2024, 1, 2))]
    records = spark.createDataFrame(rows, "element string, source_file string, uploaded_at timestamp").repartition(3)
    found = {(r.path, r.type): tuple(r)[2:] for r in schema_drift(records).collect()}
    assert found[("a[]", "integer")][:2] == (2, 2)
    assert found[("", "object")][:2] == (3, 2)
    first, last = found[("a", "array")][2:]
    assert (last - first).days == 1
