"""Laws that hold for any records: the split is a partition, dedup is idempotent and order-free."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakegate.operators import dedup
from lakegate.operators.validate import validate_feedback
from lakegate.operators.quality import score
from tests.records import feedback

texts = st.one_of(st.none(), st.text(alphabet=string.ascii_letters + string.digits + " \t +.-", max_size=6))
rows = st.lists(st.tuples(texts, texts, texts), min_size=0, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_split_is_a_partition(spark, data):
    checked = validate_feedback(feedback(spark, data))
    valid = checked.filter("reject_reason IS NULL").count()
    invalid = checked.filter("reject_reason IS NOT NULL").count()
    assert valid + invalid == len(data)
    s = spark.range(1).select(score(F.lit(valid), F.lit(invalid)).alias("s")).first()["s"]
    assert 0.0 <= s <= 100.0


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", "c"]), st.integers(1, 5)), max_size=30),
       st.integers(1, 6))
def test_dedup_idempotent_and_partition_free(spark, data, parts):
    df = spark.createDataFrame(
        [("f", i + 1, None, k, t, r) for i, (k, t, r) in enumerate(data)],
        "source_file string, record_pos int, uploaded_at timestamp, customer_key long, Feedback string, Rating int",
    )
    once = dedup.first_arrival(df, ["customer_key", "Feedback"])
    twice = dedup.first_arrival(once, ["customer_key", "Feedback"])
    shuffled = dedup.first_arrival(df.repartition(parts), ["customer_key", "Feedback"])
    a, b, c = (sorted(map(tuple, x.collect())) for x in (once, twice, shuffled))
    assert a == b == c
    # The survivor of each key is its first record.
    for r in once.collect():
        firsts = [i + 1 for i, (k, t, _) in enumerate(data) if k == r["customer_key"] and t == r["Feedback"]]
        assert r["record_pos"] == min(firsts)
