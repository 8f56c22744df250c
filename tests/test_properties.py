"""Property tests: operators equal a brute-force Python version on generated rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillhub.operators.grouping import attach_group_counts
from tillhub.operators.quality import key_checks

# Made-up keys for the tests, including near-duplicates that must stay apart.
KEYS = st.sampled_from(["a", "a ", "A", "b", "ü", "", None])
VALUES = st.sampled_from(["1", "2", "NA", None])
ROWS = st.lists(st.tuples(KEYS, VALUES, VALUES, VALUES), min_size=0, max_size=40)
SCHEMA = "customer_id string, age string, gender string, total_amount string"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS, share=st.sampled_from([0.01, 0.1, 0.5, 1.0]))
def test_salted_count_join_any_hot_share(spark, rows, share):
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter(tuple(r) for r in attach_group_counts(df, "customer_id", "n", hot_share=share).collect())
    counts = Counter(r[0] for r in rows if r[0] is not None)
    assert got == Counter(r + (counts[r[0]],) for r in rows if r[0] is not None)


@SETTINGS
@given(rows=ROWS)
def test_key_checks_are_brute_force(spark, rows):
    report = {(r["check_name"], r["column_name"]): r for r in key_checks(spark.createDataFrame(rows, SCHEMA), ["customer_id"]).collect()}
    keys = [r[0] for r in rows]
    nulls = sum(k is None for k in keys)
    distinct = len(set(keys))
    not_null = report[("not_null", "customer_id")]
    unique = report[("unique", "customer_id")]
    assert (not_null["violations"], not_null["passed"]) == (nulls, nulls == 0 and len(rows) > 0)
    assert (unique["violations"], unique["passed"]) == (len(rows) - distinct, len(rows) == distinct)
