"""Customer transform, counts and ranking on small hand-made rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tillhub.operators.grouping import attach_group_counts

SCHEMA = "customer_id string, age string, gender string, total_amount string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_salted_join_equals_brute_force_with_hot_keys(spark):
    # One key holds a third of the rows; the low share forces the salted path for several keys.
    rows = [("hot", str(i % 7), "F", str(i)) for i in range(300)]
    rows += [(f"k{i % 40}", str(i), "M", "1") for i in range(600)]
    rows += [(None, "0", "F", "0")] * 5 + [("hot", "1", "F", "1")] * 20
    df = _rows(spark, rows)
    got = attach_group_counts(df, "customer_id", "n", hot_share=0.01)
    counts = Counter(r[0] for r in rows if r[0] is not None)
    expected = Counter(tuple(r) + (counts[r[0]],) for r in rows if r[0] is not None)
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_salted_left_join_equals_brute_force(spark):
    from tillhub.operators.grouping import salted_join

    # Made-up rows for the test: one file holds a third of the rows, one file is
    # missing from the lookup, and some rows have no file at all.
    rows = [(f"r{i}", "hot.csv") for i in range(300)]
    rows += [(f"s{i}", f"f{i % 30}.csv") for i in range(550)]
    rows += [(f"u{i}", "unlogged.csv") for i in range(20)] + [("n1", None), ("n2", None)]
    lookup = [("hot.csv", "2024-01-01")] + [(f"f{i}.csv", f"2024-02-{i % 28 + 1:02d}") for i in range(30)]
    df = spark.createDataFrame(rows, "id string, source_file string")
    lk = spark.createDataFrame(lookup, "source_file string, landed string")
    got = Counter(tuple(r) for r in salted_join(df, lk, "source_file", "left", hot_share=0.05).collect())
    table = dict(lookup)
    assert got == Counter((i, f, table.get(f)) for i, f in rows)
    inner = Counter(tuple(r) for r in salted_join(df, lk, "source_file", "inner", hot_share=0.05).collect())
    assert inner == Counter((i, f, table[f]) for i, f in rows if f in table)


def test_number_rows_matches_python_sort(spark):
    import random

    from tillhub.operators.grouping import number_rows

    rng = random.Random(3)
    # Made-up rows for the test: many ties and some NULL ids.
    rows = [(rng.choice([None, *[f"k{i}" for i in range(500)]]), rng.randint(1, 20)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "k string, n int").repartition(7)
    got = [(r["position"], r["k"], r["n"]) for r in number_rows(df, [F.col("n").desc(), F.col("k").asc_nulls_last()]).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert sorted(got, key=lambda r: r[0]) == [(i + 1, k, n) for i, (k, n) in enumerate(expected)]
