"""Approximate profiles stay within their stated error of the exact figures."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhub.plans import sales as sales_jobs


def _sales(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/sales_rows.parquet")


def test_approx_distinct_within_five_percent(spark, tables_small):
    got = sales_jobs.run_approx_key_distinct(spark, tables_small).first()["approx_distinct"]
    exact = _sales(spark, tables_small).select(F.count_distinct("transaction_id")).first()[0]
    assert abs(got - exact) <= 0.05 * exact


def test_approx_profile(spark, tables_odd):
    sales = _sales(spark, tables_odd)
    rows = {r["column_name"]: r for r in sales_jobs.run_approx_column_profile(spark, tables_odd).collect()}
    assert set(rows) == set(sales.columns)
    n = sales.count()
    for c in sales.columns:
        exact = sales.select(F.count_distinct(c)).first()[0]
        assert rows[c]["row_count"] == n
        assert rows[c]["null_count"] == sales.where(F.col(c).isNull()).count()
        assert abs(rows[c]["approx_distinct"] - exact) <= 0.05 * exact


def test_top_customers_bounds(spark, tables_small):
    sales = _sales(spark, tables_small).where(F.col("customer_id").isNotNull())
    n = sales.count()
    exact = {r[0]: r[1] for r in sales.groupBy("customer_id").count().collect()}
    got = {r["customer_id"]: r["approx_count"] for r in sales_jobs.run_approx_top_customers(spark, tables_small).collect()}
    assert "CUST000000000" in got
    for cid, cnt in exact.items():
        if cnt >= 0.01 * n:
            assert cid in got
        if cnt < 0.005 * n:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - exact[cid]) <= 0.05 * exact[cid]


def test_quantiles_by_rank(spark, tables_small):
    sales = _sales(spark, tables_small).where(F.col("customer_id").isNotNull())
    counts = sorted(r[1] for r in sales.groupBy("customer_id").count().collect())
    n = len(counts)
    got = {r["quantile"]: r["value"] for r in sales_jobs.run_approx_transaction_count_quantiles(spark, tables_small).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        assert any(abs(r - q * n) <= 0.01 * n for r in ranks)
