"""Plan properties: no Python UDFs, no Cartesian products, one scan per report."""

from __future__ import annotations

import pytest

from tillhub.plans import metadata as meta_jobs
from tillhub.plans import sales as sales_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
LAZY_JOBS = [
    getattr(m, n)
    for m in (sales_jobs, meta_jobs)
    for n in dir(m)
    if n.startswith("run_") and n not in ("run_quarantine_bad_keys", "run_transaction_upsert", "run_customer_rank")
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_product(spark, tables_small, job):
    plan = _plan(job(spark, tables_small))
    assert not any(word in plan for word in FORBIDDEN), plan


def test_quality_suite_scans_input_once(spark, tables_small):
    plan = _plan(sales_jobs.run_quality_suite(spark, tables_small))
    assert plan.count("FileScan parquet") == 1, plan


def test_flagship_reads_only_needed_columns(spark, tables_small):
    df = sales_jobs.run_customer_transactions(spark, tables_small)
    plan = _plan(df)
    assert "remarks" not in plan and "product_category" not in plan
    assert "IsNotNull(customer_id)" in plan


def test_flagship_salts_hot_keys_with_a_bounded_broadcast(spark, tables_small):
    plan = _plan(sales_jobs.run_customer_transactions(spark, tables_small))
    assert "xxhash64" in plan
    assert "BroadcastExchange" in plan


def test_command_line_runs_a_report(spark, tables_small, work_dir):
    from tillhub.__main__ import main, report_jobs

    assert "customer_transactions" in report_jobs()
    assert main(["report", "count_by_key", "--tables", tables_small, "--out", f"{work_dir}/out"]) == 0
    assert spark.read.parquet(f"{work_dir}/out").count() == sales_jobs.run_count_by_key(spark, tables_small).count()
