"""Key-column quality checks: not-null and uniqueness, in one scan.

All figures for all checked columns come from a single aggregation, so a
suite of checks reads its input once. A NULL counts as one distinct value in
the uniqueness check (one NULL passes, two fail). An empty table fails the
not-null check with 0 violations and passes the uniqueness check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"


class QualityCheckFailed(AssertionError):
    """Raised by :func:`quality_suite` with ``on_failure="raise"``."""


def _null_count(c: Column) -> Column:
    return F.count_if(c.isNull())


def _distinct_with_null(c: Column) -> Column:
    # Wrapping in a struct makes NULL one more distinct value; a bare
    # count(DISTINCT c) would skip it.
    return F.count_distinct(F.struct(c))


def column_figures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: column_name, row_count, null_count, distinct_count."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, name in enumerate(columns):
        c = F.col(f"`{name}`")
        aggs.append(_null_count(c).alias(f"n{i}"))
        aggs.append(_distinct_with_null(c).alias(f"d{i}"))
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("row_count"),
            F.col(f"n{i}").alias("null_count"),
            F.col(f"d{i}").alias("distinct_count"),
        )
        for i, name in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*entries)))


def key_metrics(df: DataFrame, column: str) -> DataFrame:
    """Row count, null count and distinct count (NULL as one value) of a key."""
    return column_figures(df, [column]).select("row_count", "null_count", "distinct_count")


def _report(figures: DataFrame, checks: Sequence[str]) -> DataFrame:
    entries = []
    for check in checks:
        if check == NOT_NULL:
            violations = F.col("null_count")
            passed = (violations == 0) & (F.col("row_count") > 0)
        else:
            violations = F.col("row_count") - F.col("distinct_count")
            passed = violations == 0
        entries.append(
            F.struct(
                F.lit(check).alias("check_name"),
                F.col("column_name"),
                F.col("row_count"),
                violations.cast("bigint").alias("violations"),
                passed.alias("passed"),
            )
        )
    return figures.select(F.inline(F.array(*entries)))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: check_name, column_name, row_count, violations, passed.

    Only NULLs are counted, so no task holds values, however many there are.
    """
    one = df.agg(F.count(F.lit(1)).alias("row_count"), *[_null_count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), "row_count", F.col(f"n{i}").alias("null_count")) for i, c in enumerate(columns)]
    return _report(one.select(F.inline(F.array(*entries))), [NOT_NULL])


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, each checked alone: violations = rows - distinct values."""
    return _report(column_figures(df, columns), [UNIQUE])


def key_checks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Not-null and uniqueness rows for every listed column, from one scan."""
    return _report(column_figures(df, columns), [NOT_NULL, UNIQUE])


def quality_suite(df: DataFrame, columns: Sequence[str], on_failure: str = "continue") -> DataFrame:
    """Not-null and uniqueness checks for every listed column, with verdicts.

    Columns the frame lacks get both checks with status ``error`` and NULL
    figures. ``verdict`` is the same on every row: ``error`` if any check
    errored, else ``failed`` if any failed, else ``passed``. All checks are
    always reported. The figures of every column come from one aggregation
    row; statuses and the verdict are expressions on that row, so the whole
    report is one scan and one small final aggregation. With
    ``on_failure="raise"`` the (small) report is evaluated and
    :class:`QualityCheckFailed` is raised unless it passed.
    """
    if not columns:
        raise ValueError("quality_suite needs at least one column to check")
    present = [c for c in columns if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, name in enumerate(present):
        c = F.col(f"`{name}`")
        aggs += [_null_count(c).alias(f"n{i}"), _distinct_with_null(c).alias(f"d{i}")]
    one = df.agg(*aggs)

    null_bigint = F.lit(None).cast("bigint")
    entries = []
    figures = {name: i for i, name in enumerate(present)}
    for name in columns:
        for check in (NOT_NULL, UNIQUE):
            if name not in figures:
                entries.append((check, name, null_bigint, null_bigint, F.lit("error")))
                continue
            i = figures[name]
            if check == NOT_NULL:
                violations = F.col(f"n{i}")
                passed = (violations == 0) & (F.col("row_count") > 0)
            else:
                violations = F.col("row_count") - F.col(f"d{i}")
                passed = violations == 0
            status = F.when(passed, F.lit("passed")).otherwise(F.lit("failed"))
            entries.append((check, name, F.col("row_count"), violations.cast("bigint"), status))
    statuses = [e[4] for e in entries]
    any_error = F.lit(any(name not in figures for name in columns))
    any_failed = F.array_contains(F.array(*statuses), "failed") if statuses else F.lit(False)
    verdict = F.when(any_error, "error").when(any_failed, "failed").otherwise("passed")
    report = one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(check).alias("check_name"),
                        F.lit(name).alias("column_name"),
                        rows.alias("row_count"),
                        violations.alias("violations"),
                        status.alias("status"),
                        verdict.alias("verdict"),
                    )
                    for check, name, rows, violations, status in entries
                ]
            )
        )
    )
    if on_failure == "raise":
        require_passed(report)
    return report


def require_passed(report: DataFrame) -> None:
    """Raise :class:`QualityCheckFailed` unless every check of the report passed."""
    bad = [f"{r['check_name']}({r['column_name']})={r['status']}" for r in report.where("status <> 'passed'").collect()]
    if bad:
        raise QualityCheckFailed("quality checks did not pass: " + ", ".join(bad))
