"""Column profiles of landed text tables: nulls, distinct values, tokens.

Per-column figures are computed in one pass over the table, then turned into
one row per column. Where a figure needs a shuffle per value (exact distinct
counts, token counts), the table is unpivoted to (column, value) pairs and
aggregated with map-side combining, so a frequent value costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhub.functions.nulls import NULL_TOKENS
from tillhub.operators.grouping import count_by_key

# Relative standard deviation asked of the HyperLogLog++ distinct estimates.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every cell of the listed columns."""
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in columns
    ]
    return df.select(F.inline(F.array(*cells)))


def column_null_counts(df: DataFrame) -> DataFrame:
    """Per column: row_count (all rows) and null_count (true NULLs only)."""
    cols = df.columns
    one = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("row_count"), F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*entries)))


def _of_every_column(df: DataFrame, figures: DataFrame) -> DataFrame:
    """The figures of each column of df, 0 for columns without cells."""
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, df.columns))).alias("column_name"))
    found = names.join(figures, "column_name", "left")
    return found.select("column_name", *(F.coalesce(c, F.lit(0).cast(t)).alias(c) for c, t in figures.dtypes if c != "column_name"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Per column: exact number of distinct values, plus one if any NULL."""
    values = _unpivot(df, df.columns).distinct()
    return _of_every_column(df, values.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))


def approx_distinct(df: DataFrame, column: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: column_name, approx_distinct (non-null values, HyperLogLog++)."""
    return df.agg(F.approx_count_distinct(F.col(f"`{column}`"), rsd).cast("double").alias("approx_distinct")).select(
        F.lit(column).alias("column_name"), "approx_distinct"
    )


def approx_profile(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per column: exact row and null counts, estimated distinct non-null values.

    The table is unpivoted to (column, value) cells and aggregated per column,
    so each task keeps one HyperLogLog++ sketch per column and only sketches
    are shuffled.
    """
    cells = _unpivot(df, df.columns)
    return _of_every_column(df, cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"),
    ))


def null_token_census(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Per (column, token): rows holding exactly that token or the empty string.

    Only cells that are tokens leave the scan, so the shuffle is as small as
    the dirt in the table.
    """
    cells = _unpivot(df, df.columns).where(F.col("value").isin(["", *tokens]))
    return cells.groupBy("column_name", F.col("value").alias("token")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the rows with a non-null key.

    Counts come from one partially aggregated shuffle and are exact, so the
    reported ``approx_count`` carries no estimation error. At most ``1/share``
    keys can qualify.
    """
    counts = count_by_key(df.select(key).where(F.col(key).isNotNull()), key, "n")
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        key, F.col("n").cast("double").alias("approx_count")
    )


def count_quantiles(
    df: DataFrame,
    key: str,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of the rows-per-key distribution (NULL key excluded).

    ``percentile_approx`` keeps a mergeable sketch per task, so only sketches
    cross the network; each value is an actual per-key count.
    """
    counts = count_by_key(df.select(key).where(F.col(key).isNotNull()), key, "n")
    qs = [float(q) for q in quantiles]
    one = counts.agg(F.percentile_approx("n", qs, accuracy).alias("values"))
    return one.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                F.transform("values", lambda v: v.cast("double")).alias("value"),
            )
        )
    )
