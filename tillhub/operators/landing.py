"""Landing-zone checks: copy-job reconciliation and varchar overflow."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhub.functions.text import char_length


def reconcile_landings(landed_files: DataFrame, sales: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per file in the landing log or in the landed rows: reported vs actual rows.

    landings = log rows of the file; reported = row_count of its latest landing;
    actual = landed rows naming the file. status is 'unlogged' (no log row),
    'unreported' (NULL count), 'match' or 'mismatch'.
    """
    log = landed_files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("landings"),
        F.max_by("row_count", "landed_at").alias("reported"),
    )
    actual = sales.groupBy(F.col(file_col).alias("file_name")).agg(F.count(F.lit(1)).alias("actual"))
    joined = log.join(actual, "file_name", "full_outer")
    landings = F.coalesce(F.col("landings"), F.lit(0)).cast("bigint")
    rows = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    status = (
        F.when(landings == 0, "unlogged")
        .when(F.col("reported").isNull(), "unreported")
        .when(F.col("reported") == rows, "match")
        .otherwise("mismatch")
    )
    return joined.select(
        "file_name",
        landings.alias("landings"),
        F.col("reported").cast("bigint").alias("reported"),
        rows.alias("actual"),
        status.alias("status"),
    )


def utc_date(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def landing_lag(sales: DataFrame, landed_files: DataFrame, late_after_days: int = 1, file_col: str = "source_file") -> DataFrame:
    """Per first-landing day of the files: rows, late rows and the longest lag.

    A row is late when its file first landed more than ``late_after_days``
    days after its sale day; rows whose sale day is not a date count as rows
    but never as late. Rows of files missing from the landing log fall under
    a NULL landing day.
    """
    first = landed_files.groupBy("file_name").agg(utc_date(F.min("landed_at")).alias("landing_day"))
    # Rows are first folded to (file, sale day) counts on the map side, so the
    # join moves one row per file and day, however many rows a file holds.
    per_day = sales.groupBy(
        F.col(file_col).alias("file_name"), F.col("sale_date").try_cast("date").alias("sale_day")
    ).agg(F.count(F.lit(1)).alias("n"))
    lag = F.datediff(F.col("landing_day"), F.col("sale_day"))
    joined = per_day.join(first, "file_name", "left")
    return joined.groupBy("landing_day").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(lag > late_after_days, F.col("n")).otherwise(0)).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def varchar_overflow(tables: Mapping[str, DataFrame], width: int = 255) -> DataFrame | None:
    """Per (table, text column) with values longer than ``width`` characters.

    long_values = such values, repeats included; max_length = longest value
    (Unicode code points). Each table is scanned once.
    """
    parts = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        cells = df.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), char_length(F.col(f"`{c}`")).alias("len"))
                        for c in text_cols
                    ]
                )
            )
        ).where(F.col("len") > width)
        parts.append(
            cells.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("long_values"), F.max("len").cast("int").alias("max_length"))
            .select(F.lit(name).alias("table_name"), "column_name", "long_values", "max_length")
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
