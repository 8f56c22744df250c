"""Text tables of a source database in the Spark catalog.

A source table holds one ``varchar(width)`` column per CSV header. A value of
more characters, trailing spaces included, fails the load; the table created for that load is then dropped again, so a later
run does not mistake an empty table for a finished load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhub.sources.csv import read_csv_text


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database unless it exists."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    """Existence by database and table name; same-named tables elsewhere do not count."""
    return spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"{database}.{table}")


def create_text_table(
    spark: SparkSession,
    database: str,
    table: str,
    columns: Sequence[str],
    width: int = 255,
) -> None:
    """Create a Parquet table with one ``varchar(width)`` column per name."""
    cols = ", ".join(f"`{c}` VARCHAR({int(width)})" for c in columns)
    spark.sql(f"CREATE TABLE {qualified(database, table)} ({cols}) USING parquet")


def append_by_name(df: DataFrame, database: str, table: str) -> None:
    """Insert rows into a table, matching columns by name."""
    spark = df.sparkSession
    target = spark.table(qualified(database, table)).columns
    df.select([F.col(f"`{c}`") for c in target]).write.insertInto(qualified(database, table))


def _within(column: str, width: int) -> Column:
    """The column as text; a longer value is an error, where Spark's own check
    would cut trailing spaces."""
    text = F.col(f"`{column}`").cast("string")
    error = F.raise_error(F.lit(f"a value of {column} is longer than {width} characters"))
    return F.when(F.char_length(text) > width, error.cast("string")).otherwise(text).alias(column)


def load_text_table(df: DataFrame, database: str, table: str, width: int = 255) -> None:
    """Create ``database.table`` as text columns and load ``df`` into it.

    If the load fails (for instance a value longer than ``width``
    characters) the table just created is dropped and the error re-raised.
    """
    spark = df.sparkSession
    create_database(spark, database)
    create_text_table(spark, database, table, df.columns, width)
    try:
        append_by_name(df.select([_within(c, width) for c in df.columns]), database, table)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
        raise


def load_csv_once(spark: SparkSession, csv_path: str, database: str, table: str, width: int = 255, multiline: bool = True) -> bool:
    """Create and load a seed table from a CSV only if it does not exist yet.

    The CSV's original text is stored (empty fields as NULL; no token or type
    conversion). Without line breaks in values, ``multiline=False`` lets many
    tasks read one file. Returns True when this call loaded the table.
    """
    if table_exists(spark, database, table):
        return False
    load_text_table(read_csv_text(spark, csv_path, multiline=multiline), database, table, width)
    return True


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A whole catalog table."""
    return spark.table(qualified(database, table))
