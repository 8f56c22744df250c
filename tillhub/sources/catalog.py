"""Catalog column listings of a Spark database.

The session catalog has no ``information_schema``; this builds the same
listing from the catalog API. It is metadata (one row per column of each
table), never table data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("column_type", T.StringType()),
        T.StructField("character_maximum_length", T.LongType()),
        T.StructField("is_nullable", T.StringType()),
        T.StructField("column_default", T.StringType()),
        T.StructField("column_key", T.StringType()),
    ]
)

# Field metadata keys under which Spark keeps a declared char/varchar type and
# a column default.
VARCHAR_KEY = "__CHAR_VARCHAR_TYPE_STRING"
DEFAULT_KEY = "CURRENT_DEFAULT"


def _column_type(field: T.StructField) -> tuple[str, int | None]:
    declared = field.metadata.get(VARCHAR_KEY)
    if declared:
        length = int(declared[declared.index("(") + 1 : declared.index(")")])
        return declared.lower(), length
    return field.dataType.simpleString().lower(), None


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the permanent tables of one database (temporary views excluded)."""
    return [
        t.name
        for t in spark.catalog.listTables(database)
        if not t.isTemporary and t.namespace and list(t.namespace)[-1] == database
    ]


def catalog_scan(spark: SparkSession, database: str) -> DataFrame:
    """One listing row per column of every table in ``database``.

    Parquet tables carry no NOT NULL, keys or lengths, so columns list as
    nullable with an empty key; a declared ``varchar(n)`` lists with length n.
    """
    rows = []
    for table in sorted(list_tables(spark, database)):
        schema = spark.table(f"`{database}`.`{table}`").schema
        for pos, field in enumerate(schema.fields, start=1):
            col_type, length = _column_type(field)
            rows.append(
                (
                    database,
                    table,
                    field.name,
                    pos,
                    col_type,
                    length,
                    "YES" if field.nullable else "NO",
                    field.metadata.get(DEFAULT_KEY),
                    "",
                )
            )
    return spark.createDataFrame(rows, LISTING_SCHEMA)
