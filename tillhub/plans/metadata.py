"""Jobs over polled catalog listings and the stored column-metadata table.

``column_listings`` holds every poll of the source server's catalog;
``column_meta_store`` is the metadata table as earlier runs left it. The live
listing is the latest poll of the ``shop`` database without the metadata
table itself.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhub.operators import metadata as meta
from tillhub.operators.candidates import candidate_keys
from tillhub.session import read_table

# Run time stamped on refreshed rows by the jobs below.
RUN_TS = datetime(2025, 2, 1, tzinfo=timezone.utc)
RUN_TS_SQL = "TIMESTAMPTZ '2025-02-01 00:00:00+00'"


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "column_listings")


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "column_meta_store")


def _live_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return meta.harvest(_listings(spark, tables_dir))


# Building blocks of the SQL statements of the results below.
_LIVE = """
live AS (
  SELECT DISTINCT * FROM column_listings
  WHERE listed_at = (SELECT MAX(listed_at) FROM column_listings)
    AND table_schema = 'shop' AND table_name <> 'column_meta'
)"""
_LIVE_META = (
    _LIVE
    + """,
live_meta AS (
  SELECT table_name, column_name,
         regexp_extract(column_type, '^([a-z0-9_]+)', 1) AS data_type,
         COALESCE(TRY_CAST(character_maximum_length AS INTEGER),
                  TRY_CAST(NULLIF(regexp_extract(column_type, '^[a-z0-9_]+[(]([0-9]+)[)]$', 1), '') AS INTEGER))
           AS data_length,
         COALESCE(is_nullable = 'YES', false) AS nullable,
         column_default AS default_value,
         COALESCE(column_key = 'PRI', false) AS is_primary_key,
         COALESCE(column_key = 'UNI', false) AS is_unique
  FROM live
  QUALIFY ROW_NUMBER() OVER (PARTITION BY table_name, column_name
                             ORDER BY data_type DESC NULLS LAST, data_length DESC NULLS LAST, nullable DESC NULLS LAST, default_value DESC NULLS LAST, is_primary_key DESC NULLS LAST, is_unique DESC NULLS LAST) = 1
)"""
)
_ATTRS = "data_type, data_length, nullable, default_value, is_primary_key, is_unique"


def run_filter_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows of the shop database without the metadata table."""
    return meta.filter_catalog(_listings(spark, tables_dir))


FILTER_CATALOG_SQL = "SELECT * FROM column_listings WHERE table_schema = 'shop' AND table_name <> 'column_meta'"


def run_constraint_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """nullable / primary-key / unique flags for every listing row."""
    return meta.constraint_flags(_listings(spark, tables_dir))


CONSTRAINT_FLAGS_SQL = """
SELECT listed_at, table_schema, table_name, column_name,
       COALESCE(is_nullable = 'YES', false) AS nullable,
       COALESCE(column_key = 'PRI', false) AS is_primary_key,
       COALESCE(column_key = 'UNI', false) AS is_unique
FROM column_listings
"""


def run_split_column_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct column type split into name and length."""
    return meta.split_column_type(_listings(spark, tables_dir))


SPLIT_COLUMN_TYPE_SQL = """
SELECT column_type, regexp_extract(column_type, '^([a-z0-9_]+)', 1) AS data_type,
       TRY_CAST(NULLIF(regexp_extract(column_type, '^[a-z0-9_]+[(]([0-9]+)[)]$', 1), '') AS INTEGER) AS data_length
FROM (SELECT DISTINCT column_type FROM column_listings) t
"""


def run_known_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live tables that already have stored metadata."""
    return meta.known_tables(meta.live_listing(_listings(spark, tables_dir)), _stored(spark, tables_dir))


KNOWN_TABLES_SQL = f"""
WITH {_LIVE}
SELECT DISTINCT table_name FROM live
WHERE table_name IN (SELECT table_name FROM column_meta_store)
"""


def run_new_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live tables without stored metadata."""
    return meta.new_tables(meta.live_listing(_listings(spark, tables_dir)), _stored(spark, tables_dir))


NEW_TABLES_SQL = f"""
WITH {_LIVE}
SELECT DISTINCT table_name FROM live
WHERE table_name NOT IN (SELECT table_name FROM column_meta_store)
"""


def run_first_column_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table of the latest poll (all schemas), its first column."""
    return meta.first_column_per_table(_listings(spark, tables_dir))


FIRST_COLUMN_PER_TABLE_SQL = """
WITH latest AS (
  SELECT DISTINCT * FROM column_listings WHERE listed_at = (SELECT MAX(listed_at) FROM column_listings)
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY table_schema, table_name
                               ORDER BY ordinal_position, column_name) AS rn
  FROM latest
)
SELECT table_schema, table_name, column_name, column_type, character_maximum_length,
       is_nullable, column_default, column_key
FROM ranked WHERE rn = 1
"""


def run_metadata_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata rows for every live source column."""
    return _live_meta(spark, tables_dir)


METADATA_HARVEST_SQL = f"WITH {_LIVE_META} SELECT * FROM live_meta"


def run_metadata_insert_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows for live columns the stored metadata lacks, stamped with the run time."""
    return meta.insert_new(_live_meta(spark, tables_dir), _stored(spark, tables_dir), RUN_TS)


METADATA_INSERT_NEW_SQL = f"""
WITH {_LIVE_META}
SELECT l.*, {RUN_TS_SQL} AS created_at, {RUN_TS_SQL} AS updated_at
FROM live_meta l ANTI JOIN column_meta_store s USING (table_name, column_name)
"""


def run_metadata_update_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of live columns rewritten with live attributes."""
    return meta.update_known(_live_meta(spark, tables_dir), _stored(spark, tables_dir), RUN_TS)


_UPDATED = f"""
SELECT l.table_name, l.column_name, {", ".join("l." + a for a in _ATTRS.split(", "))},
       s.created_at, {RUN_TS_SQL} AS updated_at
FROM live_meta l
JOIN (SELECT table_name, column_name, MIN(created_at) AS created_at
      FROM column_meta_store GROUP BY table_name, column_name) s
  USING (table_name, column_name)
"""
METADATA_UPDATE_KNOWN_SQL = f"WITH {_LIVE_META} {_UPDATED}"


def run_metadata_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored metadata upserted with the live listing; nothing deleted."""
    return meta.refresh(_live_meta(spark, tables_dir), _stored(spark, tables_dir), RUN_TS)


METADATA_REFRESH_SQL = f"""
WITH {_LIVE_META}
{_UPDATED}
UNION ALL
SELECT l.*, {RUN_TS_SQL}, {RUN_TS_SQL}
FROM live_meta l ANTI JOIN column_meta_store s USING (table_name, column_name)
UNION ALL
SELECT s.* FROM column_meta_store s ANTI JOIN live_meta l USING (table_name, column_name)
"""


def run_metadata_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metadata table after applying every poll in time order."""
    return meta.history_replay(_listings(spark, tables_dir), _stored(spark, tables_dir))


METADATA_HISTORY_REPLAY_SQL = f"""
WITH polls AS (
  SELECT listed_at, table_name, column_name,
         regexp_extract(column_type, '^([a-z0-9_]+)', 1) AS data_type,
         COALESCE(TRY_CAST(character_maximum_length AS INTEGER),
                  TRY_CAST(NULLIF(regexp_extract(column_type, '^[a-z0-9_]+[(]([0-9]+)[)]$', 1), '') AS INTEGER))
           AS data_length,
         COALESCE(is_nullable = 'YES', false) AS nullable,
         column_default AS default_value,
         COALESCE(column_key = 'PRI', false) AS is_primary_key,
         COALESCE(column_key = 'UNI', false) AS is_unique
  FROM column_listings WHERE table_schema = 'shop' AND table_name <> 'column_meta'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY listed_at, table_name, column_name
                             ORDER BY data_type DESC NULLS LAST, data_length DESC NULLS LAST, nullable DESC NULLS LAST, default_value DESC NULLS LAST, is_primary_key DESC NULLS LAST, is_unique DESC NULLS LAST) = 1
), seen AS (
  SELECT table_name, column_name, MIN(listed_at) AS first_seen, MAX(listed_at) AS last_seen
  FROM polls GROUP BY table_name, column_name
), latest AS (
  SELECT p.* FROM polls p JOIN seen s USING (table_name, column_name) WHERE p.listed_at = s.last_seen
), first_stored AS (
  SELECT table_name, column_name, MIN(created_at) AS s_created FROM column_meta_store GROUP BY 1, 2
)
SELECT l.table_name, l.column_name, {", ".join("l." + a for a in _ATTRS.split(", "))},
       COALESCE(f.s_created, s.first_seen) AS created_at, s.last_seen AS updated_at
FROM latest l JOIN seen s USING (table_name, column_name)
LEFT JOIN first_stored f USING (table_name, column_name)
UNION ALL
SELECT m.* FROM column_meta_store m ANTI JOIN seen s USING (table_name, column_name)
"""


def run_metadata_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """added / removed / changed / unchanged per live or stored column."""
    return meta.drift_report(_live_meta(spark, tables_dir), _stored(spark, tables_dir))


METADATA_DRIFT_REPORT_SQL = f"""
WITH {_LIVE_META},
j AS (
  SELECT COALESCE(s.table_name, l.table_name) AS table_name,
         COALESCE(s.column_name, l.column_name) AS column_name,
         CASE WHEN s.table_name IS NULL THEN 3
              WHEN l.table_name IS NULL THEN 2
              WHEN s.data_type IS DISTINCT FROM l.data_type OR s.data_length IS DISTINCT FROM l.data_length
                OR s.nullable IS DISTINCT FROM l.nullable OR s.default_value IS DISTINCT FROM l.default_value
                OR s.is_primary_key IS DISTINCT FROM l.is_primary_key OR s.is_unique IS DISTINCT FROM l.is_unique
              THEN 1 ELSE 0 END AS code
  FROM column_meta_store s FULL OUTER JOIN live_meta l
    ON s.table_name = l.table_name AND s.column_name = l.column_name
)
SELECT table_name, column_name,
       CASE MAX(code) WHEN 3 THEN 'added' WHEN 2 THEN 'removed' WHEN 1 THEN 'changed' ELSE 'unchanged' END
         AS status
FROM j GROUP BY table_name, column_name
"""


def run_metadata_duplicate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs the stored metadata describes more than once."""
    return meta.duplicate_entries(_stored(spark, tables_dir))


METADATA_DUPLICATE_ENTRIES_SQL = f"""
SELECT table_name, column_name, COUNT(*) AS entries,
       COUNT(DISTINCT ROW(table_name, column_name, {_ATTRS}, created_at, updated_at)) AS variants
FROM column_meta_store GROUP BY table_name, column_name HAVING COUNT(*) > 1
"""


def run_metadata_stale_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tables the live source no longer has."""
    return meta.stale_tables(meta.live_listing(_listings(spark, tables_dir)), _stored(spark, tables_dir))


METADATA_STALE_TABLES_SQL = f"""
WITH {_LIVE}
SELECT table_name, COUNT(*) AS rows_stored, MAX(updated_at) AS last_updated_at
FROM column_meta_store WHERE table_name NOT IN (SELECT table_name FROM live)
GROUP BY table_name
"""


def run_metadata_refresh_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs a refresh with the live listing would insert, update or keep stale."""
    return meta.refresh_summary(_live_meta(spark, tables_dir), _stored(spark, tables_dir))


METADATA_REFRESH_SUMMARY_SQL = f"""
WITH d AS ({METADATA_DRIFT_REPORT_SQL})
SELECT CASE status WHEN 'added' THEN 'insert' WHEN 'changed' THEN 'update_changed'
                   WHEN 'unchanged' THEN 'update_unchanged' ELSE 'keep_stale' END AS action,
       COUNT(*) AS pairs
FROM d GROUP BY 1
"""


KEYED_TABLES = ("sales_rows", "landed_files", "customer_profiles", "column_listings", "column_meta_store")


def run_candidate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest column sets that identify a row of each landed or source table,
    as none of them declares a key."""
    keys = [(name, ",".join(key), len(key)) for name in KEYED_TABLES for key in candidate_keys(read_table(spark, tables_dir, name))]
    return spark.createDataFrame(keys, "table_name string, key_columns string, width int")
