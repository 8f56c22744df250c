"""Source database bootstrap and the column-metadata table it keeps.

The metadata table is a catalog table whose data lives in numbered versions
(see :mod:`tillhub.sources.versions`). A refresh writes the next version and
then points the table at it, so readers switch atomically and never read a
folder that is being rewritten.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhub.operators import metadata as meta
from tillhub.sources.catalog import catalog_scan
from tillhub.sources.tables import create_database, load_csv_once, qualified, table_exists
from tillhub.sources.versions import read_latest, version_path, write_version

VERSIONS_PROPERTY = "tillhub.versions"


def live_metadata(spark: SparkSession, database: str, meta_table: str = meta.DEFAULT_META_TABLE) -> DataFrame:
    """Metadata rows describing every column of every table of ``database``
    except the metadata table itself, from the catalog."""
    return meta.describe(meta.filter_catalog(catalog_scan(spark, database), database, meta_table))


def _point_table_at(spark: SparkSession, name: str, location: str, versions_root: str, create: bool) -> None:
    if create:
        spark.sql(
            f"CREATE TABLE {name} USING parquet LOCATION '{location}' "
            f"TBLPROPERTIES ('{VERSIONS_PROPERTY}' = '{versions_root}')"
        )
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")


def init_metadata(
    spark: SparkSession,
    database: str,
    versions_root: str,
    run_ts: datetime,
    meta_table: str = meta.DEFAULT_META_TABLE,
    live: DataFrame | None = None,
) -> bool:
    """Create and fill the metadata table only if it does not exist yet.

    ``live`` holds the metadata rows to start from (pair and attributes, as
    :func:`meta.harvest` gives them); by default the database's own catalog
    is described. The existence test is by database and table name. Rows get
    created_at = updated_at = ``run_ts``, unless ``live`` has times of its own,
    as rows of an earlier metadata table do. Returns True if it created the table.
    """
    if table_exists(spark, database, meta_table):
        return False
    ts = F.lit(run_ts).cast("timestamp")
    source = live if live is not None else live_metadata(spark, database, meta_table)
    rows = source.select(
        *meta.PAIR, *meta.ATTRIBUTES, *[F.coalesce(c, ts).alias(c) if c in source.columns else ts.alias(c) for c in ("created_at", "updated_at")]
    )
    version = write_version(rows, versions_root)
    _point_table_at(spark, qualified(database, meta_table), version_path(versions_root, version), versions_root, True)
    return True


def refresh_metadata_table(
    spark: SparkSession,
    database: str,
    run_ts: datetime,
    meta_table: str = meta.DEFAULT_META_TABLE,
) -> int:
    """Upsert the database's live columns into its metadata table; return the new version."""
    name = qualified(database, meta_table)
    versions_root = metadata_versions_root(spark, database, meta_table)
    updated = meta.refresh(live_metadata(spark, database, meta_table), spark.table(name), run_ts)
    version = write_version(updated, versions_root)
    _point_table_at(spark, name, version_path(versions_root, version), versions_root, False)
    return version


def metadata_versions_root(spark: SparkSession, database: str, meta_table: str = meta.DEFAULT_META_TABLE) -> str:
    """Folder holding the metadata table's versions (kept in a table property)."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(database, meta_table)}").collect()}
    return props[VERSIONS_PROPERTY]


def read_metadata(spark: SparkSession, database: str, meta_table: str = meta.DEFAULT_META_TABLE) -> DataFrame:
    """The metadata table pinned to its current version (later refreshes do not change it)."""
    return read_latest(spark, metadata_versions_root(spark, database, meta_table))


def refresh_query_name(database: str, meta_table: str) -> str:
    return f"metadata_refresh_{database}_{meta_table}"


def schedule_metadata_refresh(
    spark: SparkSession,
    database: str,
    checkpoint: str,
    interval: str = "1 minute",
    meta_table: str = meta.DEFAULT_META_TABLE,
) -> StreamingQuery:
    """Refresh the metadata table every ``interval``; registered only once.

    A rate source ticks the trigger; each micro-batch re-reads the catalog and
    writes one new metadata version. If a refresh for this table is already
    active in the session, that query is returned instead of a second one.
    """
    name = refresh_query_name(database, meta_table)
    for q in spark.streams.active:
        if q.name == name:
            return q

    def tick(_batch: DataFrame, _batch_id: int) -> None:
        refresh_metadata_table(spark, database, datetime.now(timezone.utc), meta_table)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (
        ticks.writeStream.queryName(name)
        .foreachBatch(tick)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def bootstrap_source(
    spark: SparkSession,
    seed_csv: str,
    database: str,
    seed_table: str,
    work_root: str,
    run_ts: datetime,
    meta_table: str = meta.DEFAULT_META_TABLE,
    width: int = 255,
    schedule: bool = True,
) -> tuple[DataFrame, StreamingQuery | None]:
    """Load a seed CSV once, build the metadata if absent, start its refresh.

    Creates the database if absent; loads the seed CSV into a varchar(width)
    text table only if that table does not exist (a failed load drops the
    table again and re-raises, so nothing is left behind); creates the
    metadata table if absent; registers the periodic refresh once. Returns
    the metadata as read back right after the bootstrap, and the refresh query.
    """
    create_database(spark, database, f"{work_root.rstrip('/')}/{database}.db")
    load_csv_once(spark, seed_csv, database, seed_table, width)
    init_metadata(spark, database, f"{work_root.rstrip('/')}/{meta_table}", run_ts, meta_table)
    metadata = read_metadata(spark, database, meta_table)
    query = None
    if schedule:
        query = schedule_metadata_refresh(spark, database, f"{work_root.rstrip('/')}/_refresh_checkpoint", meta_table=meta_table)
    return metadata, query
