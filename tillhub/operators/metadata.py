"""Column-metadata table maintenance from catalog column listings.

A *listing* has the shape of a catalog column listing (``table_schema``,
``table_name``, ``column_name``, ``ordinal_position``, ``column_type``,
``character_maximum_length``, ``is_nullable``, ``column_default``,
``column_key``), optionally with the poll time ``listed_at``. The *metadata
table* describes each (table_name, column_name) of one source database with
the ten columns of :data:`META_COLUMNS`.

Every maintenance step is a set operation (semi/anti/outer joins and
aggregations over whole listings), never a per-table loop, so a refresh costs
a handful of shuffles however many tables the source holds. Nothing here ever
deletes a stored row for a table that disappeared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhub.functions.coltypes import type_length, type_name

PAIR = ["table_name", "column_name"]
ATTRIBUTES = ["data_type", "data_length", "nullable", "default_value", "is_primary_key", "is_unique"]
META_COLUMNS = PAIR + ATTRIBUTES + ["created_at", "updated_at"]
META_SCHEMA = (
    "table_name string, column_name string, data_type string, data_length int, "
    "nullable boolean, default_value string, is_primary_key boolean, is_unique boolean, "
    "created_at timestamp, updated_at timestamp"
)
LISTING_ATTRIBUTES = [
    "column_type",
    "character_maximum_length",
    "is_nullable",
    "column_default",
    "column_key",
]

DEFAULT_SCHEMA = "shop"
DEFAULT_META_TABLE = "column_meta"


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


# --- listing filters ---------------------------------------------------------


def latest_poll(listings: DataFrame) -> DataFrame:
    """The listing rows of the most recent poll (greatest ``listed_at``)."""
    newest = listings.agg(F.max("listed_at")).scalar()
    return listings.where(F.col("listed_at") == newest)


def filter_catalog(listing: DataFrame, schema: str = DEFAULT_SCHEMA, meta_table: str = DEFAULT_META_TABLE) -> DataFrame:
    """Rows of one schema's tables, except the metadata table itself.

    Comparisons are exact and case-sensitive; repeated rows stay repeated.
    """
    return listing.where((F.col("table_schema") == schema) & (F.col("table_name") != meta_table))


def live_listing(listings: DataFrame, schema: str = DEFAULT_SCHEMA, meta_table: str = DEFAULT_META_TABLE) -> DataFrame:
    """Latest poll of one schema, metadata table excluded, repeats removed."""
    return filter_catalog(latest_poll(listings), schema, meta_table).dropDuplicates()


# --- per-column attributes ---------------------------------------------------


def constraint_flags(listing: DataFrame) -> DataFrame:
    """nullable / is_primary_key / is_unique from YES, PRI and UNI (NULL -> false)."""
    keep = [c for c in ("listed_at", "table_schema", "table_name", "column_name") if c in listing.columns]
    return listing.select(
        *keep,
        _flag(F.col("is_nullable") == "YES").alias("nullable"),
        _flag(F.col("column_key") == "PRI").alias("is_primary_key"),
        _flag(F.col("column_key") == "UNI").alias("is_unique"),
    )


def split_column_type(listing: DataFrame) -> DataFrame:
    """Distinct column types split into data_type and data_length."""
    types = listing.select("column_type").distinct()
    return types.select(
        "column_type",
        type_name(F.col("column_type")).alias("data_type"),
        type_length(F.col("column_type")).alias("data_length"),
    )


def attribute_columns(listing: DataFrame) -> list[Column]:
    """The six metadata attributes of a listing row."""
    return [
        type_name(F.col("column_type")).alias("data_type"),
        F.coalesce(F.col("character_maximum_length").try_cast("int"), type_length(F.col("column_type"))).alias(
            "data_length"
        ),
        _flag(F.col("is_nullable") == "YES").alias("nullable"),
        F.col("column_default").alias("default_value"),
        _flag(F.col("column_key") == "PRI").alias("is_primary_key"),
        _flag(F.col("column_key") == "UNI").alias("is_unique"),
    ]


def describe(listing: DataFrame) -> DataFrame:
    """One metadata row (pair + six attributes) per listed (table, column).

    Should a listing describe one pair twice with different attributes, the
    greatest attribute tuple is kept, so the result never depends on row order.
    """
    mapped = listing.select(*PAIR, F.struct(*attribute_columns(listing)).alias("a"))
    return mapped.groupBy(*PAIR).agg(F.max("a").alias("a")).select(*PAIR, "a.*")


def harvest(listings: DataFrame, schema: str = DEFAULT_SCHEMA, meta_table: str = DEFAULT_META_TABLE) -> DataFrame:
    """Describe each column of each live source table except the metadata table."""
    return describe(live_listing(listings, schema, meta_table))


def first_column_per_table(listings: DataFrame) -> DataFrame:
    """Latest poll, all schemas: per table, the attributes of its first column."""
    latest = latest_poll(listings).dropDuplicates()
    attrs = F.struct("column_name", *LISTING_ATTRIBUTES)
    return (
        latest.groupBy("table_schema", "table_name")
        .agg(F.min_by(attrs, F.struct("ordinal_position", attrs)).alias("first"))
        .select("table_schema", "table_name", "first.*")
    )


# --- comparing live and stored metadata ---------------------------------------


def _tables(df: DataFrame) -> DataFrame:
    return df.select("table_name").distinct()


def known_tables(live: DataFrame, stored: DataFrame) -> DataFrame:
    """Live tables that already have stored metadata rows."""
    return _tables(live).join(_tables(stored), "table_name", "left_semi")


def new_tables(live: DataFrame, stored: DataFrame) -> DataFrame:
    """Live tables without any stored metadata row."""
    return _tables(live).join(_tables(stored), "table_name", "left_anti")


def stale_tables(live: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored tables the live source no longer has, with their row count and last update."""
    return (
        stored.join(_tables(live), "table_name", "left_anti")
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("rows_stored"), F.max("updated_at").alias("last_updated_at"))
    )


def duplicate_entries(stored: DataFrame) -> DataFrame:
    """(table, column) pairs described more than once, and how many variants."""
    whole = F.struct(*[F.col(c) for c in stored.columns])
    return (
        stored.groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct(whole).alias("variants"))
        .where(F.col("entries") > 1)
    )


def drift_report(live_meta: DataFrame, stored: DataFrame) -> DataFrame:
    """Status of every live or stored pair: added, removed, changed or unchanged.

    A pair is 'changed' when any of its stored rows differs from the live
    attributes (two NULLs count as equal).
    """
    live = live_meta.select(*PAIR, *[F.col(a).alias(f"live_{a}") for a in ATTRIBUTES], F.lit(True).alias("in_live"))
    old = stored.select(*PAIR, *ATTRIBUTES, F.lit(True).alias("in_stored"))
    joined = old.join(live, PAIR, "full_outer")
    differs = F.lit(False)
    for a in ATTRIBUTES:
        differs = differs | ~F.col(a).eqNullSafe(F.col(f"live_{a}"))
    code = (
        F.when(F.col("in_stored").isNull(), 3)
        .when(F.col("in_live").isNull(), 2)
        .when(differs, 1)
        .otherwise(0)
    )
    per_pair = joined.groupBy(*PAIR).agg(F.max(code).alias("code"))
    status = (
        F.when(F.col("code") == 3, "added")
        .when(F.col("code") == 2, "removed")
        .when(F.col("code") == 1, "changed")
        .otherwise("unchanged")
    )
    return per_pair.select(*PAIR, status.alias("status"))


REFRESH_ACTIONS = {
    "added": "insert",
    "changed": "update_changed",
    "unchanged": "update_unchanged",
    "removed": "keep_stale",
}


def refresh_summary(live_meta: DataFrame, stored: DataFrame) -> DataFrame:
    """What a refresh with this live metadata would do: pairs per action.

    insert (new pairs), update_changed and update_unchanged (known pairs;
    both get a new updated_at), keep_stale (stored pairs no longer live,
    which a refresh never deletes).
    """
    action = F.coalesce(*[F.when(F.col("status") == k, F.lit(v)) for k, v in REFRESH_ACTIONS.items()])
    return drift_report(live_meta, stored).groupBy(action.alias("action")).agg(F.count(F.lit(1)).alias("pairs"))


# --- the upsert ---------------------------------------------------------------


def _stamped(live_meta: DataFrame, created: Column, updated: Column) -> DataFrame:
    return live_meta.select(*PAIR, *ATTRIBUTES, created.alias("created_at"), updated.alias("updated_at"))


def insert_new(live_meta: DataFrame, stored: DataFrame, run_ts) -> DataFrame:
    """Live pairs the stored metadata lacks, stamped created_at = updated_at = run_ts."""
    fresh = live_meta.join(stored.select(*PAIR), PAIR, "left_anti")
    ts = F.lit(run_ts).cast("timestamp")
    return _stamped(fresh, ts, ts)


def update_known(live_meta: DataFrame, stored: DataFrame, run_ts) -> DataFrame:
    """Live pairs already stored, rewritten with live attributes (NULLs win).

    created_at keeps the earliest stored value; updated_at is always run_ts.
    Repeated stored rows of a pair collapse into one.
    """
    first_seen = stored.groupBy(*PAIR).agg(F.min("created_at").alias("created_at"))
    return live_meta.join(first_seen, PAIR, "inner").select(
        *PAIR, *ATTRIBUTES, "created_at", F.lit(run_ts).cast("timestamp").alias("updated_at")
    )


def refresh(live_meta: DataFrame, stored: DataFrame, run_ts) -> DataFrame:
    """Upsert the live metadata into the stored table by (table, column).

    Updated known pairs, plus new pairs, plus every stored row whose pair is
    not live, unchanged and with its repeats. Nothing is deleted.
    """
    untouched = stored.join(live_meta.select(*PAIR), PAIR, "left_anti").select(*META_COLUMNS)
    return (
        update_known(live_meta, stored, run_ts)
        .unionByName(insert_new(live_meta, stored, run_ts))
        .unionByName(untouched)
    )


def poll_rows(listings: DataFrame, schema: str = DEFAULT_SCHEMA, meta_table: str = DEFAULT_META_TABLE) -> DataFrame:
    """Each poll's metadata rows: listed_at, pair and attributes, repeats removed."""
    polls = filter_catalog(listings, schema, meta_table)
    mapped = polls.select("listed_at", *PAIR, F.struct(*attribute_columns(polls)).alias("a"))
    return mapped.groupBy("listed_at", *PAIR).agg(F.max("a").alias("a"))


def summarize_polls(polls: DataFrame) -> DataFrame:
    """Per pair: attributes of its latest poll, first and last poll time."""
    return polls.groupBy(*PAIR).agg(
        F.max(F.struct("listed_at", "a")).alias("latest"),
        F.min("listed_at").alias("first_seen"),
        F.max("listed_at").alias("last_seen"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per pair from those of several sets of polls, in any order."""
    return summaries.groupBy(*PAIR).agg(
        F.max("latest").alias("latest"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def history_replay(
    listings: DataFrame,
    stored: DataFrame,
    schema: str = DEFAULT_SCHEMA,
    meta_table: str = DEFAULT_META_TABLE,
) -> DataFrame:
    """The metadata table after applying every poll in time order.

    A polled pair ends with its latest poll's attributes, created_at = its
    earliest stored created_at (else its first poll time) and updated_at = its
    last poll time; pairs never polled keep their stored rows.
    """
    return replayed(summarize_polls(poll_rows(listings, schema, meta_table)), stored)


def replayed(summary: DataFrame, stored: DataFrame) -> DataFrame:
    """The metadata table that the summarised polls make of the stored one."""
    seen = summary.select(*PAIR)
    untouched = stored.join(seen, PAIR, "left_anti").select(*META_COLUMNS)
    first_stored = stored.groupBy(*PAIR).agg(F.min("created_at").alias("s_created"))
    polled = summary.join(first_stored, PAIR, "left").select(
        *PAIR,
        *[F.col(f"latest.a.{a}").alias(a) for a in ATTRIBUTES],
        F.coalesce("s_created", "first_seen").alias("created_at"),
        F.col("last_seen").alias("updated_at"),
    )
    return polled.unionByName(untouched)
