"""The column-metadata table kept current from polled listings read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhub.operators import metadata as meta
from tillhub.sources.versions import complete_versions, read_latest, write_version
from tillhub.streaming.files import MAX_FILE_AGE, with_trigger

LISTING_SCHEMA = (
    "listed_at timestamp, table_schema string, table_name string, column_name string, "
    "ordinal_position int, column_type string, character_maximum_length bigint, "
    "is_nullable string, column_default string, column_key string"
)


def start_metadata_refresh(
    spark: SparkSession,
    polls_dir: str,
    table_path: str,
    checkpoint: str,
    initial: DataFrame,
    schema: str = meta.DEFAULT_SCHEMA,
    meta_table: str = meta.DEFAULT_META_TABLE,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Apply landed Parquet listings to the versioned metadata table at ``table_path``.

    The first version is ``initial`` (written once, if the table has no
    complete version yet). The rows from before the first poll stay in
    ``<table_path>_initial``; ``<table_path>_polls`` holds each column's latest
    polled attributes with its first and last poll time. Each micro-batch
    merges its polls into that summary and derives the next version from both,
    so the table equals a replay of all polls in time order, whatever their
    order of arrival, and restarts and replayed batches change nothing. No row
    is ever deleted.
    """
    table_path = table_path.rstrip("/")
    before, summary = f"{table_path}_initial", f"{table_path}_polls"
    if not complete_versions(spark, table_path):
        write_version(initial.select(*meta.META_COLUMNS), table_path)
    if not complete_versions(spark, before):
        write_version(read_latest(spark, table_path), before)
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE).schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    listings = reader.parquet(polls_dir)

    def store(batch: DataFrame, _batch_id: int) -> None:
        polled = meta.summarize_polls(meta.poll_rows(batch, schema, meta_table))
        if complete_versions(spark, summary):
            polled = meta.merge_summaries(polled.unionByName(read_latest(spark, summary)))
        write_version(polled, summary)
        write_version(meta.replayed(read_latest(spark, summary), read_latest(spark, before)), table_path)

    writer = listings.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def read_metadata_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The metadata table at its latest complete version."""
    return read_latest(spark, table_path)
