"""Customer history kept current from a stream of profile changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhub.operators.bitmaps import id_bitmap, possible_matches
from tillhub.operators.history import KEY, PROFILE, effective_changes, profile_spans
from tillhub.streaming.files import MAX_FILE_AGE, with_trigger
from tillhub.streaming.log import read_batches, store_batch

CHANGE_SCHEMA = (
    "change_no bigint, changed_at timestamp, operation string, customer_id string, "
    "profile struct<customer_name: string, city: string, loyalty_tier: string>"
)
BATCH_SLOTS = 1 << 26  # a bitmap of 8 MB at most


def _known_changes(changes: DataFrame) -> DataFrame:
    return changes.dropDuplicates(["change_no"])


def _latest_histories(histories: DataFrame) -> DataFrame:
    return histories.groupBy(KEY).agg(F.max("batch").alias("batch")).join(histories, [KEY, "batch"]).select(*histories.columns)


def start_customer_history(
    spark: SparkSession,
    changes_dir: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the history at ``table_path`` current from changes that land as Parquet.

    Each micro-batch derives the histories of the customers it touches anew from
    all their changes, so late, repeated and unordered changes correct earlier
    spans. The table belongs to the checkpoint.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE).schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))

    def store(batch: DataFrame, batch_id: int) -> None:
        new = store_batch(_known_changes(batch), f"{table_path}/changes", batch_id, _known_changes)
        touched = F.broadcast(id_bitmap(new, KEY, BATCH_SLOTS))
        changes = possible_matches(read_batches(spark, f"{table_path}/changes", batch_id + 1), KEY, touched, BATCH_SLOTS)
        spans = profile_spans(effective_changes(changes))
        histories = changes.select(KEY).distinct().join(spans, KEY, "left").withColumn("batch", F.lit(batch_id))
        store_batch(histories, f"{table_path}/spans", batch_id, _latest_histories)

    writer = reader.parquet(changes_dir).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def read_customer_history(spark: SparkSession, table_path: str) -> DataFrame:
    """customer_id, the profile, valid_from and valid_to, as of the last batch."""
    histories = read_batches(spark, f"{table_path}/spans")
    if histories is None:
        return spark.createDataFrame([], f"{KEY} string, {', '.join(f'{c} string' for c in PROFILE)}, valid_from timestamp, valid_to timestamp")
    return _latest_histories(histories).where("valid_from IS NOT NULL").select(KEY, *PROFILE, "valid_from", "valid_to")
