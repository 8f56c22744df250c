"""Check of newly landed files for keys that earlier files already hold.

What earlier runs have seen is kept as a bitmap of their keys and a narrow table
of keys, files and row digests. New keys are looked up in the bitmap first, so
the table is read only for keys that may repeat, and earlier rows never again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhub.operators.bitmaps import id_bitmap, merge_bitmaps, possible_matches
from tillhub.sources.versions import complete_versions, read_latest, version_path, write_version

SLOTS = 1 << 32
LOOKUP_SLOTS = 1 << 26  # a bitmap of 8 MB at most


def _seen_rows(rows: DataFrame, key: str, file_column: str) -> DataFrame:
    """Key, file and digest of all other columns; ``rows`` tells how many rows it
    stands for. Equal rows are added up only once they matter."""
    data = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != file_column])
    digest = F.md5(F.to_json(data, {"ignoreNullFields": "false"}).cast("binary")).alias("digest")
    return rows.where(F.col(key).isNotNull()).select(key, file_column, digest, F.lit(1).cast("long").alias("rows"))


def check_new_files(
    spark: SparkSession, rows: DataFrame, known: str, key: str = "transaction_id", file_column: str = "source_file", slots: int = SLOTS
) -> DataFrame:
    """Keys of new files that earlier files hold; afterwards the new keys are known too.

    known: folder of what earlier runs have seen; a missing one is started.
    Returns per file and key: ``row_count``, its rows; ``old_files``, how many
    earlier files hold the key; and ``redelivered``, whether each row equals an
    earlier one in all columns but the file name (NULLs equal). Rows without a
    key and keys that only new files share are not reported. Checking the same
    files again gives the same report: a file is never compared with itself.
    """
    rows_path, bitmap_path = f"{known}/rows", f"{known}/bitmap"
    earlier = complete_versions(spark, rows_path)
    before = read_latest(spark, bitmap_path) if complete_versions(spark, bitmap_path) else None
    bitmap = id_bitmap(rows, key, slots)
    # The bitmap comes first: if the run fails later, it only names more keys than needed.
    write_version(bitmap if before is None else merge_bitmaps(before.unionByName(bitmap)), bitmap_path)
    write_version(_seen_rows(rows, key, file_column), rows_path)
    new = read_latest(spark, rows_path)
    if not earlier:
        nothing = [F.lit(0).cast("long").alias("old_files"), F.lit(False).alias("redelivered")]
        return new.select(file_column, key, F.col("rows").alias("row_count"), *nothing).where("false")

    possible = possible_matches(new, key, before, slots).groupBy(key, file_column, "digest").agg(F.sum("rows").alias("rows"))
    seen = spark.read.parquet(*[version_path(rows_path, v) for v in earlier]).select(key, file_column, "digest")
    old = possible_matches(seen, key, F.broadcast(id_bitmap(possible, key, LOOKUP_SLOTS)), LOOKUP_SLOTS)
    old = old.join(new.select(file_column).distinct(), file_column, "left_anti")
    holders = old.select(key, file_column).distinct().groupBy(key).agg(F.count("*").alias("old_files"))
    same = old.select(key, "digest", F.lit(True).alias("same")).distinct()
    report = possible.join(holders, key).join(same, [key, "digest"], "left").groupBy(file_column, key).agg(
        F.sum("rows").alias("row_count"), F.max("old_files").alias("old_files"), F.every(F.coalesce("same", F.lit(False))).alias("redelivered")
    )
    write_version(report, f"{known}/reports")
    return read_latest(spark, f"{known}/reports")
