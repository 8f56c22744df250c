"""Session-level helpers: shared work folders and table paths.

Jobs that write intermediate files (landing copies, versioned tables, stream
checkpoints) put them under the cluster's shared checkpoint folder, named by
the ``spark.checkpoint.dir`` setting, so every executor can read them and a
lost executor loses nothing. A fresh, uniquely named subfolder is taken per
run; nothing is ever cleared.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
SMALL_FILE_COST = 128 * 1024


def recommended_conf(cores: int, listing_tasks: int = 64, partitions_per_core: int = 3) -> dict[str, str]:
    """Session settings these jobs are tuned for, for a cluster with ``cores`` task slots.

    * adaptive execution re-plans at run time: it coalesces small shuffle
      partitions, splits skewed join partitions and turns a join into a
      broadcast join only when the measured size allows;
    * shuffle partitions start at ``partitions_per_core`` per core, so each
      stays small enough to sort and hash in memory at large scale (adaptive
      execution merges them when they are small);
    * a landing zone holds one folder per daily file: listing those folders
      with one task each costs more than the listing, so listing runs as at
      most ``listing_tasks`` tasks, each listing many folders;
    * partitioned writes that touch few folders per task (clean and
      quarantined rows) keep one open writer per folder instead of sorting
      their rows first.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(8, int(partitions_per_core) * int(cores))),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        LISTING_TASKS_KEY: str(int(listing_tasks)),
        "spark.sql.maxConcurrentOutputFileWriters": "4",
        "spark.sql.session.timeZone": "UTC",
    }


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List and read the many small files of a landing zone with few tasks.

    By default Spark starts a task for every folder that it lists, up to 10,000,
    and one for every 32 files that it reads. Here two tasks per slot list the
    folders, and a task reads up to 1,000 files if they are small.
    """
    before = {key: spark.conf.get(key) for key in (LISTING_TASKS_KEY, OPEN_COST_KEY)}
    spark.conf.set(LISTING_TASKS_KEY, str(min(int(before[LISTING_TASKS_KEY]), 2 * spark.sparkContext.defaultParallelism)))
    spark.conf.set(OPEN_COST_KEY, str(SMALL_FILE_COST))
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data.

    It is ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
    setting. A local-mode session with neither gets a private folder under the
    system temporary directory; a cluster session without the setting is an
    error, because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tillhub-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor shares"
    )


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for per-run databases."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
