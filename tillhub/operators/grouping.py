"""Group counts, skew-safe count attachment and global numbering.

Sales data is heavily skewed: one walk-in customer, or one landed file, can
own a large share of all rows. Aggregations are safe (partial aggregation
combines each key on the map side before the shuffle), but attaching a
per-key value back to the rows is a join, and a plain shuffle join sends every
row of a hot key to one task. :func:`salted_join` splits hot keys into
sub-groups first; :func:`attach_group_counts` uses it for group counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhub.session import shared_root

# A key is hot when it holds at least a share of all keyed rows; at most
# 1 / share keys can qualify, which bounds the broadcast list of hot keys.
# By default the share is a quarter of one shuffle partition's share of the
# rows, so a sub-group of a hot key never outweighs an average partition;
# it is kept between these bounds (at most 100,000 hot keys).
MIN_HOT_SHARE = 1e-5
MAX_HOT_SHARE = 1e-2


def default_hot_share(spark) -> float:
    """A quarter of one shuffle partition's share of the rows, within bounds."""
    setting = str(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    partitions = int(setting) if setting.isdigit() else 200
    return min(MAX_HOT_SHARE, max(MIN_HOT_SHARE, 1.0 / (4 * partitions)))

_PARTS = "__tillhub_parts"
_PART = "__tillhub_part"


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per distinct key value; NULL forms its own group.

    Text keys compare byte for byte. Partial aggregation folds each key per
    map task, so a hot key costs one shuffled row per task.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def hot_keys(
    counts: DataFrame,
    key: str,
    count_col: str,
    hot_share: float,
    total: Column | None = None,
) -> DataFrame:
    """Keys holding at least ``hot_share`` of all rows, with a split factor.

    ``parts`` = ceil(count / (hot_share * total)), so each sub-group holds at
    most about ``hot_share`` of the rows. The result has at most
    ``1 / hot_share`` rows whatever the data size, so it is safe to broadcast.
    ``total`` (a scalar) defaults to the sum of the counts.
    """
    if total is None:
        total = counts.agg(F.sum(count_col)).scalar()
    threshold = F.greatest(total * F.lit(hot_share), F.lit(1.0))
    return counts.where(F.col(count_col) >= threshold).select(
        key, F.ceil(F.col(count_col) / threshold).cast("int").alias(_PARTS)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot_share: float | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` (at most one row per ``key``) without a hot task.

    A shuffle join sends all rows of one key to one task; when one key holds
    a large share of the rows, that task holds them all. Here the keys holding
    at least ``hot_share`` of the rows (at most ``1 / hot_share`` keys, so a
    bounded broadcast of at most 100,000 rows) are split: their rows are spread over ``parts``
    sub-groups by a hash of the whole row (deterministic, so a retried task
    rebuilds the same split) and their lookup row is replicated once per
    sub-group. Other keys use sub-group 0. ``how`` is ``inner`` or ``left``;
    ``counts`` (key, count of rows) is computed from the key column of
    ``rows`` (a narrow, partially aggregated shuffle) unless given;
    ``hot_share`` defaults to :func:`default_hot_share`.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if hot_share is None:
        hot_share = default_hot_share(rows.sparkSession)
    if counts is None:
        counts = count_by_key(rows.select(key).where(F.col(key).isNotNull()), key, "__tillhub_rows")
    count_col = [c for c in counts.columns if c != key][0]
    # The total is a plain count of the key column: no shuffle.
    total = rows.select(key).where(F.col(key).isNotNull()).agg(F.count(F.lit(1))).scalar()
    hot = F.broadcast(hot_keys(counts, key, count_col, hot_share, total))

    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    salted_rows = rows.join(hot, key, "left").withColumn(
        _PART,
        F.when(F.col(_PARTS).isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col(_PARTS)).cast("int")),
    ).drop(_PARTS)
    salted_lookup = lookup.join(hot, key, "left").withColumn(
        _PART,
        F.explode(
            F.when(F.col(_PARTS).isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col(_PARTS) - 1)
            )
        ),
    ).drop(_PARTS)
    joined = salted_rows.join(salted_lookup, [key, _PART], how)
    extra = [c for c in lookup.columns if c != key]
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], *[F.col(f"`{c}`") for c in extra])


def attach_group_counts(
    df: DataFrame,
    key: str,
    name: str,
    hot_share: float | None = None,
) -> DataFrame:
    """Every row with a non-null ``key``, plus ``name`` = rows sharing its key.

    Rows whose key is NULL are dropped (an inner equi-join never matches
    NULL). The counts are joined back with :func:`salted_join`, so a key
    holding a large share of the rows is spread over many tasks.
    """
    keyed = df.where(F.col(key).isNotNull())
    counts = count_by_key(keyed.select(key), key, name)
    return salted_join(keyed, counts, key, "inner", hot_share, counts)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a global order, without a single-partition window.

    The frame is range-partitioned, sorted and checkpointed to the shared
    folder, which fixes its partitions and their row order. Each partition's
    row count (one small row per partition) gives its offset; a row's place
    inside its partition is ``monotonically_increasing_id()`` minus the
    partition's base id, which is exact and repeatable on checkpointed data.
    The offsets (one row per partition) are broadcast, so after the sort no
    row is shuffled again.
    """
    shared_root(df.sparkSession)  # the checkpoint goes to the shared folder
    fixed = df.orderBy(*order).checkpoint(eager=True)
    pid = F.spark_partition_id().cast("bigint")
    placed = fixed.withColumn("__tillhub_pid", pid).withColumn(
        "__tillhub_local", F.monotonically_increasing_id() - F.shiftleft(pid, 33) + 1
    )
    sizes = placed.groupBy("__tillhub_pid").agg(F.count(F.lit(1)).alias("__tillhub_n"))
    offsets = sizes.select(
        "__tillhub_pid",
        F.coalesce(
            F.sum("__tillhub_n").over(Window.orderBy("__tillhub_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__tillhub_offset"),
    )
    numbered = placed.join(F.broadcast(offsets), "__tillhub_pid")
    return numbered.select(
        (F.col("__tillhub_offset") + F.col("__tillhub_local")).cast("bigint").alias(name),
        *[F.col(f"`{c}`") for c in df.columns],
    )
