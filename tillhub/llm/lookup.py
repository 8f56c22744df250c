"""Picking few rows of a large table by id without shuffling the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 23


def split_by_ids(rows: DataFrame, column: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose id may be among the wanted ones, and the rest.

    wanted: a column of the same name. Its ids are marked in a bitmap of
    2^SLOT_BITS bits, a broadcast of bounded size. The first part holds every
    row that is wanted and few others as long as the ids are fewer than the
    bits; an exact join must follow. Null ids are in the rest.
    """
    slot = F.xxhash64(column).bitwiseAND(F.lit((1 << SLOT_BITS) - 1))
    word, bit = F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")
    marked = wanted.where(F.col(column).isNotNull()).select(word.alias("__tillhub_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("__tillhub_bit"))
    bitmap = F.broadcast(marked.groupBy("__tillhub_word").agg(F.bit_or("__tillhub_bit").alias("__tillhub_bits")))
    looked = rows.withColumn("__tillhub_own", word).join(bitmap, F.col("__tillhub_own") == F.col("__tillhub_word"), "left")
    hit: Column = F.coalesce(F.call_function("getbit", "__tillhub_bits", bit) == 1, F.lit(False)) & F.col(column).isNotNull()
    drop = "__tillhub_own", "__tillhub_word", "__tillhub_bits"
    return looked.where(hit).drop(*drop), looked.where(~hit).drop(*drop)
