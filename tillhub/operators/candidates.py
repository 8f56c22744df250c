"""Candidate keys: the smallest sets of columns that identify a row.

Testing all sets of columns would take a pass for each. Instead, rows that agree
in a tested set show at once that no part of what they agree in is a key. The
smallest sets that no such pair rules out are tested next, all in one pass, until
every one of them holds for the whole table. Most sets fail in a small share of
their values already, so only those that pass there are tested on all rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WITNESSES = 200  # pairs of rows looked at for each set and pass
FIRST_SHARE = 64


def smallest_hitting_sets(sets: Iterable[int]) -> set[int]:
    """The smallest sets that share a member with each of the given ones, all as bit masks."""
    found = {0}
    for wanted in sets:
        members = [1 << i for i in range(wanted.bit_length()) if wanted >> i & 1]
        grown = {f for f in found if f & wanted} | {f | m for f in found if not f & wanted for m in members}
        found = {g for g in grown if not any(h != g and h & g == h for h in grown)}
    return found


def _digest(names: Iterable[str]) -> Column:
    """Tells apart rows that differ in some of the columns; NULLs are equal."""
    return F.xxhash64(*[c for name in names for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())])


def _agreeing_pairs(table: DataFrame, names: list[str], candidates: list[int], share: int) -> DataFrame:
    """Digests of some pairs of different rows that agree in a candidate.

    share: one in so many of a candidate's values is looked at, with all its rows.
    """
    own = lambda mask: [c for i, c in enumerate(names) if mask >> i & 1]
    tested = F.array(*[F.struct(F.lit(mask).alias("mask"), _digest(own(mask)).alias("values")) for mask in candidates])
    groups = table.select(_digest(names).alias("row"), F.inline(tested)).where(F.pmod("values", F.lit(share)) == 0)
    place = F.row_number().over(Window.partitionBy("mask").orderBy("values"))
    shared = groups.groupBy("mask", "values").agg(F.min("row").alias("a"), F.max("row").alias("b")).where("a < b")
    return shared.select("a", "b", place.alias("place")).where(F.col("place") <= WITNESSES).select("a", "b").distinct()


def _differences(table: DataFrame, names: list[str], candidates: list[int], share: int) -> set[int]:
    """In which columns some pairs of rows differ that agree in a candidate. Only
    digests are shuffled; the columns are compared for the found pairs alone."""
    pairs = _agreeing_pairs(table, names, candidates, share).collect()
    if not pairs:
        return set()
    wanted = table.sparkSession.createDataFrame(pairs, "a long, b long").select(F.struct("a", "b").alias("pair"), F.explode(F.array("a", "b")).alias("digest"))
    rows = table.select(_digest(names).alias("digest"), F.struct(*[f"`{c}`" for c in names]).alias("row"))
    compared = rows.join(F.broadcast(wanted), "digest").groupBy("pair").agg(F.min("row").alias("a"), F.max("row").alias("b"))
    differ = sum((F.when(F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`")), 0).otherwise(1 << i) for i, c in enumerate(names)), F.lit(0))
    return {r["differ"] for r in compared.select(differ.alias("differ")).distinct().collect()} - {0}


def candidate_keys(table: DataFrame) -> list[list[str]]:
    """All sets of columns in which no two different rows agree, and of which no
    column can be left out. Repeated rows count once and NULLs are equal.

    A table without rows has none. Meant for tables of up to about 30 columns,
    which are read several times.
    """
    names = table.columns
    if table.isEmpty():
        return []
    ruled_out, proven = {(1 << len(names)) - 1}, set()
    while True:
        keys = smallest_hitting_sets(sorted(ruled_out, key=int.bit_count))
        if keys <= proven:
            return [[c for i, c in enumerate(names) if key >> i & 1] for key in sorted(keys)]
        untested = sorted(keys - proven)
        found = _differences(table, names, untested, FIRST_SHARE)
        if all(key & f for key in untested for f in found):  # the first look ruled none out
            found = _differences(table, names, untested, 1)
            proven |= {key for key in untested if all(key & f for f in found)}
        ruled_out |= found
