"""Groups of rows that are linked directly or through others.

Similarity joins give groups of thousands of near copies. Testing all pairs
of such a group would grow with its square, so `linked_groups` first tests
each member against one member of its bucket and joins what links, and then
against the few members of a random block. Only members of larger buckets
whose parts are then still separate are all compared, across those parts.

`later_links` tells which rows link directly with an earlier one. A group need
not link throughout, so its rows are tested until each has an earlier link or
no candidate is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhub.llm.storage import stored
from tillhub.operators.components import components

BLOCK = 32
TILE = 512


def linked_groups(
    bucketed: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    may_link: Callable[[str, str], Column],
    marks: Callable[[DataFrame], DataFrame] | None = None,
    recomputed: bool = False,
) -> DataFrame:
    """(id, root) of every id that links with another one.

    bucketed: rows (key, id, ...); any two ids that link share a key. A column
    `earlier` may list other keys of the id: two ids that share one of those
    need not be compared under this key.
    verify: keeps of candidate pairs (a, b) those that link.
    may_link: a cheap test of two aliases that is true for every pair that
    links. It uses the other columns of `bucketed` or, if `marks` is given,
    the columns that it returns for some ids, one row each.
    recomputed: `bucketed` has no id twice under a key and costs little to
    compute again, so that keys of very many ids can be spread over tasks.
    """
    return _linked_groups(bucketed, verify, may_link, marks, recomputed)[0]


def _placed_in_parts(bucketed: DataFrame) -> DataFrame:
    """Rows that share their key, each with the key's smallest id. Joining that
    id back lets adaptive execution split the rows of a frequent key."""
    firsts = bucketed.groupBy("key").agg(F.min("id").alias("smallest"), F.count("*").alias("size")).where("size > 1")
    return bucketed.join(firsts, "key").select(
        "key", "id", F.struct("id").alias("own"), F.struct(F.col("smallest").alias("id")).alias("first"), (F.col("size") > 2).alias("larger")
    )


def _placed_in_order(bucketed: DataFrame) -> DataFrame:
    """Rows that share their key, each with the row of the key's smallest id."""
    own = [c for c in bucketed.columns if c != "key"]
    in_key = Window.partitionBy("key").orderBy("id")
    so_far = in_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = lambda distance: F.lag("id", distance).over(in_key).isNotNull()
    return bucketed.select(
        "key", *own, F.struct(*own).alias("own"), F.first(F.struct(*own)).over(so_far).alias("first"),
        (near(1) | near(-1)).alias("shared"), (near(2) | near(-2) | (near(1) & near(-1))).alias("larger"),
    ).where("shared")


def _linked_groups(
    bucketed: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    may_link: Callable[[str, str], Column],
    marks: Callable[[DataFrame], DataFrame] | None = None,
    recomputed: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The groups, the links (a, b) that were found for them, and the rows of
    `bucketed` that share their key."""
    own = [c for c in bucketed.columns if c != "key"]
    placed = _placed_in_parts(bucketed) if recomputed else _placed_in_order(bucketed)
    tested = F.col("first.id") != F.col("id")
    buckets = stored(placed.select(
        "key", *own, "larger", F.when(tested if marks else tested & may_link("first", "own"), F.col("first.id")).alias("first")
    ), "buckets")
    pairs = buckets.where("first IS NOT NULL").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(verify(pairs), "links")
    roots = stored(components(links), "roots")

    members = buckets.where("larger").select("key", *own)
    for last in (False, True):
        members = members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        apart = members.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b"), F.count("*").alias("size"))
        members = stored(members.join(apart.where("a <> b").select("key", "size"), "key"), "apart")
        if members.isEmpty():
            break
        if marks:
            members = stored(members.join(marks(members.select("id").distinct()), "id"), "marked")
            marks = None
        pairs = _pairs_of_tiles(members, may_link) if last else _pairs_of_blocks(members, may_link)
        links = links.unionByName(stored(verify(pairs), "links"))
        roots = stored(components(links), "roots")
        members = members.where(F.col("size") > BLOCK).drop("root", "size")  # all others are compared
    return roots, links, buckets


def all_links(
    bucketed: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    may_link: Callable[[str, str], Column],
    marks: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """(a, b) of every two ids that link, each pair once. The arguments are
    those of `linked_groups`, whose groups limit which ids are compared."""
    roots, _, buckets = _linked_groups(bucketed, verify, may_link, marks)
    own = [c for c in bucketed.columns if c != "key"]
    placed = buckets.select("key", *own).dropDuplicates(["key", "id"]).join(roots, "id").withColumn("position", F.col("id"))
    if marks:
        placed = placed.join(stored(marks(roots.select("id")), "marked"), "id")
    return verify(_earlier_in_tiles(roots, placed, may_link))


def later_links(
    bucketed: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    may_link: Callable[[str, str], Column],
    order: DataFrame,
) -> DataFrame:
    """(id) of every id that links directly with an earlier one.

    order: (id, position) of every id, no position twice. The others are as in
    `linked_groups`, without marks.
    """
    roots, links, buckets = _linked_groups(bucketed, verify, may_link)
    members = roots.join(order, "id")
    groups = members.groupBy("root").agg(F.min(F.struct("position", "id")).alias("start"), F.count("*").alias("members"))
    members = stored(members.join(groups, "root").select("id", "position", "root", "members", F.col("start.id").alias("start")), "members")

    side = lambda name: members.select(F.col("id").alias(name), F.col("position").alias(f"position_{name}"))
    later = F.when(F.col("position_a") > F.col("position_b"), F.col("a")).otherwise(F.col("b"))
    found = stored(links.join(side("a"), "a").join(side("b"), "b").select(later.alias("id")).distinct(), "later")

    undecided = stored(members.where("id <> start").join(found, "id", "left_anti"), "undecided")
    if undecided.isEmpty():
        return found
    starts = undecided.select(F.col("start").alias("a"), F.col("id").alias("b"))
    more = stored(verify(starts.union(_earlier_in_blocks(undecided, members)).distinct()).select(F.col("b").alias("id")).distinct(), "later")
    found = found.union(more)

    large = F.col("members") > BLOCK  # smaller groups are one block
    undecided = stored(undecided.where(large).join(more, "id", "left_anti"), "undecided")
    if undecided.isEmpty():
        return found
    own = [c for c in bucketed.columns if c != "key"]
    placed = buckets.where("larger").select("key", *own).dropDuplicates(["key", "id"]).join(members.where(large).select("id", "position", "root"), "id")
    return found.union(verify(_earlier_in_tiles(undecided, placed, may_link)).select(F.col("b").alias("id")).distinct())


def _earlier_in_blocks(undecided: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of an earlier id (a) and an undecided one (b) within random blocks
    of about BLOCK members of a group."""
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK)).alias("block")
    x, y = (rows.select("root", "id", "position", block) for rows in (undecided, members))
    same = F.expr("x.root = y.root AND x.block = y.block AND x.position > y.position")
    return x.alias("x").join(y.alias("y"), same).select(F.col("y.id").alias("a"), F.col("x.id").alias("b"))


def _earlier_in_tiles(undecided: DataFrame, placed: DataFrame, may_link: Callable[[str, str], Column]) -> DataFrame:
    """Pairs of every earlier id (a) and undecided one (b) of a group that share
    a key. Tiles of about TILE ids of both kinds meet by themselves."""
    placed = placed.join(undecided.select("id", F.lit(True).alias("open")), "id", "left")
    sizes = placed.groupBy("key", "root").agg(F.count("*").alias("size"), F.count("open").alias("n_open")).where("n_open > 0")
    placed = stored(placed.join(sizes, ["key", "root"]), "placed")
    tile = lambda size: F.pmod(F.xxhash64("id"), F.ceil(F.col(size) / TILE))
    every = lambda size: F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(size) / TILE) - 1))
    x = placed.where("open").withColumn("tile", tile("n_open")).withColumn("other", every("size"))
    y = placed.withColumn("other", tile("size")).withColumn("tile", every("n_open"))
    same = F.expr("x.key = y.key AND x.root = y.root AND x.tile = y.tile AND x.other = y.other AND x.position > y.position")
    pairs = x.alias("x").join(y.alias("y"), same & may_link("x", "y") & _first_key(placed))
    return pairs.select(F.col("y.id").alias("a"), F.col("x.id").alias("b")).distinct()


def _pairs(members: DataFrame, together: list[str], test: Column) -> DataFrame:
    same = " AND ".join(f"x.{c} = y.{c}" for c in ["key", *together])
    pairs = members.alias("x").join(members.alias("y"), F.expr(f"{same} AND x.id < y.id AND x.root <> y.root") & test)
    return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _first_key(members: DataFrame) -> Column:
    return F.expr("NOT arrays_overlap(x.earlier, y.earlier)" if "earlier" in members.columns else "true")


def _pairs_of_blocks(members: DataFrame, may_link: Callable[[str, str], Column]) -> DataFrame:
    """Pairs within random blocks of about BLOCK members; smaller buckets are one block."""
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = members.withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    return _pairs(dealt, ["block"], may_link("x", "y") & ((F.col("x.size") > BLOCK) | _first_key(members)))


def _pairs_of_tiles(members: DataFrame, may_link: Callable[[str, str], Column]) -> DataFrame:
    """All pairs of each bucket. Large buckets are cut into tiles of about TILE
    members, and each two tiles meet by themselves, so no task gets a whole bucket."""
    tiles = F.ceil(F.col("size") / TILE)
    dealt = members.withColumn("tile", F.pmod(F.xxhash64("id"), tiles)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
    dealt = dealt.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
    once = F.expr("x.low = x.high OR x.tile <> y.tile")
    return _pairs(dealt, ["low", "high"], once & may_link("x", "y") & _first_key(members))
