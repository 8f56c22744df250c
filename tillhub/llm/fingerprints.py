"""Text fingerprints that can be added and subtracted.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum
of its paragraphs' vectors, lane by lane modulo a power of two. So the order of
paragraphs does not matter, and inserting or deleting one adds or subtracts its
vector. The first lanes sum hashes of whole paragraphs and tell whether texts
are equal. The others count word pairs, each in one lane with a random sign;
the angle between two such vectors shows how much two texts have in common.

Everything is built from SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EQUAL_LANES = 3
PAIR_LANES = 128
EQUAL_BITS = 40
PAIR_BITS = 32
GROUP_ROWS = 2000


def _pieces(text: Column) -> Column:
    """What a text adds to its vector, one long per piece: a paragraph's hash
    for each equality lane (negative), or a word pair's hash."""

    def of_paragraph(paragraph: Column) -> Column:
        words = F.split(paragraph, " ")
        pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.shiftrightunsigned(F.xxhash64(a, b), 1))
        whole = [
            F.xxhash64(F.lit(lane), paragraph).bitwiseAND(F.lit(-4)).bitwiseOR(F.lit(lane - 2**63))
            for lane in range(EQUAL_LANES)
        ]
        return F.concat(F.array(*whole), pairs)

    return F.flatten(F.transform(F.split(text, "\n"), of_paragraph))


def _lane(piece: Column) -> Column:
    pair = piece.bitwiseAND(F.lit(PAIR_LANES - 1)) + EQUAL_LANES
    return F.when(piece < 0, piece.bitwiseAND(F.lit(3))).otherwise(pair).cast("int")


def _amount(piece: Column) -> Column:
    whole = F.shiftright(piece, 2).bitwiseAND(F.lit((1 << EQUAL_BITS) - 1))
    sign = 1 - F.shiftright(piece, 7).bitwiseAND(F.lit(1)) * 2
    return F.when(piece < 0, whole).otherwise(sign)


def summed(rows: DataFrame, keys: list[str], texts: list[tuple[str, list[int]]], kept: list[str], names: list[str]) -> DataFrame:
    """One row per key with its kept numbers and a vector for each name.

    texts: columns whose text counts towards the vectors, each with its factor
    for every name: 1 adds it, -1 takes it away, 0 leaves it out.
    """
    weights = [f"_{n}" for n in names]
    parts = F.array(*(
        F.struct(F.col(c).alias("text"), *(F.lit(w).alias(n) for w, n in zip(factors, weights)))
        for c, factors in texts
    ))
    part = rows.select(*keys, *kept, F.explode(parts).alias("_part")).where("_part.text IS NOT NULL").select(
        *keys, *kept, *(F.col(f"_part.{w}") for w in weights), F.explode(_pieces(F.col("_part.text"))).alias("piece")
    )
    lanes = part.groupBy(*keys, _lane(F.col("piece")).alias("lane")).agg(
        *(F.max(c).alias(c) for c in kept), *(F.sum(_amount(F.col("piece")) * F.col(w)).alias(n) for w, n in zip(weights, names))
    )
    size = EQUAL_LANES + PAIR_LANES
    found = lanes.groupBy(*keys).agg(
        *(F.max(c).alias(c) for c in kept), F.map_from_entries(F.collect_list(F.struct("lane", F.struct(*names)))).alias("_lanes")
    )

    def vector(name: str) -> Column:
        every = F.sequence(F.lit(0), F.lit(size - 1))
        return F.transform(every, lambda i: _wrapped(F.coalesce(F.try_element_at("_lanes", i)[name], F.lit(0)), i)).alias(name)

    return found.select(*keys, *kept, *map(vector, names))


def _wrapped(value: Column, lane: Column) -> Column:
    """The lane's sum modulo its power of two; pair lanes are centred on 0."""
    half = 1 << (PAIR_BITS - 1)
    return F.when(lane < EQUAL_LANES, F.pmod(value, F.lit(1 << EQUAL_BITS))).otherwise(
        F.pmod(value + half, F.lit(1 << PAIR_BITS)) - half
    )


def joined(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint after inserting (sign 1) or deleting (-1) the paragraphs of b."""
    lanes = F.sequence(F.lit(0), F.lit(EQUAL_LANES + PAIR_LANES - 1))
    return F.zip_with(F.zip_with(a, b, lambda x, y: x + y * sign), lanes, _wrapped)


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, else the cosine of their pair lanes, at least 0."""
    pairs = lambda v: F.slice(v, EQUAL_LANES + 1, PAIR_LANES)
    dot = lambda v, w: F.aggregate(F.zip_with(pairs(v), pairs(w), lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda s, x: s + x)
    cosine = dot(a, b) / F.nullif(F.sqrt(dot(a, a) * dot(b, b)), F.lit(0.0))
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(F.coalesce(cosine, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)))


def as_text(vector: Column) -> Column:
    """The fingerprint as hexadecimal digits."""
    digits = lambda x, i: F.when(i < EQUAL_LANES, F.lpad(F.hex(x), EQUAL_BITS // 4, "0")).otherwise(
        F.lpad(F.hex(F.pmod(x, F.lit(1 << PAIR_BITS))), PAIR_BITS // 4, "0")
    )
    return F.lower(F.array_join(F.transform(vector, digits), ""))


def fingerprint_documents(documents: DataFrame, key_columns: list[str], text_column: str = "text") -> DataFrame:
    """The key columns and `fingerprint`, a vector, per key. Texts that share a
    key are added up; null texts add nothing, and keys without any text are
    left out. An empty text is one empty paragraph."""
    rows = documents.select(*key_columns, F.col(text_column).alias("_text"))
    return summed(rows, key_columns, [("_text", [1])], [], ["fingerprint"])


def with_next_text(documents: DataFrame) -> DataFrame:
    """Each document (doc_id, text) with the text of the next one by ascending
    doc_id, the first one's after the last.

    Rows come in groups of consecutive ids, `part`, numbered by `place`. Each
    group also gets the first row of the next group, marked as a `guest`, so no
    group needs to look into another. Null ids come first, equal ids by a hash.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = F.coalesce("doc_id", F.lit(-(2**63)))
    docs = docs.withColumn("_order", order)
    parts = docs.count() // GROUP_ROWS + 1
    bounds = docs.select(F.percentile_approx("_order", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0] or [0]
    bounds = sorted(set(bounds))
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("_order")))
    docs = docs.withColumn("part", part)
    firsts = {r.part: r.first for r in docs.groupBy("part").agg(F.min("_order").alias("first")).collect()}
    used = sorted(firsts)
    before = {firsts[p]: used[i - 1] for i, p in enumerate(used)}
    host = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[F.col("_order")] if before else F.lit(None).cast("int")
    copies = F.array_compact(F.array(
        F.struct(F.col("part"), F.lit(False).alias("guest")),
        F.when(host.isNotNull(), F.struct(host.alias("part"), F.lit(True).alias("guest"))),
    ))
    placed = docs.select("doc_id", "text", "_order", F.explode(copies).alias("_copy")).select("doc_id", "text", "_order", "_copy.*")
    window = Window.partitionBy("part").orderBy("guest", "_order", F.xxhash64("text"))
    return placed.select(
        "part", F.row_number().over(window).alias("place"), "doc_id", "guest", "text", F.lead("text").over(window).alias("next_text")
    )


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents before and after an edit: the last quarter
    of each text makes way for the beginning of the next document. The likeness
    to the edited text and to the next document show what fingerprints tell."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    length = F.char_length("text")
    tail = F.floor(length / 4).cast("int")
    rows = with_next_text(documents).select(
        "*", length.alias("n_chars"), F.substring("text", F.lit(1), length - tail).alias("_head"),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), tail).alias("_new"),
    )
    # whole paragraphs before the edit count for both texts
    open_end = F.substring_index("_head", "\n", -1)
    kept = F.char_length("_head") - F.char_length(open_end) - 1
    digest = F.sha2(F.concat("_head", "_new"), 256)
    sha = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"sha{i}") for i in range(8)]
    rows = rows.select(
        "part", "place", F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), F.col("guest").cast("int").alias("guest"), "n_chars", *sha,
        F.when(kept >= 0, F.substring("text", F.lit(1), kept)).alias("_same"),
        F.substring("text", kept + 2, length).alias("_old_end"), F.concat(open_end, "_new").alias("_new_end"),
    )
    numbers = ["doc_id", "guest", "n_chars", *(f"sha{i}" for i in range(8))]
    found = summed(
        rows, ["part", "place"], [("_same", [1, 1]), ("_old_end", [1, 0]), ("_new_end", [0, 1])], numbers, ["own", "edited"]
    )
    following = F.lead("own").over(Window.partitionBy("part").orderBy("place"))
    return found.withColumn("next", following).where("guest = 0").select(
        F.nullif("doc_id", F.lit(-(2**63))).alias("doc_id"), F.col("n_chars").cast("long").alias("n_chars"),
        F.lower(F.concat(*(F.lpad(F.hex(f"sha{i}"), 8, "0") for i in range(8)))).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
