"""Records of one person in systems that share no key.

Two records match if their emails are equal, or if their birth dates are equal
and their names differ by at most two edits. Names that close agree in their
first letters once up to two are dropped from each, so records are compared only
where such shortened names meet, not with all others born on the same day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhub.operators.components import components

EDITS = 2
HEAD = 14  # letters in which shortened names are compared


def _known(text: str) -> Column:
    """The text in lower case without outer spaces; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def _without_one(texts: Column) -> Column:
    """The texts, and each of them with one character left out."""
    shorter = lambda t: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))
    )
    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, shorter))))


def _shortened(name: Column) -> Column:
    texts = F.array(F.substring(name, 1, HEAD + EDITS))
    for _ in range(EDITS):
        texts = _without_one(texts)
    return F.array_distinct(F.transform(texts, lambda t: F.substring(t, 1, HEAD)))


def _to_smallest(records: DataFrame, *keys: str) -> DataFrame:
    """An edge from every record to the smallest one with equal keys."""
    known = records.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    smallest = known.groupBy(*keys).agg(F.min("record_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return known.join(smallest, list(keys)).select(F.col("record_id").alias("a"), "b")


def match_customers(records: DataFrame) -> DataFrame:
    """record_id, person_id (the smallest record of the person) and records (how
    many the person has) of every record.

    records: record_id, full_name, email and birth_date. Case and outer spaces of
    names and emails do not count; missing values match nothing. Records that
    match through others are one person.
    """
    known = records.select("record_id", _known("full_name").alias("name"), _known("email").alias("email"), F.col("birth_date").alias("born"))
    known = known.withColumn("born", F.nullif("born", F.lit("")))
    people = known.where("name IS NOT NULL AND born IS NOT NULL").groupBy("born", "name").agg(F.min("record_id").alias("id"))
    keyed = people.select("born", "id", "name", F.explode(_shortened(F.col("name"))).alias("key"))
    close = keyed.alias("x").join(keyed.alias("y"), F.expr("x.born = y.born AND x.key = y.key AND x.id < y.id"))
    close = close.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.name").alias("m"), F.col("y.name").alias("n")).distinct()
    close = close.where(F.levenshtein("m", "n") <= EDITS).select("a", "b")

    groups = components(close.union(_to_smallest(known, "email")).union(_to_smallest(known, "born", "name")))
    placed = known.select("record_id").join(groups.withColumnRenamed("id", "record_id"), "record_id", "left").withColumn("root", F.coalesce("root", "record_id"))
    people = placed.groupBy("root").agg(F.min("record_id").alias("person_id"), F.count("*").alias("records"))
    return placed.join(people, "root").select("record_id", "person_id", "records")
