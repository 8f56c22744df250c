"""History of customer profiles from a log of changes, and sales as of their day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhub.operators.grouping import number_rows

KEY = "customer_id"
PROFILE = ("customer_name", "city", "loyalty_tier")


def effective_changes(changes: DataFrame) -> DataFrame:
    """Per customer and instant the change that counts, the one with the greatest
    number, as the state it leaves: ``gone`` after a delete, else the profile."""
    gone = F.col("operation") == "delete"
    state = F.struct(gone.alias("gone"), *[F.when(~gone, F.col(f"profile.{c}")).alias(c) for c in PROFILE])
    return changes.groupBy(KEY, "changed_at").agg(F.max_by(state, "change_no").alias("state"))


def _beside(rows: DataFrame, column: str, step: int, name: str) -> DataFrame:
    """The rows with the value of a column ``step`` rows later in the customer's
    order of time. Rows are numbered over all tasks, so a customer with very many
    changes is not a task of its own."""
    placed = number_rows(rows, [F.col(KEY), F.col("changed_at")], "position")
    other = placed.select((F.col("position") - step).alias("position"), F.col(KEY).alias("other"), F.col(column).alias(name))
    joined = placed.join(other, "position", "left")
    return joined.select(*rows.columns, F.when(F.col("other") == F.col(KEY), F.col(name)).alias(name))


def profile_spans(effective: DataFrame) -> DataFrame:
    """One row per unbroken span in which a customer had the same profile.

    effective: rows of :func:`effective_changes`. ``valid_from`` is the change
    that began the span, ``valid_to`` the one that ended it, NULL if it still
    holds. A change that leaves everything as it was starts no span; a customer
    who returns after a delete starts a new one.
    """
    turns = _beside(effective, "state", -1, "before").where(~F.col("state").eqNullSafe(F.col("before")))
    spans = _beside(turns.drop("before"), "changed_at", 1, "valid_to").where("NOT state.gone")
    return spans.select(KEY, *[F.col(f"state.{c}").alias(c) for c in PROFILE], F.col("changed_at").alias("valid_from"), "valid_to")


def _utc_day(instant: str) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def profiles_at_day_ends(spans: DataFrame, days: DataFrame) -> DataFrame:
    """The span that held at the end (midnight UTC) of each day of a customer.

    days: customer_id and day, each pair once. Spans that end on the day they
    begin hold at no day's end. So a customer has at most one span per first day,
    and no customer, however often edited, gives more pairs than the calendar has.
    """
    whole = spans.withColumns({"first_day": _utc_day("valid_from"), "end_day": _utc_day("valid_to")}).where("end_day IS NULL OR end_day > first_day")
    return days.join(whole, KEY).where("day >= first_day AND (end_day IS NULL OR day < end_day)").drop("first_day", "end_day", "valid_to")
