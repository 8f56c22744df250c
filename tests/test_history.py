"""Customer histories and sales as of their day against plain loops; made-up changes."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from tillhub.operators.history import effective_changes, profile_spans, profiles_at_day_ends
from tillhub.streaming.history import CHANGE_SCHEMA, read_customer_history, start_customer_history

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _changes(rng: random.Random, n: int) -> list[tuple]:
    rows = []
    for number in range(n):
        operation = rng.choice(["insert", "update", "update", "delete"])
        profile = None if operation == "delete" or rng.random() < 0.1 else (rng.choice(["Ann", None]), rng.choice(["Rome", "Oslo"]), "Gold")
        # one customer has most of the changes
        rows.append((number, START + timedelta(hours=6 * rng.randrange(60)), operation, rng.choice(["walk-in"] * 5 + ["a", "b", "A"]), profile))
    return rows + rng.sample(rows, n // 5)


def _plain_spans(rows: list[tuple]) -> set[tuple]:
    last, spans = {}, set()
    for number, at, operation, customer, profile in sorted(rows, key=lambda r: r[0]):
        last.setdefault(customer, {})[at] = None if operation == "delete" else profile or (None, None, None)
    for customer, states in last.items():
        current, since = None, None
        for at in sorted(states):
            if states[at] != current:
                if current:
                    spans.add((customer, *current, since, at))
                current, since = states[at], at
        if current:
            spans.add((customer, *current, since, None))
    return spans


def _utc(row) -> tuple:
    return tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row)


def test_spans_and_day_ends_equal_plain_loops(spark):
    rows = _changes(random.Random(3), 150)
    spans = profile_spans(effective_changes(spark.createDataFrame(rows, CHANGE_SCHEMA)))
    plain = _plain_spans(rows)
    assert {_utc(r) for r in spans.collect()} == plain

    days = [(c, date(2023, 12, 31) + timedelta(days=d)) for c in ("walk-in", "a", "none") for d in range(20)]
    got = profiles_at_day_ends(spans, spark.createDataFrame(days, "customer_id string, day date"))
    expected = set()
    for customer, day in days:
        end = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=1)
        expected |= {(customer, day, *s[1:5]) for s in plain if s[0] == customer and s[4] < end and (s[5] is None or s[5] >= end)}
    found = [_utc(r) for r in got.select("customer_id", "day", "customer_name", "city", "loyalty_tier", "valid_from").collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_history_stream_in_any_order_and_after_restarts(spark, work_dir):
    rows = _changes(random.Random(8), 90)
    random.Random(1).shuffle(rows)
    for i in range(0, len(rows), 40):
        spark.createDataFrame(rows[i : i + 40], CHANGE_SCHEMA).coalesce(1).write.parquet(f"{work_dir}/in/{i}")
        start_customer_history(spark, f"{work_dir}/in/*", f"{work_dir}/history", f"{work_dir}/checkpoint").awaitTermination()
        got = {_utc(r) for r in read_customer_history(spark, f"{work_dir}/history").collect()}
        assert got == _plain_spans(rows[: i + 40])
