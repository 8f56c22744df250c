"""Matched customer records against a comparison of all pairs; made-up people."""

from __future__ import annotations

import random

from tillhub.operators.matching import match_customers

SCHEMA = "record_id long, system string, full_name string, email string, birth_date string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(rows) -> set[tuple]:
    clean = [(r[0], (r[2] or "").strip(" ").lower(), (r[3] or "").strip(" ").lower(), r[4]) for r in rows]
    person = {r[0]: r[0] for r in clean}

    def root(i):
        while person[i] != i:
            i = person[i]
        return i

    for i, a in enumerate(clean):
        for b in clean[:i]:
            near = a[3] and a[3] == b[3] and a[1] and b[1] and abs(len(a[1]) - len(b[1])) < 3 and edits(a[1], b[1]) <= 2
            if near or (a[2] and a[2] == b[2]):
                low, high = sorted((root(a[0]), root(b[0])))
                person[high] = low
    roots = [root(r[0]) for r in clean]
    return {(r[0], p, roots.count(p)) for r, p in zip(clean, roots)}


def misspelled(rng: random.Random, name: str) -> str:
    for _ in range(rng.randrange(5)):
        at = rng.randrange(len(name) + 1)
        name = rng.choice([name[:at] + rng.choice("aeé 🙂") + name[at:], name[:at] + name[at + 1 :], name[:at] + "x" + name[at + 1 :]])
    return name


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    names = ["Ann Lee", "Zoé Müller-Lüdenscheidt", "Bo", "", "Maria del Carmen Rodriguez Fernandez", "ab", None]
    rows = [
        (i, "web", (name := rng.choice(names)) and rng.choice([str.upper, str, " {} ".format])(misspelled(rng, name)),
         rng.choice([None, "", f"p{rng.randrange(400)}@example.org", f" P{rng.randrange(400)}@example.org"]), rng.choice(["1990-01-01", "1991-02-02", "", None]))
        for i in rng.sample(range(1000), 300)
    ]
    got = [tuple(r) for r in match_customers(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == 300 and set(got) == all_pairs(rows)
    assert match_customers(spark.createDataFrame([], SCHEMA)).isEmpty()
