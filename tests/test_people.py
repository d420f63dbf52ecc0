"""Matching registrations to people, on made-up customers."""

from __future__ import annotations

import random

from tallyhouse.plans.people import match_people, smallest_reachable

SCHEMA = "registration_id string, email_address string, phone_number string, date_of_birth string"


def test_registrations_match_by_id_by_email_or_by_phone_and_birthday(spark):
    rows = [
        ("b", "Ann@Example.test ", "(030) 1234-56789", "1980-01-01"),
        ("a", "\tann@example.TEST", None, None),
        ("c", None, "+49 30 123456789x17", "1980-01-01"),
        # The same phone, but another birthday or none.
        ("d", None, "030123456789", "1981-01-01"),
        ("e", None, "030123456789", None),
        # Blank or short values match nothing.
        ("f", "  ", "12345678", "1980-01-01"),
        ("g", "  ", "12345678", "1980-01-01"),
        # Two rows of one registration link what each of them matches.
        ("h", "one@example.test", None, None),
        ("h", "two@example.test", None, None),
        ("i", "one@example.test", None, None),
        ("j", "two@example.test", None, None),
        (None, "ann@example.test", None, None),
    ]
    found = {tuple(row) for row in match_people(spark.createDataFrame(rows, SCHEMA)).collect()}
    groups = ["abc", "d", "e", "f", "g", "hij"]
    assert found == {(one, group[0], len(group)) for group in groups for one in group}


def test_no_registrations_give_no_people(spark):
    assert match_people(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chains_and_common_keys_match_brute_force(spark):
    draw = random.Random(5)
    names = [f"{number:03d}" for number in draw.sample(range(1000), 200)]
    chain = [(name, f"link {at + step}") for at, name in enumerate(names[:60]) for step in (0, 1)]
    common = [(name, "common") for name in names[60:120]]
    loose = [(name, f"key {draw.randrange(60)}") for name in names[120:] for _ in range(2)]
    held = chain + common + loose
    reached = {name: name for name in names}
    changed = True
    while changed:
        least = {}
        for name, key in held:
            least[key] = min(least.get(key, name), reached[name])
        new = {name: min([reached[name], *[least[key] for other, key in held if other == name]]) for name in names}
        changed, reached = new != reached, new
    found = smallest_reachable(spark.createDataFrame(held, "node string, key string"), "node", "key")
    assert dict(map(tuple, found.collect())) == reached
