"""People registered twice, among relatives and shared numbers.  All people,
addresses and numbers are made up for the test."""

from __future__ import annotations

import random

from shelfmark.operators.patron_links import duplicate_patrons
from tests.builders import frame


def people(rng: random.Random) -> tuple[list[dict], set[tuple[int, int]]]:
    syllables = ["ber", "lo", "ma", "ren", "ti", "sol", "va", "kin", "du", "pe"]
    word = lambda n: "".join(rng.choice(syllables) for _ in range(n)).capitalize()
    rows, twice = [], set()
    for i in range(600):
        rows.append({"patron_id": i, "patron_full_name": f"{word(3)}, {word(2)}", "email_address": f"p{i}@mail.example.org",
                     "phone_voice1": f"555-{i:07d}", "organization_id": i % 30})
    for i in range(0, 600, 5):  # a relative with the same last name, phone and address
        last = rows[i]["patron_full_name"].split(",")[0]
        rows.append(rows[i] | {"patron_id": 1000 + i, "patron_full_name": f"{last}, {word(2)}"})
    for i in range(1, 600, 10):  # the same person again, misspelt and with one contact
        name = rows[i]["patron_full_name"]
        at = rng.randrange(1, len(name.split(",")[0]))
        again = {"patron_id": 2000 + i, "patron_full_name": (name[:at] + name[at + 1:]).upper()}
        again |= {"email_address": None} if i % 20 == 1 else {"phone_voice1": None, "email_address": f" P{i}@Mail.example.org "}
        rows.append(rows[i] | again)
        twice.add((i, 2000 + i))
    rows += [{"patron_id": 5000 + i, "patron_full_name": f"{word(3)}, {word(2)}", "phone_voice1": "555 0000", "organization_id": 1}
             for i in range(300)]
    return rows + [{"patron_id": 9000}, {"patron_id": 9001, "patron_full_name": "Nobody", "email_address": " "}], twice


def test_second_registrations_are_found_and_relatives_stay_apart(spark):
    rows, twice = people(random.Random(12))
    found = {(r.patron_id_1, r.patron_id_2): r.probability for r in duplicate_patrons(frame(spark, "patrons", rows)).collect()}
    assert all(0.5 <= p <= 1 for p in found.values())
    assert len(twice & set(found)) >= 0.95 * len(twice)
    assert len(set(found) - twice) <= 0.1 * len(twice), sorted(set(found) - twice)[:9]


def test_without_patrons_or_shared_contacts(spark):
    assert duplicate_patrons(frame(spark, "patrons", [])).count() == 0
    assert duplicate_patrons(frame(spark, "patrons", [{"patron_id": 1, "email_address": "a@example.org"}])).count() == 0
