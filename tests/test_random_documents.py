"""Race results from randomly shaped documents agree with a plain-Python reading of the rules.

The documents are generated (fixed seed) and made up for the test: fields go
missing, numbers arrive as odd text, lists are empty, bodies are cut short,
requests are fetched several times and answers span pages.
"""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pitlane.plans.tables import race_results
from tests.builders import at, log

POSITIONS = ["1", "2", "3", "10", "\\N", "", " 4", "-1", "3.5", "99999999999", None]
POINTS = ["25", "12.5", "0", "7.25", "abc", "", "1e2", "100.005", None]
NAMES = ["Ann", "Zoë ", "O'Neil", 'Quote "Q"', "Łukasz", "", None]


def _maybe(rng, value, absent=0.2):
    return None if rng.random() < absent else value


def _entry(rng):
    entry = {}
    for key, value in (("position", rng.choice(POSITIONS)), ("points", rng.choice(POINTS)),
                       ("grid", rng.choice(POSITIONS)), ("status", rng.choice(["Finished", "+1 Lap", "Engine", None]))):
        if value is not None and rng.random() > 0.1:
            entry[key] = value
    driver = {k: v for k, v in (("driverId", _maybe(rng, rng.choice(["a", "b", "c"]))),
                                ("code", _maybe(rng, "ABC", 0.5)),
                                ("givenName", _maybe(rng, rng.choice(NAMES))),
                                ("familyName", _maybe(rng, rng.choice(NAMES))),
                                ("nationality", _maybe(rng, "X"))) if v is not None}
    if rng.random() > 0.1:
        entry["Driver"] = driver
    if rng.random() > 0.3:
        entry["Time"] = {"time": rng.choice(["1:30:00.1", "+5.2"])}
    if rng.random() > 0.2:
        entry["Constructor"] = {"name": rng.choice(["Team A", "Team, B", None])}
    return entry


def _body(rng, season, round_):
    races = []
    for _ in range(rng.choice([0, 1, 1, 1, 2])):
        race = {"raceName": _maybe(rng, rng.choice(["Grand Prix", "Rennen"]))}
        if rng.random() > 0.1:
            race["Results"] = [_entry(rng) for _ in range(rng.randint(0, 4))]
        races.append(race)
    table = {"season": rng.choice([str(season), str(season), "x"]), "round": str(round_), "Races": races}
    text = json.dumps({"MRData": {"limit": "30", "offset": "0", "total": "3", "RaceTable": table}},
                      ensure_ascii=False)
    return text[: len(text) // 2] if rng.random() < 0.08 else text


def _responses(rng, count=500):
    rows = []
    for rid in range(1, count + 1):
        season, round_ = 2020, rng.randint(1, 60)
        status = rng.choice([200, 200, 200, 200, 500, None])
        body = _body(rng, season, round_) if status == 200 else None
        rows.append((rid, "results", "s", season, round_, rng.choice([0, 0, 30]),
                     "http://example.invalid", status, body, None,
                     at(rng.randint(0, 50)), at(rng.randint(0, 5000))))
    return rows


def _int(value):
    if not isinstance(value, str) or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", value):
        return None
    number = int(value)
    return number if -2**31 <= number < 2**31 else None


def _points(value):
    if not isinstance(value, str):
        return None
    try:
        number = Decimal(value.strip())
    except InvalidOperation:
        return None
    if not number.is_finite():
        return None
    number = number.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return number if abs(number) < Decimal("10000000") else None


def _expected(rows):
    current = {}
    for row in rows:
        rid, kind, series, season, round_, page, _, status, body, _, fetched, _ = row
        if status != 200:
            continue
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("MRData"), dict):
            continue
        key = (kind, series, season, round_, page)
        if key not in current or (fetched, rid) > current[key][0]:
            current[key] = ((fetched, rid), doc["MRData"])
    out = Counter()
    for (_, series, *_), (_, mrdata) in current.items():
        table = mrdata.get("RaceTable") or {}
        for race in table.get("Races") or []:
            for item in race.get("Results") or []:
                person = item.get("Driver") or {}
                out[(series, _int(table.get("season")), _int(table.get("round")), race.get("raceName"),
                     _int(item.get("grid")), _int(item.get("position")), person.get("code"),
                     person.get("givenName"), person.get("familyName"), person.get("nationality"),
                     _points(item.get("points")), item.get("status"),
                     (item.get("Time") or {}).get("time"), (item.get("Constructor") or {}).get("name"))] += 1
    return out


def test_random_documents_flatten_like_plain_python(spark):
    rng = random.Random(20240107)
    rows = _responses(rng)
    got = Counter(tuple(r) for r in race_results(log(spark, rows)).collect())
    expected = _expected(rows)
    assert sum(expected.values()) > 100
    assert got == expected
