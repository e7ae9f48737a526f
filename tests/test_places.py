"""Place spellings against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter

from waybill.operators.places import unified_places


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain(uses):
    names = {s: " ".join(unicodedata.normalize("NFC", s).lower().split()) for s in uses}
    totals = Counter()
    for spelling, n in uses.items():
        totals[names[spelling]] += n

    def final(name):
        better = [
            (-n, other)
            for other, n in totals.items()
            if min(len(name), len(other)) >= 5 and n >= 10 * totals[name] and _one_edit(name, other)
            and re.sub("[^0-9]", "", name) == re.sub("[^0-9]", "", other)
        ]
        return final(min(better)[1]) if better else name

    place = {}
    for name in totals:
        place[name] = min((-n, s) for s, n in uses.items() if names[s] == name)[1]
    return {(s, n, place[final(names[s])]) for s, n in uses.items()}


def test_places_equal_a_comparison_of_all_pairs(spark):
    # Made-up names around a few places, with typing errors of errors, digits, accents and odd spaces.
    dice = random.Random(12)
    uses = Counter({"São Bento": 1500, "Sao Bento": 120, "porto": 900, "Rua 10 norte": 400, "Rua 11 norte": 30, "casa": 800})
    for name in [*uses] * 25:
        for _ in range(dice.randint(1, 3)):
            at = dice.randrange(len(name))
            name = name[:at] + dice.choice(["", "x", "o", " ", "\t", " ", "1", name[at].upper()]) + name[at + dice.randint(0, 1) :]
            uses[dice.choice([name, unicodedata.normalize("NFD", name)])] += dice.choice([1, 1, 2, 9, 12])
    rows = [(spelling,) for spelling, n in uses.items() for _ in range(n)] + [(None,)] * 3
    half = len(rows) // 2
    trips = spark.createDataFrame(rows[:half], "LOCAL_INICIO string").selectExpr("LOCAL_INICIO", "NULL AS LOCAL_FIM")
    trips = trips.union(spark.createDataFrame(rows[half:], "LOCAL_FIM string").selectExpr("NULL", "LOCAL_FIM"))
    found = unified_places(trips).collect()
    assert {tuple(r) for r in found} == _plain(uses) and len(found) == len(uses)
    assert len({r.place for r in found}) < len(found) / 2
    assert unified_places(trips.limit(0)).count() == 0


def test_following_corrections_repeats_no_earlier_work(spark):
    # Every further correction once read, spelled out and compared all names anew.
    trips = spark.createDataFrame([("Porto", "porto")] * 60 + [("portu", None)], "LOCAL_INICIO string, LOCAL_FIM string")
    found = unified_places(trips)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "Generate" not in plan
    assert {tuple(r) for r in found.collect()} == {("Porto", 60, "Porto"), ("porto", 60, "Porto"), ("portu", 1, "Porto")}
