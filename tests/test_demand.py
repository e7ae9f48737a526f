"""Shifts in weekly trip numbers: planted ones are found, and none in steady series."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np

from waybill.operators.demand import level_starts, volume_shifts


def _plain_best(counts, penalty):
    """The cheapest of all ways to cut a short series."""

    def cost(part):
        total = sum(part)
        return total - total * np.log(total / len(part)) if total else 0.0

    ways = (
        (0, *cuts) for n in range(len(counts)) for cuts in itertools.combinations(range(1, len(counts)), n)
    )
    return min(ways, key=lambda way: sum(cost(counts[a:b]) for a, b in zip(way, [*way[1:], len(counts)])) + penalty * len(way))


def test_levels_are_the_best_of_all_cuts():
    dice = np.random.default_rng(17)
    for _ in range(40):
        counts = np.concatenate([dice.poisson(level, dice.integers(2, 5)) for level in dice.choice([3, 9, 30], 3)])
        pairs = counts[1:] + counts[:-1]
        jumps = np.diff(counts.astype(float))[pairs > 0] ** 2 / pairs[pairs > 0]
        penalty = 0.4 * np.log(len(counts)) * max(1.0, np.median(jumps) / 0.455)
        assert tuple(level_starts(counts, 0.4)) == _plain_best(counts.tolist(), penalty)


def test_steady_series_have_one_level():
    dice = np.random.default_rng(18)
    assert sum(len(level_starts(dice.poisson(level, 104))) > 1 for level in [0.2, 3, 40, 900] * 50) <= 4


def test_planted_shifts_of_a_table(spark):
    # Made-up trips: "A" doubles in its ninth full week, "B" stays; the first days are part of a week only.
    start = dt.date(2024, 1, 3)  # a Wednesday
    rows = []
    for day in range(7 * 20):
        text = f"{start + dt.timedelta(days=day):%m-%d-%Y} 8:00"
        week = (day - 5) // 7
        rows += [(text, "A")] * (40 if week >= 8 else 20) + [(text, "B")] * 10
    rows += [("bad", "A"), (None, "B"), (rows[0][0], None)]
    found = volume_shifts(spark.createDataFrame(rows, "DATA_INICIO string, LOCAL_INICIO string"))
    weeks = [dt.date(2024, 1, 8) + dt.timedelta(weeks=n) for n in (0, 7, 8, 18)]
    assert sorted(map(tuple, found.collect()), key=repr) == [
        ("A", weeks[0], weeks[1], 1120, 140.0, None),
        ("A", weeks[2], weeks[3], 3080, 280.0, 2.0),
        ("B", weeks[0], weeks[3], 1330, 70.0, None),
    ]
    assert volume_shifts(spark.createDataFrame(rows[-3:], "DATA_INICIO string, LOCAL_INICIO string").limit(2)).count() == 0
