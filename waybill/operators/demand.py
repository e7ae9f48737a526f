"""Find when demand changed: places of departure whose weekly number of trips shifts to another level."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.cleaning import parse_day
from waybill.schemas import ORIGIN, START

#: Log likelihood that a shift must explain, for each unit of log(weeks). Larger values find fewer shifts.
STRICTNESS = 3.0


def level_starts(counts: np.ndarray, strictness: float = STRICTNESS) -> list[int]:
    """Where each level of a series of counts starts, the first at 0.

    Of all ways to cut the series, the one with the greatest Poisson likelihood counts, less a penalty for each
    cut. Series that vary more from week to week than Poisson counts do get a penalty as many times higher.
    """
    size = len(counts)
    sums = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    pairs = counts[1:] + counts[:-1]
    jumps = np.diff(counts.astype(float))[pairs > 0] ** 2 / pairs[pairs > 0]
    # A squared normal deviate has the median 0.455.
    penalty = strictness * np.log(max(2, size)) * max(1.0, float(np.median(jumps)) / 0.455 if len(jumps) else 1.0)
    best, cut = np.zeros(size + 1), np.zeros(size + 1, dtype=int)
    best[0] = -penalty
    for end in range(1, size + 1):
        total, weeks = sums[end] - sums[:end], end - np.arange(end)
        cost = total - total * np.log(np.maximum(total, 1e-12) / weeks)
        options = best[:end] + cost + penalty
        cut[end] = int(np.argmin(options))
        best[end] = options[cut[end]]
    starts, end = [], size
    while end:
        end = int(cut[end])
        starts.append(end)
    return starts[::-1]


def _splitter(weeks: int, find: Callable[[np.ndarray], list[int]]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def split(series: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(weeks, dtype=np.int64)
        counts[series["week"]] = series["trips"]
        starts = find(counts)
        ends = [*starts[1:], weeks]
        totals = [int(counts[a:b].sum()) for a, b in zip(starts, ends)]
        return pd.DataFrame({ORIGIN: series[ORIGIN].iloc[0], "start": starts, "stop": ends, "trips": totals})

    return split


def volume_shifts(trips: DataFrame, strictness: float = STRICTNESS) -> DataFrame:
    """The periods of steady weekly trip numbers of each place of departure, as landed.

    One row per place and period: ``first_week`` and ``last_week`` (their Mondays), ``trips``, ``weekly_trips``, and
    ``change``, the ratio to the period before; NULL for the first, or after a period without trips. Weeks run from Monday.
    The first and the last week are left out unless trips cover them from end to end, and a week without trips counts as zero.
    Trips are counted by place and week first, so a task gets one row for each week of a place.
    """
    day = F.unix_date(parse_day(START))
    days = trips.select(ORIGIN, day.alias("day")).where("day IS NOT NULL").groupBy(ORIGIN, "day").agg(F.count(F.lit(1)).alias("trips"))
    first, last = days.agg(F.min("day"), F.max("day")).first()
    # Day 4 of the epoch was a Monday.
    monday = 0 if first is None else 4 + -(-(first - 4) // 7) * 7
    weeks = 0 if first is None else max(0, (last + 1 - monday) // 7)
    week = F.floor((F.col("day") - monday) / 7).cast("int")
    series = days.select(ORIGIN, week.alias("week"), "trips").where(F.col("week").between(0, weeks - 1))
    series = series.where(F.col(ORIGIN).isNotNull()).groupBy(ORIGIN, "week").agg(F.sum("trips").alias("trips"))
    periods = series.groupBy(ORIGIN).applyInPandas(
        _splitter(weeks, lambda counts: level_starts(counts, strictness)), f"{ORIGIN} string, start int, stop int, trips long"
    )
    weekly = F.col("trips") / (F.col("stop") - F.col("start"))
    listed = periods.select("*", weekly.alias("weekly_trips"))
    before = F.lag("weekly_trips").over(Window.partitionBy(ORIGIN).orderBy("start"))
    return listed.select(
        ORIGIN,
        F.date_from_unix_date(F.lit(monday) + 7 * F.col("start")).alias("first_week"),
        F.date_from_unix_date(F.lit(monday) + 7 * (F.col("stop") - 1)).alias("last_week"),
        "trips",
        "weekly_trips",
        F.when(before > 0, F.col("weekly_trips") / before).alias("change"),
    )
