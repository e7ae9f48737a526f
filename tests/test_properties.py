"""The daily summary against a brute-force computation in plain Python, on generated trips."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from waybill.operators.summary import daily_summary

RAW = (
    "DATA_INICIO string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, "
    "PROPOSITO string, DISTANCIA string"
)

starts = st.one_of(
    st.none(),
    st.builds(
        lambda m, d, h, mi: f"{m:02d}-{d:02d}-2024 {h}:{mi:02d}",
        st.integers(1, 12), st.integers(1, 31), st.integers(0, 23), st.integers(0, 59),
    ),
    st.sampled_from(["2024-03-12 08:00", "02-30-2024 08:00", "03-12-2024 24:00", " 03-12-2024 8:00", ""]),
)
labels = st.one_of(
    st.none(), st.sampled_from(["Negocio", " Negocio ", "Negócio", "negocio", "Pessoal", "Pessoal\t", "", "  "])
)
purposes = st.one_of(
    st.none(), st.sampled_from(["Reunião", " Reunião ", "Reuniao", "reunião", "Lazer", "", "   "])
)
distances = st.one_of(
    st.none(),
    st.decimals(min_value=-50, max_value=500, places=2, allow_nan=False).map(str),
    st.sampled_from(["1,5", "NaN", "", "1e2", " 7.25 ", "abc"]),
)
trips = st.lists(st.tuples(starts, labels, purposes, distances), max_size=40)


def brute_force(rows):
    """The summary rules, written out row by row."""

    def day(text):
        if text is None:
            return None
        padded = re.sub(r" ([0-9]):", r" 0\1:", text)
        match = re.fullmatch(r"(\d\d)-(\d\d)-(\d{4}) (\d\d):(\d\d)", padded)
        if not match or int(match[4]) > 23 or int(match[5]) > 59:
            return None
        try:
            return dt.date(int(match[3]), int(match[1]), int(match[2]))
        except ValueError:
            return None

    def distance(text):
        if text is None:
            return None
        core = text.strip("".join(chr(c) for c in range(33)))
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", core):
            return None
        try:
            value = Decimal(core).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return value if abs(value) < Decimal("1000000000") else None

    def trim(text):
        return None if text is None else text.strip(" ")

    groups = {}
    for start, category, purpose, dist in rows:
        groups.setdefault(day(start), []).append((trim(category), trim(purpose), distance(dist)))
    out = []
    for key, items in groups.items():
        values = [d for _, _, d in items if d is not None]
        if values:
            mean5 = (sum(values) / len(values)).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
            mean = mean5.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        out.append(
            (
                key,
                len(items),
                sum(c == "Negocio" for c, _, _ in items),
                sum(c == "Pessoal" for c, _, _ in items),
                max(values) if values else None,
                min(values) if values else None,
                mean if values else None,
                sum(p == "Reunião" for _, p, _ in items),
                sum(p is not None and p != "Reunião" for _, p, _ in items),
            )
        )
    return sorted(out, key=repr)


@settings(max_examples=25, deadline=None)
@given(trips)
def test_summary_equals_brute_force(spark, rows):
    frame = spark.createDataFrame([(s, c, "A", "B", p, d) for s, c, p, d in rows], RAW)
    got = sorted((tuple(r) for r in daily_summary(frame).collect()), key=repr)
    assert got == brute_force(rows)
