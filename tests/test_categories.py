"""Suggested categories on labelled trips whose label was hidden."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from waybill.operators.categories import suggest_categories
from waybill.operators.clean import clean_trips, scan_trips
from waybill.plans.from_files import trip_log

RAW = "DATA_INICIO string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, PROPOSITO string, DISTANCIA string"


def _loss(pairs):
    return sum(-math.log(p if business else 1 - p) for p, business in pairs) / len(pairs)


def test_hidden_labels_are_judged_as_well_as_by_any_single_group(spark, data_root):
    trips = trip_log(spark, f"{data_root}/sf0.1").withColumn("hidden", F.pmod(F.xxhash64("DATA_INICIO", "LOCAL_FIM", "CARGA_EM"), F.lit(10)) == 0)
    # The label travels in the distance column, which is not among the evidence.
    mark = F.when(F.trim("CATEGORIA") == "Negocio", "1").when(F.trim("CATEGORIA") == "Pessoal", "2").otherwise("3")
    marked = trips.withColumns({"DISTANCIA": mark, "CATEGORIA": F.when(~F.col("hidden"), F.col("CATEGORIA"))})
    judged = suggest_categories(marked).where("CATEGORIA IS NULL AND DISTANCIA < 3")
    rows = judged.select("PROPOSITO", "LOCAL_INICIO", "LOCAL_FIM", F.substring("DATA_INICIO", 12, 2), "business_probability", "DISTANCIA").collect()
    assert len(rows) > 15_000
    own = _loss([(r[4], r[5] == 1) for r in rows])
    known = clean_trips(scan_trips(marked)).where("CATEGORIA IN ('Negocio', 'Pessoal')").groupBy(
        "PROPOSITO", "LOCAL_INICIO", "LOCAL_FIM", F.substring("DATA_INICIO", 12, 2)
    )
    known = known.agg(F.count(F.lit(1)), F.count_if(F.col("CATEGORIA") == "Negocio")).collect()
    share = sum(r[5] for r in known) / sum(r[4] for r in known)
    for group in (None, 0, 1, 2, 3):
        counts = defaultdict(lambda: [0, 0])
        for r in known:
            key = group is None or r[group]
            counts[key][0] += r[4]
            counts[key][1] += r[5]
        shares = {key: min(max(b / n, 1e-6), 1 - 1e-6) for key, (n, b) in counts.items() if n >= 100}
        assert own <= _loss([(shares.get(group is None or r[group], share), r[5] == 1) for r in rows]) + 0.02


def test_near_labels_count_and_no_labels_are_needed(spark):
    rows = [("05-01-2025 8:00", c, "A", "B", None, "1") for c in ("negocio", "Negócio ", "PESSOAL\t", "Outros", None, None)]
    trips = spark.createDataFrame(rows, RAW)
    found = [(r.CATEGORIA, r.suggested, r.business_probability) for r in suggest_categories(trips).collect()]
    assert [s for _, s, _ in found[:3]] == ["Negocio", "Negocio", "Pessoal"] and len(found) == 6
    assert all(0 < p < 1 for *_, p in found)
    assert suggest_categories(trips.limit(0)).count() == 0
