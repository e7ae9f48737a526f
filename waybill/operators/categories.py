"""Suggest a category for trips that aren't clearly labelled business or personal."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.clean import clean_trips, scan_trips
from waybill.schemas import BUSINESS, CATEGORY, DAY, DESTINATION, ORIGIN, PERSONAL, PURPOSE, START, TRIP_COLUMNS

#: Coefficients of the model: every purpose, place and hour has one, and rare ones may share it.
COEFFICIENTS = 1 << 16
#: Probability of the category that a label means which differs only in case, accents or white space.
NEAR_MISS = 0.99

_EVIDENCE = ["purpose", "from_place", "to_place", "hour"]


def _with_evidence(cleaned: DataFrame) -> DataFrame:
    """Add what the model sees of a trip, as text; NULL is a value like any other."""
    hour = F.when(F.col(DAY).isNotNull(), F.substring(START, 12, 2))
    columns = dict(zip(_EVIDENCE, (F.col(PURPOSE), F.col(ORIGIN), F.col(DESTINATION), hour)))
    return cleaned.withColumns({name: F.coalesce(F.concat(F.lit("="), c), F.lit("")) for name, c in columns.items()})


def _plain_label(category: Column) -> Column:
    """The label in lower case, without accents (composed or not) and white space."""
    bare = F.regexp_replace(F.lower(category), "[\\s\\u00a0\\u0300-\\u036f]", "")
    return F.translate(bare, "áàâãéêíóôõúç", "aaaaeeiooouc")


def suggest_categories(trips: DataFrame) -> DataFrame:
    """Every trip whose category is neither label, with ``business_probability`` and ``suggested``.

    A logistic model learns from all labelled trips how purpose, places and hour go with business trips. They are
    first counted by these, so the model's passes read few rows, however many trips there are. Half a trip of each
    label without any evidence is added, so that the model stays defined, and the probability between 0
    and 1, without labelled trips. Columns are those of the cleaned trips; repeated rows stay.
    """
    cleaned = _with_evidence(clean_trips(scan_trips(trips)))
    labelled = F.coalesce(F.col(CATEGORY).isin(BUSINESS, PERSONAL), F.lit(False))
    business = (F.col(CATEGORY) == BUSINESS).cast("double").alias("business")
    counts = cleaned.where(labelled).groupBy(*_EVIDENCE, business).agg(F.count(F.lit(1)).cast("double").alias("n"))
    nothing = [F.lit("").alias(name) for name in _EVIDENCE]
    halves = trips.sparkSession.range(2).select(*nothing, F.col("id").cast("double").alias("business"), F.lit(0.5).alias("n"))
    counts = counts.union(halves).persist()
    try:
        total = counts.agg(F.sum("n")).first()[0]
        hasher = FeatureHasher(inputCols=_EVIDENCE, outputCol="features", numFeatures=COEFFICIENTS)
        # The penalty weighs like a single trip, which keeps rare places near the average.
        regression = LogisticRegression(labelCol="business", weightCol="n", regParam=1 / total, standardization=False, maxIter=100)
        model = regression.fit(hasher.transform(counts))
    finally:
        counts.unpersist()

    learned = F.get(vector_to_array("probability"), F.lit(1))
    label = _plain_label(F.col(CATEGORY))
    near_miss = F.when(label == BUSINESS.lower(), NEAR_MISS).when(label == PERSONAL.lower(), 1 - NEAR_MISS)
    probability = F.coalesce(near_miss, F.greatest(F.lit(1e-9), F.least(learned, F.lit(1 - 1e-9))))
    judged = model.transform(hasher.transform(cleaned.where(~labelled))).withColumn("business_probability", probability)
    suggested = F.when(F.col("business_probability") >= 0.5, BUSINESS).otherwise(PERSONAL)
    return judged.select(*TRIP_COLUMNS, DAY, "business_probability", suggested.alias("suggested"))
