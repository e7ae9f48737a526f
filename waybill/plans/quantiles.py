"""Distance quantiles per day, kept current without reading earlier trips again.

Each day has one sketch: a sample of its distances, of bounded size, from which any quantile follows
with a small error of rank. Sketches of the same day merge, so a run only reads the trips landed since
the last one and the stored sketches.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill.functions.cleaning import parse_day, parse_distance
from waybill.schemas import CURATED_LAYER, DAY, DISTANCE, DISTANCE_TYPE, LANDED_AT, START
from waybill.sources.tables import ensure_table, read_table, replace_table

SKETCHES_TABLE = f"{CURATED_LAYER}.distance_sketches"
SKETCHES_SCHEMA = T.StructType(
    [
        T.StructField(DAY, T.DateType(), True),
        T.StructField("distances", T.LongType(), True, {"comment": "Number of known distances of the day."}),
        T.StructField("sketch", T.BinaryType(), True, {"comment": "Sketch of the distances in tenths; NULL without any."}),
        T.StructField("landed_until", T.TimestampType(), True, {"comment": "Trips landed before this time are included."}),
    ]
)
#: Distances that a sketch keeps on each of its levels. The rank of a quantile is then off by about 0.1% at most.
SKETCH_SIZE = 4_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def update_distance_quantiles(
    spark: SparkSession, trips: DataFrame, until: datetime, table: str = SKETCHES_TABLE
) -> DataFrame:
    """Take in the trips landed before ``until`` that no earlier run has, and return the quantiles of each day.

    The table's sketches are replaced at once, together with the time up to which trips are included. So a run that
    is repeated, or stopped and started again, counts no trip twice.
    """
    ensure_table(spark, table, SKETCHES_SCHEMA)
    stored = read_table(spark, table)
    since = stored.agg(F.unix_micros(F.max("landed_until"))).first()[0]
    new = trips.where(F.col(LANDED_AT) < F.lit(until))
    if since is not None:
        new = new.where(F.col(LANDED_AT) >= F.lit(datetime.fromtimestamp(since / 1e6, timezone.utc)))
    tenths = (parse_distance(DISTANCE) * 10).cast("bigint")
    fresh = new.select(parse_day(START).alias(DAY), tenths.alias("tenths")).groupBy(DAY).agg(
        F.count("tenths").alias("distances"), F.kll_sketch_agg_bigint("tenths", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    fresh = fresh.select(F.col(DAY).alias("day"), F.col("distances").alias("more"), F.when(F.col("distances") > 0, F.col("sketch")).alias("new"))
    both = F.when(F.col("sketch").isNotNull() & F.col("new").isNotNull(), F.kll_sketch_merge_bigint("sketch", "new"))
    merged = stored.withColumn("known", F.lit(True)).join(fresh, F.col(DAY).eqNullSafe(F.col("day")), "full_outer").select(
        F.when(F.col("known"), F.col(DAY)).otherwise(F.col("day")).alias(DAY),
        (F.coalesce("distances", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("distances"),
        F.coalesce(both, "sketch", "new").alias("sketch"),
        F.lit(until).alias("landed_until"),
    )
    replace_table(spark, merged, table)
    return distance_quantiles(read_table(spark, table))


def distance_quantiles(sketches: DataFrame) -> DataFrame:
    """The median and upper quantiles of each day's distances; NULL for a day without any."""

    def quantile(q: float):
        tenths = F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
        return F.when(F.col("sketch").isNotNull(), (tenths.cast("decimal(11,0)") / 10).cast(DISTANCE_TYPE))

    return sketches.select(DAY, "distances", *[quantile(q).alias(name) for name, q in QUANTILES.items()])
