"""Names, labels and table schemas shared by every job.

The raw column names, the label values and the curated table's layout are
what the trip files and the readers of the curated table rely on: upstream
files use these names and downstream readers query these columns, so they are
kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip columns, as landed.
START = "DATA_INICIO"
END = "DATA_FIM"
CATEGORY = "CATEGORIA"
ORIGIN = "LOCAL_INICIO"
DESTINATION = "LOCAL_FIM"
DISTANCE = "DISTANCIA"
PURPOSE = "PROPOSITO"
LANDED_AT = "CARGA_EM"
LANDING_FILE = "ARQUIVO"

# Derived day of a trip.
DAY = "DT_REFE"

# The six columns the daily job reads, in the order it reads them.
TRIP_COLUMNS = [START, CATEGORY, ORIGIN, DESTINATION, PURPOSE, DISTANCE]

# The seven columns of an uploaded trip file (any order in the file's header).
UPLOAD_COLUMNS = [START, END, CATEGORY, ORIGIN, DESTINATION, DISTANCE, PURPOSE]

# Label values the summary counts. They are compared by exact code points:
# "Negocio" has no accent, "Reunião" has a composed "ã" (U+00E3).
BUSINESS = "Negocio"
PERSONAL = "Pessoal"
MEETING = "Reunião"


# Default catalog names of the two layers and their tables.
RAW_LAYER = "bronze_layer"
CURATED_LAYER = "silver_layer"
RAW_TABLE = f"{RAW_LAYER}.tb_info_transportes"
REJECTS_TABLE = f"{RAW_LAYER}.tb_info_transportes_rejects"
DAILY_TABLE = f"{CURATED_LAYER}.info_corridas_do_dia"

DISTANCE_TYPE = T.DecimalType(10, 1)


def _field(name: str, dtype: T.DataType, comment: str) -> T.StructField:
    return T.StructField(name, dtype, True, {"comment": comment})


# The curated daily table: one row per start day. The comments document each
# column in the catalog and must survive every overwrite.
DAILY_SCHEMA = T.StructType(
    [
        _field(DAY, T.DateType(), "Reference day: the calendar day the trip started."),
        _field("QT_CORR", T.IntegerType(), "Number of trips that started on the day."),
        _field("QT_CORR_NEG", T.IntegerType(), "Number of trips in the business category (Negocio)."),
        _field("QT_CORR_PES", T.IntegerType(), "Number of trips in the personal category (Pessoal)."),
        _field("VL_MAX_DIST", DISTANCE_TYPE, "Longest distance of a single trip on the day."),
        _field("VL_MIN_DIST", DISTANCE_TYPE, "Shortest distance of a single trip on the day."),
        _field("VL_AVG_DIST", DISTANCE_TYPE, "Mean trip distance on the day."),
        _field("QT_CORR_REUNI", T.IntegerType(), "Number of trips whose purpose is a meeting (Reunião)."),
        _field(
            "QT_CORR_NAO_REUNI",
            T.IntegerType(),
            "Number of trips with a declared purpose other than a meeting.",
        ),
    ]
)

DAILY_COLUMNS = [f.name for f in DAILY_SCHEMA.fields]
COUNT_COLUMNS = ["QT_CORR", "QT_CORR_NEG", "QT_CORR_PES", "QT_CORR_REUNI", "QT_CORR_NAO_REUNI"]
DISTANCE_COLUMNS = ["VL_MAX_DIST", "VL_MIN_DIST", "VL_AVG_DIST"]
MEASURE_COLUMNS = DAILY_COLUMNS[1:]

# Raw trips as landed from uploaded files: every value kept as text.
LANDED_UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in UPLOAD_COLUMNS]
)

# Quarantine of uploaded lines that are not trip records.
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Trips landed run by run: each landing is one partition of the tables below.
LANDING = "landing"
LANDED_TRIPS_TABLE = f"{RAW_LAYER}.tb_info_transportes_landings"
LANDED_DAYS_TABLE = f"{LANDED_TRIPS_TABLE}_days"
LANDED_REJECTS_TABLE = f"{LANDED_TRIPS_TABLE}_rejects"
LANDED_UPLOADS_TABLE = f"{LANDED_TRIPS_TABLE}_uploads"

# One row per landed upload: its file and when it was uploaded.
UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), True),
        T.StructField(LANDING_FILE, T.StringType(), True),
        T.StructField(LANDED_AT, T.TimestampType(), True),
    ]
)

# Raw trips with the upload they came from; without one for trips landed as records.
LANDED_TRIPS_SCHEMA = T.StructType(LANDED_UPLOAD_SCHEMA.fields + UPLOADS_SCHEMA.fields[1:])

# What each landing adds to each day's summary.
DAY_PARTS_SCHEMA = T.StructType(
    [T.StructField(DAY, T.DateType(), True)]
    + [T.StructField(c, T.LongType(), True) for c in ("QT_CORR", "QT_CORR_NEG", "QT_CORR_PES")]
    + [T.StructField(c, DISTANCE_TYPE, True) for c in ("VL_MAX_DIST", "VL_MIN_DIST")]
    + [T.StructField("total_distance", T.DecimalType(20, 1), True)]
    + [T.StructField(c, T.LongType(), True) for c in ("distances", "QT_CORR_REUNI", "QT_CORR_NAO_REUNI")]
)
