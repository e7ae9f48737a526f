"""DuckDB statements that state what the trip jobs return, used to test them.

Each constant computes one result from the landed tables registered as views
under their own names (``trip_log``, ``trip_daily_prior``,
``trip_upload_lines``). They restate the cleaning rules independently of the
Spark code: DuckDB's regex engine and decimal casts differ from Spark's, so
the patterns are anchored explicitly, ``trim`` names the space it strips and
the mean is rounded with exact integer arithmetic. Landing times are returned
as UTC wall-clock timestamps without a zone, as Spark returns them in a UTC
session.
"""

from __future__ import annotations

# Cleaned trips: hour padded, labels trimmed of U+0020, distance at one
# decimal (plain numbers only), and the day of a valid MM-dd-yyyy HH:mm start.
CLEANED_TRIPS_CTE = r"""
WITH padded AS (
  SELECT *,
    regexp_replace(DATA_INICIO, ' ([0-9]):', ' 0\1:', 'g') AS start_padded,
    regexp_replace(DISTANCIA, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS distance_text
  FROM trip_log
),
cleaned AS (
  SELECT
    start_padded AS DATA_INICIO,
    trim(CATEGORIA, ' ') AS CATEGORIA,
    LOCAL_INICIO,
    LOCAL_FIM,
    trim(PROPOSITO, ' ') AS PROPOSITO,
    CASE WHEN regexp_full_match(distance_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(distance_text AS DECIMAL(10,1)) END AS DISTANCIA,
    CASE WHEN regexp_full_match(start_padded,
        '(0[1-9]|1[0-2])-[0-9]{2}-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]')
        AND substr(start_padded, 7, 4) <> '0000'
      THEN CAST(try_strptime(substr(start_padded, 1, 10), '%m-%d-%Y') AS DATE) END AS DT_REFE,
    DATA_INICIO AS start_raw,
    DISTANCIA AS distance_raw,
    CARGA_EM,
    ARQUIVO
  FROM padded
)
"""

# The eight measures of a day over ``cleaned`` (mean: half away from zero to
# five decimals, then to one, in integers).
_DAILY_MEASURES = """
  CAST(count(*) AS INT) AS QT_CORR,
  CAST(count(*) FILTER (WHERE CATEGORIA = 'Negocio') AS INT) AS QT_CORR_NEG,
  CAST(count(*) FILTER (WHERE CATEGORIA = 'Pessoal') AS INT) AS QT_CORR_PES,
  max(DISTANCIA) AS VL_MAX_DIST,
  min(DISTANCIA) AS VL_MIN_DIST,
  CAST(sign(sum(DISTANCIA)) * (((abs(CAST(sum(DISTANCIA) * 10 AS HUGEINT)) * 20000
      + count(DISTANCIA)) // (2 * nullif(count(DISTANCIA), 0)) + 5000) // 10000) * 0.1
    AS DECIMAL(10,1)) AS VL_AVG_DIST,
  CAST(count(*) FILTER (WHERE PROPOSITO = 'Reunião') AS INT) AS QT_CORR_REUNI,
  CAST(count(*) FILTER (WHERE PROPOSITO <> 'Reunião') AS INT) AS QT_CORR_NAO_REUNI
"""

DAILY_SUMMARY_SQL = (
    CLEANED_TRIPS_CTE + "SELECT DT_REFE," + _DAILY_MEASURES + "FROM cleaned GROUP BY DT_REFE"
)

# For each day and UTC date on which trips of it landed, the summary of all landed by then.
SUMMARY_HISTORY_SQL = CLEANED_TRIPS_CTE + """,
dated AS (SELECT *, CAST(timezone('UTC', CARGA_EM) AS DATE) AS landed_on FROM cleaned),
versions AS (
  SELECT DT_REFE AS day, landed_on AS valid_from,
    lead(landed_on) OVER (PARTITION BY DT_REFE ORDER BY landed_on) AS valid_to
  FROM (SELECT DISTINCT DT_REFE, landed_on FROM dated)
)
SELECT day AS DT_REFE, valid_from, valid_to,""" + _DAILY_MEASURES + """
FROM versions JOIN dated ON day IS NOT DISTINCT FROM DT_REFE AND landed_on <= valid_from
GROUP BY day, valid_from, valid_to
"""

TRIPS_SCAN_SQL = """
SELECT DATA_INICIO, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, PROPOSITO, DISTANCIA FROM trip_log
"""

PADDED_STARTS_SQL = CLEANED_TRIPS_CTE + """
SELECT start_raw, DATA_INICIO AS start_padded FROM cleaned
"""

PARSED_DISTANCES_SQL = CLEANED_TRIPS_CTE + """
SELECT distance_raw, DISTANCIA AS distance FROM cleaned
"""

TRIMMED_LABELS_SQL = """
SELECT CATEGORIA AS category_raw, trim(CATEGORIA, ' ') AS category,
       PROPOSITO AS purpose_raw, trim(PROPOSITO, ' ') AS purpose
FROM trip_log
"""

REFERENCE_DAYS_SQL = CLEANED_TRIPS_CTE + """
SELECT start_raw, DT_REFE FROM cleaned
"""

CLEANED_TRIPS_SQL = CLEANED_TRIPS_CTE + """
SELECT DATA_INICIO, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, PROPOSITO, DISTANCIA, DT_REFE FROM cleaned
"""

BAD_VALUES_SQL = CLEANED_TRIPS_CTE + """
SELECT start_raw AS DATA_INICIO, distance_raw AS DISTANCIA, ARQUIVO,
       timezone('UTC', CARGA_EM) AS CARGA_EM,
       (start_raw IS NOT NULL AND DT_REFE IS NULL) AS bad_start,
       (distance_raw IS NOT NULL AND DISTANCIA IS NULL) AS bad_distance
FROM cleaned
WHERE (start_raw IS NOT NULL AND DT_REFE IS NULL)
   OR (distance_raw IS NOT NULL AND DISTANCIA IS NULL)
"""

DAILY_TRIP_COUNT_SQL = CLEANED_TRIPS_CTE + """
SELECT DT_REFE, CAST(count(*) AS INT) AS QT_CORR FROM cleaned GROUP BY DT_REFE
"""

DAILY_CATEGORY_COUNTS_SQL = (
    "SELECT DT_REFE, QT_CORR_NEG, QT_CORR_PES FROM (" + DAILY_SUMMARY_SQL + ")"
)

DAILY_DISTANCE_STATS_SQL = (
    "SELECT DT_REFE, VL_MAX_DIST, VL_MIN_DIST, VL_AVG_DIST FROM (" + DAILY_SUMMARY_SQL + ")"
)

DAILY_PURPOSE_COUNTS_SQL = (
    "SELECT DT_REFE, QT_CORR_REUNI, QT_CORR_NAO_REUNI FROM (" + DAILY_SUMMARY_SQL + ")"
)

DAILY_TOTALS_SQL = """
SELECT
  CAST(count(DT_REFE) AS BIGINT) AS days,
  CAST(coalesce(sum(QT_CORR) FILTER (WHERE DT_REFE IS NULL), 0) AS BIGINT) AS null_day_trips,
  CAST(coalesce(sum(QT_CORR), 0) AS BIGINT) AS qt_corr,
  CAST(coalesce(sum(QT_CORR_NEG), 0) AS BIGINT) AS qt_corr_neg,
  CAST(coalesce(sum(QT_CORR_PES), 0) AS BIGINT) AS qt_corr_pes,
  CAST(coalesce(sum(QT_CORR_REUNI), 0) AS BIGINT) AS qt_corr_reuni,
  CAST(coalesce(sum(QT_CORR_NAO_REUNI), 0) AS BIGINT) AS qt_corr_nao_reuni
FROM (""" + DAILY_SUMMARY_SQL + ")"

QUALITY_BY_FILE_SQL = CLEANED_TRIPS_CTE + """,
distinct_rows AS (
  SELECT ARQUIVO, count(*) AS n FROM (SELECT DISTINCT * FROM trip_log) GROUP BY ARQUIVO
)
SELECT c.ARQUIVO,
  CAST(count(*) AS BIGINT) AS trips,
  CAST(count(*) FILTER (WHERE start_raw IS NULL) AS BIGINT) AS missing_start,
  CAST(count(*) FILTER (WHERE start_raw IS NOT NULL AND DT_REFE IS NULL) AS BIGINT) AS bad_start,
  CAST(count(*) FILTER (WHERE distance_raw IS NULL) AS BIGINT) AS missing_distance,
  CAST(count(*) FILTER (WHERE distance_raw IS NOT NULL AND DISTANCIA IS NULL) AS BIGINT)
    AS bad_distance,
  CAST(count(*) - any_value(d.n) AS BIGINT) AS repeat_rows
FROM cleaned c JOIN distinct_rows d ON c.ARQUIVO IS NOT DISTINCT FROM d.ARQUIVO
GROUP BY c.ARQUIVO
"""

CATEGORY_VARIANTS_SQL = """
SELECT CATEGORIA, trim(CATEGORIA, ' ') AS cleaned, CAST(count(*) AS BIGINT) AS trips,
  CASE trim(CATEGORIA, ' ') WHEN 'Negocio' THEN 'Negocio' WHEN 'Pessoal' THEN 'Pessoal' END
    AS counted_as
FROM trip_log GROUP BY CATEGORIA
"""

PURPOSE_VARIANTS_SQL = """
SELECT PROPOSITO, trim(PROPOSITO, ' ') AS cleaned, CAST(count(*) AS BIGINT) AS trips,
  CASE WHEN trim(PROPOSITO, ' ') = 'Reunião' THEN 'meeting'
       WHEN PROPOSITO IS NOT NULL THEN 'other' END AS counted_as
FROM trip_log GROUP BY PROPOSITO
"""

LANDING_LATENESS_SQL = CLEANED_TRIPS_CTE + """,
late AS (
  SELECT DT_REFE, CAST(timezone('UTC', CARGA_EM) AS DATE) - DT_REFE AS lateness
  FROM cleaned WHERE DT_REFE IS NOT NULL
)
SELECT DT_REFE, CAST(count(*) AS BIGINT) AS trips, CAST(max(lateness) AS INT) AS max_lateness_days,
  CAST(count(*) FILTER (WHERE lateness > 7) AS BIGINT) AS late_7d,
  CAST(count(*) FILTER (WHERE lateness > 30) AS BIGINT) AS late_30d
FROM late GROUP BY DT_REFE
"""

ROUTE_COUNTS_SQL = CLEANED_TRIPS_CTE + """
SELECT DT_REFE, LOCAL_INICIO, LOCAL_FIM,
  CAST(count(*) AS BIGINT) AS trips,
  CAST(count(DISTANCIA) AS BIGINT) AS trips_with_distance,
  CAST(sum(DISTANCIA) AS DECIMAL(20,1)) AS total_distance,
  max(DISTANCIA) AS max_distance
FROM cleaned GROUP BY DT_REFE, LOCAL_INICIO, LOCAL_FIM
"""

# Trips under way: a running sum over all minutes at which a trip starts or ends, and midnights.
PEAK_TRIPS_SQL = r"""
WITH typed AS (
  SELECT regexp_replace(DATA_INICIO, ' ([0-9]):', ' 0\1:', 'g') AS a,
    regexp_replace(DATA_FIM, ' ([0-9]):', ' 0\1:', 'g') AS b
  FROM trip_log
),
times AS (
  SELECT try_strptime(a, '%m-%d-%Y %H:%M') AS a, try_strptime(b, '%m-%d-%Y %H:%M') AS b FROM typed
  WHERE regexp_full_match(a, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') AND substr(a, 7, 4) <> '0000'
    AND regexp_full_match(b, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') AND substr(b, 7, 4) <> '0000'
),
counted AS (SELECT a, b FROM times WHERE b > a),
changes AS (
  SELECT a AS t, 1 AS change, 1 AS started FROM counted
  UNION ALL SELECT b, -1, 0 FROM counted
  UNION ALL SELECT date_trunc('day', a), 0, 0 FROM counted
),
running AS (
  SELECT t, sum(started) AS started, sum(sum(change)) OVER (ORDER BY t) AS under_way FROM changes GROUP BY t
)
SELECT CAST(t AS DATE) AS DT_REFE, CAST(sum(started) AS BIGINT) AS trips,
  CAST(max(under_way) AS BIGINT) AS peak_trips,
  strftime(first(t ORDER BY under_way DESC, t), '%H:%M') AS peak_at
FROM running GROUP BY CAST(t AS DATE) HAVING sum(started) > 0
"""

MONTHLY_DISTANCES_SQL = CLEANED_TRIPS_CTE + """,
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(DT_REFE)), max(DT_REFE), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM cleaned
  UNION ALL SELECT NULL WHERE EXISTS (SELECT 1 FROM cleaned WHERE DT_REFE IS NULL)
),
sums AS (
  SELECT m.month, count(c.ok) AS trips,
    coalesce(sum(DISTANCIA), 0) AS distance,
    coalesce(sum(DISTANCIA) FILTER (WHERE CATEGORIA = 'Negocio'), 0) AS business,
    coalesce(sum(DISTANCIA) FILTER (WHERE CATEGORIA = 'Pessoal'), 0) AS personal
  FROM months m LEFT JOIN (SELECT *, 1 AS ok FROM cleaned) c
    ON m.month IS NOT DISTINCT FROM CAST(date_trunc('month', c.DT_REFE) AS DATE)
  GROUP BY m.month
)
SELECT month, trips, CAST(distance AS DECIMAL(20,1)) AS distance,
  CAST(business AS DECIMAL(20,1)) AS business_distance, CAST(personal AS DECIMAL(20,1)) AS personal_distance,
  CASE WHEN distance <> 0 THEN CAST(business AS DOUBLE) / CAST(distance AS DOUBLE) END AS business_share,
  CASE WHEN month IS NOT NULL THEN
    CAST(sum(business) OVER (PARTITION BY year(month) ORDER BY month) AS DECIMAL(20,1)) END AS business_distance_ytd
FROM sums
"""

MONTHLY_TOTALS_SQL = CLEANED_TRIPS_CTE + """,
months AS (SELECT *, CAST(date_trunc('month', DT_REFE) AS DATE) AS month FROM cleaned)
SELECT grouping(month) = 0 AS by_month, grouping(CATEGORIA) = 0 AS by_category, grouping(PROPOSITO) = 0 AS by_purpose,
  month, CATEGORIA, PROPOSITO, CAST(count(*) AS BIGINT) AS trips,
  CAST(coalesce(sum(DISTANCIA), 0) AS DECIMAL(20,1)) AS distance,
  CAST(count(DISTINCT {'a': LOCAL_INICIO, 'b': LOCAL_FIM})
    FILTER (WHERE LOCAL_INICIO IS NOT NULL AND LOCAL_FIM IS NOT NULL) AS BIGINT) AS routes
FROM months GROUP BY CUBE (month, CATEGORIA, PROPOSITO) HAVING count(*) > 0
"""

# Spellings with the same name are one place. A name goes on to the most used name one edit away that has at
# least ten times its uses, as often as there is one.
PLACE_SPELLINGS_SQL = r"""
WITH RECURSIVE uses AS (
  SELECT spelling, count(*) AS uses,
    trim(regexp_replace(lower(nfc_normalize(spelling)), '[\s\x{A0}]+', ' ', 'g')) AS name
  FROM (SELECT unnest([LOCAL_INICIO, LOCAL_FIM]) AS spelling FROM trip_log) WHERE spelling IS NOT NULL GROUP BY ALL
),
names AS (
  SELECT name, CAST(sum(uses) AS BIGINT) AS uses, first(spelling ORDER BY uses DESC, spelling) AS place,
    regexp_replace(name, '[^0-9]', '', 'g') AS digits
  FROM uses GROUP BY name
),
steps AS (
  SELECT a.name, first(b.name ORDER BY b.uses DESC, b.name) AS corrected
  FROM names a JOIN names b ON b.uses >= 10 * a.uses AND a.digits = b.digits
    AND abs(length(a.name) - length(b.name)) <= 1 AND length(a.name) >= 5 AND length(b.name) >= 5
  WHERE levenshtein(a.name, b.name) = 1 GROUP BY a.name
),
walk AS (
  SELECT name, name AS reached FROM names
  UNION ALL SELECT walk.name, corrected FROM walk JOIN steps ON steps.name = reached
),
final AS (SELECT name, reached FROM walk WHERE reached NOT IN (SELECT name FROM steps))
SELECT spelling, CAST(u.uses AS BIGINT) AS uses, place
FROM uses u JOIN final USING (name) JOIN names n ON n.name = reached
"""

# The median in tenths: the mean of the two middle values, halves away from zero.
FILLED_DISTANCES_SQL = CLEANED_TRIPS_CTE + """,
ranked AS (
  SELECT LOCAL_INICIO, LOCAL_FIM, CAST(DISTANCIA * 10 AS BIGINT) AS tenths,
    row_number() OVER (PARTITION BY LOCAL_INICIO, LOCAL_FIM ORDER BY DISTANCIA) AS place,
    count(*) OVER (PARTITION BY LOCAL_INICIO, LOCAL_FIM) AS n
  FROM cleaned WHERE DISTANCIA IS NOT NULL
),
twice AS (
  SELECT LOCAL_INICIO, LOCAL_FIM, min(tenths) + max(tenths) AS twice
  FROM ranked WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY LOCAL_INICIO, LOCAL_FIM
),
typical AS (
  SELECT LOCAL_INICIO, LOCAL_FIM, CAST(sign(twice) * ((abs(twice) + 1) // 2) * 0.1 AS DECIMAL(10,1)) AS typical FROM twice
)
SELECT DATA_INICIO, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, PROPOSITO,
  coalesce(DISTANCIA, typical) AS DISTANCIA, DT_REFE,
  CASE WHEN DISTANCIA IS NOT NULL THEN 'typed' WHEN typical IS NOT NULL THEN 'route' END AS distance_source
FROM cleaned LEFT JOIN typical USING (LOCAL_INICIO, LOCAL_FIM)
"""

PUBLISH_DIFF_SQL = "WITH fresh AS (" + DAILY_SUMMARY_SQL + """)
SELECT coalesce(p.DT_REFE, f.DT_REFE) AS DT_REFE,
  CASE WHEN p.QT_CORR IS NULL THEN 'added'
       WHEN f.QT_CORR IS NULL THEN 'removed'
       WHEN p.QT_CORR IS NOT DISTINCT FROM f.QT_CORR
        AND p.QT_CORR_NEG IS NOT DISTINCT FROM f.QT_CORR_NEG
        AND p.QT_CORR_PES IS NOT DISTINCT FROM f.QT_CORR_PES
        AND p.VL_MAX_DIST IS NOT DISTINCT FROM f.VL_MAX_DIST
        AND p.VL_MIN_DIST IS NOT DISTINCT FROM f.VL_MIN_DIST
        AND p.VL_AVG_DIST IS NOT DISTINCT FROM f.VL_AVG_DIST
        AND p.QT_CORR_REUNI IS NOT DISTINCT FROM f.QT_CORR_REUNI
        AND p.QT_CORR_NAO_REUNI IS NOT DISTINCT FROM f.QT_CORR_NAO_REUNI THEN 'same'
       ELSE 'changed' END AS status,
  p.QT_CORR AS prior_qt_corr,
  f.QT_CORR AS fresh_qt_corr
FROM trip_daily_prior p FULL OUTER JOIN fresh f ON p.DT_REFE IS NOT DISTINCT FROM f.DT_REFE
"""

CURATED_LISTING_SQL = """
SELECT * FROM (VALUES ('silver_layer', 'info_corridas_do_dia', false))
  AS t(namespace, table_name, is_temporary)
"""


# Uploaded lines, each classified as header, empty, record or reject.
# A field value drops its quotes and undoubles "" inside; empty unquoted is NULL.
def _field_value(field: str) -> str:
    return (
        f"CASE WHEN starts_with({field}, '\"') "
        f"THEN replace(substr({field}, 2, length({field}) - 2), '\"\"', '\"') "
        f"WHEN {field} = '' THEN NULL ELSE {field} END"
    )


_CSV_FIELD = '"[^"]*(?:""[^"]*)*"|[^,"][^,]*|'

UPLOAD_LINES_CTE = (
    r"""
WITH base AS (
  SELECT upload_id, line_no, file_name, uploaded_at, line,
    regexp_replace(line, '\r$', '') AS text
  FROM trip_upload_lines
),
headers AS (
  SELECT upload_id,
    list_transform(
      regexp_extract_all(',' || regexp_replace(text, '^\x{FEFF}', ''), ',("""
    + _CSV_FIELD
    + """)', 1),
      lambda f: upper("""
    + _field_value("f")
    + """)) AS names
  FROM base WHERE line_no = 1
),
kinds AS (
  SELECT b.*, h.names,
    regexp_full_match(',' || b.text, '(,("""
    + _CSV_FIELD
    + """))+') AS quoted_ok,
    regexp_extract_all(',' || b.text, ',("""
    + _CSV_FIELD
    + """)', 1) AS fields
  FROM base b LEFT JOIN headers h USING (upload_id)
),
classified AS (
  SELECT *,
    CASE WHEN line_no = 1 THEN 'header'
         WHEN text = '' THEN 'empty'
         WHEN NOT quoted_ok OR names IS NULL OR len(fields) <> len(names) THEN 'reject'
         ELSE 'record' END AS kind,
    CASE WHEN line_no = 1 OR text = '' THEN NULL
         WHEN NOT quoted_ok THEN 'bad_quote'
         WHEN names IS NULL THEN 'no_header'
         WHEN len(fields) <> len(names) THEN 'field_count' END AS reason
  FROM kinds
)
"""
)

LANDED_UPLOADS_SQL = (
    UPLOAD_LINES_CTE
    + "SELECT upload_id, line_no, "
    + ", ".join(
        _field_value(f"fields[list_position(names, '{c}')]") + f" AS {c}"
        for c in [
            "DATA_INICIO",
            "DATA_FIM",
            "CATEGORIA",
            "LOCAL_INICIO",
            "LOCAL_FIM",
            "DISTANCIA",
            "PROPOSITO",
        ]
    )
    + " FROM classified WHERE kind = 'record'"
)

UPLOAD_REJECTS_SQL = (
    UPLOAD_LINES_CTE
    + "SELECT upload_id, line_no, reason, text AS line FROM classified WHERE kind = 'reject'"
)

UPLOAD_REPORT_SQL = (
    UPLOAD_LINES_CTE
    + """,
per_upload AS (
  SELECT upload_id, min(file_name) AS file_name, min(uploaded_at) AS uploaded_at,
    CAST(count(*) AS BIGINT) AS lines,
    CAST(count(*) FILTER (WHERE kind = 'record') AS BIGINT) AS records,
    CAST(count(*) FILTER (WHERE kind = 'reject') AS BIGINT) AS rejects,
    CAST(count(*) FILTER (WHERE kind = 'empty') AS BIGINT) AS empty_lines,
    list(struct_pack(n := line_no, l := line) ORDER BY line_no) AS content
  FROM classified GROUP BY upload_id
)
SELECT upload_id, file_name, timezone('UTC', uploaded_at) AS uploaded_at,
  lines, records, rejects, empty_lines,
  CASE WHEN first_value(upload_id) OVER w <> upload_id THEN first_value(upload_id) OVER w END
    AS repeat_of
FROM per_upload
WINDOW w AS (PARTITION BY file_name, content ORDER BY uploaded_at, upload_id)
"""
)

# The daily summary of the landed upload records.
UPLOADS_DAILY_SQL = (
    "WITH trip_log AS (SELECT *, CAST(NULL AS TIMESTAMPTZ) AS CARGA_EM, "
    + "CAST(NULL AS VARCHAR) AS ARQUIVO FROM ("
    + LANDED_UPLOADS_SQL
    + "))"
    + DAILY_SUMMARY_SQL.replace("WITH padded AS", ", padded AS", 1)
)

UPLOAD_REJECT_REASONS_SQL = (
    UPLOAD_LINES_CTE
    + """SELECT file_name, reason, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT upload_id) AS BIGINT) AS uploads
FROM classified WHERE kind = 'reject' GROUP BY file_name, reason"""
)

# The curated table's columns after a refresh: position, name, type and comment.
CURATED_SCHEMA_SQL = """
SELECT * FROM (VALUES
  (1, 'DT_REFE', 'date', 'Reference day: the calendar day the trip started.'),
  (2, 'QT_CORR', 'int', 'Number of trips that started on the day.'),
  (3, 'QT_CORR_NEG', 'int', 'Number of trips in the business category (Negocio).'),
  (4, 'QT_CORR_PES', 'int', 'Number of trips in the personal category (Pessoal).'),
  (5, 'VL_MAX_DIST', 'decimal(10,1)', 'Longest distance of a single trip on the day.'),
  (6, 'VL_MIN_DIST', 'decimal(10,1)', 'Shortest distance of a single trip on the day.'),
  (7, 'VL_AVG_DIST', 'decimal(10,1)', 'Mean trip distance on the day.'),
  (8, 'QT_CORR_REUNI', 'int', 'Number of trips whose purpose is a meeting (Reunião).'),
  (9, 'QT_CORR_NAO_REUNI', 'int', 'Number of trips with a declared purpose other than a meeting.')
) AS t(position, col_name, data_type, comment)
"""
