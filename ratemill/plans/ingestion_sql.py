"""DuckDB SQL reference implementations of the ingestion jobs."""

from ratemill.plans.records import LEVELS, RATES, RAW_TYPES
from ratemill.plans.records_sql import RAW, render_per_column, without_nan
from ratemill.sources.delimited import NULL_TOKENS

_TYPES = RAW_TYPES | {"rate": "string"}
_IS_INTEGER = (
    "(regexp_full_match(@, '[+-]?[0-9]+') AND try_cast(@ AS BIGINT) IS NOT NULL)"
)
_IS_DECIMAL = (
    r"(regexp_full_match(@, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND coalesce(isfinite(try_cast(@ AS DOUBLE)), false))"
)
_INTEGER = _IS_INTEGER.replace("@", "v")
_DECIMAL = _IS_DECIMAL.replace("@", "v")

_LINES = rf"""(
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS body,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS written,
           [if(f IN {NULL_TOKENS}, NULL, f) FOR f IN written] AS fields
    FROM csv_lines)"""
_VALUES = ", ".join(
    f"if(status = 'ok', fields[{pos}], NULL)::{dtype} AS {name}"
    for pos, (name, dtype) in enumerate(_TYPES.items(), 1)
)

INGEST_RAW_CSV = f"""
WITH lines AS MATERIALIZED (FROM {_LINES} WHERE line_no > 0 AND body != ''),
cells AS (
    SELECT *, fields[place] AS v, {list(_TYPES)}[place] AS name, {list(_TYPES.values())}[place] AS kind
    FROM (SELECT *, generate_subscripts(fields, 1) AS place FROM lines)),
judged AS (
    SELECT file_name, line_no, fields, CASE
        WHEN count(*) != {len(RAW_TYPES)} + ends_with(file_name, 'training_data.csv')::INT THEN 'field_count'
        WHEN bool_or(if(v IS NULL, name = 'id',
                        (kind = 'bigint' AND NOT {_INTEGER}) OR (kind = 'double' AND NOT {_DECIMAL})))
            THEN 'bad_number'
        WHEN bool_or((kind = 'string' AND v IS NULL) OR (name = 'x24' AND v NOT IN {LEVELS["x24"]})
                     OR (name = 'x25' AND v NOT IN {LEVELS["x25"]}) OR (name = 'rate' AND v NOT IN {RATES}))
            THEN 'bad_category'
        ELSE 'ok' END AS status
    FROM cells GROUP BY file_name, line_no, fields)
SELECT file_name, line_no, status, {_VALUES} FROM judged
"""

CSV_SCHEMA_INFERENCE = f"""
WITH lines AS MATERIALIZED {_LINES},
headers AS (SELECT file_name, body, written, generate_subscripts(written, 1) AS place FROM lines WHERE line_no = 0),
cells AS (
    SELECT h.file_name, (place - 1)::INT AS column_no, h.written[place] AS column_name, line_no, fields[place] AS v
    FROM headers h LEFT JOIN lines l
    ON l.file_name = h.file_name AND len(fields) = len(h.written) AND l.body NOT IN ('', h.body))
SELECT file_name, column_no, column_name,
       CASE WHEN count(v) = 0 THEN 'double' WHEN count(v) = count(v) FILTER ({_INTEGER}) THEN 'bigint'
            WHEN count(v) = count(v) FILTER ({_DECIMAL}) THEN 'double' ELSE 'string' END AS inferred_type,
       count(line_no) AS row_count, count(line_no) - count(v) AS null_count
FROM cells GROUP BY ALL
"""

_SCORE = f"if({_IS_DECIMAL}, try_cast(@ AS DOUBLE), NULL)"

SCORE_LOG_TO_TABLE = rf"""
WITH logs AS (
    SELECT log_name, [regexp_replace(line, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
                      FOR line IN string_split_regex(regexp_replace(log_text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')]
                      AS lines
    FROM score_logs WHERE log_text != ''),
records AS (
    SELECT log_name, start // 6 AS record_no, lines[start + 1:start + 6] AS own
    FROM (SELECT *, unnest(range(0, len(lines), 6)) AS start FROM logs))
SELECT log_name, record_no, own[1] AS submission, {_SCORE.replace("@", "own[4]")} AS private_score,
       {_SCORE.replace("@", "own[6]")} AS public_score, own[2] AS details,
       private_score IS NOT NULL AND public_score IS NOT NULL AS is_valid
FROM records
"""

_DOUBLES = [name for name, dtype in RAW_TYPES.items() if dtype == "double"]
EXPORT_RAW_CSV = f"SELECT * REPLACE ({render_per_column(without_nan('@') + ' AS @', _DOUBLES)}) FROM {RAW}"
