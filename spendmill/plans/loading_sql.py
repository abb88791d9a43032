"""DuckDB SQL equivalents of the loading jobs, excluding load timestamps and error messages."""

from spendmill import schema
from spendmill.plans.cleaning_sql import (
    DATE_IN_FILE_FORMAT,
    DIMENSIONS_AND_MEASURES,
    OVERFLOW,
    with_file_date_format,
)
from spendmill.plans.shared_sql import (
    COMPARISON,
    FIELDS,
    KEY,
    KPIS,
    METRICS,
    MONTH,
    SPEND,
    SUMS,
    current_and_previous_sums,
    strip,
    window_sums,
)

_REQUIRED_COLUMNS = list(schema.FIELDS)
_LANDED_FILES = """
    SELECT file_path AS source_file_name, landed_at, content FROM landing_files
    WHERE NOT contains(file_path, '/') AND lower(file_path) LIKE '%.csv'"""
_IS_LOADED = "source_file_name IN (SELECT source_file_name FROM ads_spend)"
_QUOTED_FIELD_PATTERN = '"((?:[^"]|"")*)"'


def _build_parse_ctes(files_query: str = _LANDED_FILES) -> str:
    """Build the CTEs that parse and validate CSV files: `header`, `records`, `verdicts` and `cleaned`."""
    pivot_columns = ", ".join(
        f"nullif(any_value(text) FILTER (name = '{field}'), '') AS {field}"
        for field in _REQUIRED_COLUMNS
    )
    return rf"""
    WITH files AS MATERIALIZED ({files_query}),
    tokens AS (
        SELECT source_file_name, unnest(found) AS token, generate_subscripts(found, 1) AS token_no FROM (
            SELECT source_file_name, regexp_extract_all(
                regexp_replace(content, '^\x{{FEFF}}', '') || chr(10),
                '{_QUOTED_FIELD_PATTERN}([^",\r\n][^,\r\n]*)?[,\r\n]|"(?s:.*)|[^,\r\n]*[,\r\n]') AS found
            FROM files)),
    lines AS (
        SELECT *, token[:-2] AS written, regexp_full_match(token, '"([^"]|"")*') AS is_open,
            count(*) FILTER (token[-1] <> ',') OVER (
                PARTITION BY source_file_name ORDER BY token_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
        FROM tokens),
    cells AS MATERIALIZED (
        SELECT source_file_name, is_open, dense_rank() OVER (PARTITION BY source_file_name ORDER BY line) - 1 AS row_id,
            row_number() OVER (PARTITION BY source_file_name, line ORDER BY token_no) AS place,
            if(written LIKE '"%', replace(regexp_extract(written, '^{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
                || regexp_replace(written, '^{_QUOTED_FIELD_PATTERN}', ''), written) AS text
        FROM (
            SELECT * FROM lines
            QUALIFY count(*) OVER (PARTITION BY source_file_name, line) > 1
                OR NOT regexp_full_match(written, '[ \t]*'))),
    header AS (
        SELECT source_file_name, place, {strip("text")} AS name FROM cells WHERE row_id = 0
        QUALIFY NOT bool_or(is_open) OVER (PARTITION BY source_file_name)),
    wanted AS (SELECT source_file_name, name, min(place) AS place FROM header WHERE name IN {_REQUIRED_COLUMNS} GROUP BY ALL),
    well_formed AS (
        SELECT source_file_name FROM wanted GROUP BY ALL HAVING count(*) = 10
        INTERSECT
        SELECT source_file_name FROM cells GROUP BY ALL
        HAVING NOT bool_or(is_open) AND max(place) = max(place) FILTER (row_id = 0)),
    records AS MATERIALIZED (
        SELECT source_file_name, row_id, {pivot_columns}
        FROM cells JOIN well_formed USING (source_file_name) LEFT JOIN wanted USING (source_file_name, place)
        WHERE row_id > 0 GROUP BY ALL),
    sound AS (FROM well_formed EXCEPT SELECT source_file_name FROM records WHERE {OVERFLOW}),
    verdicts AS (SELECT *, source_file_name IN (FROM sound) AS is_sound FROM files),
    cleaned AS (
        SELECT {DATE_IN_FILE_FORMAT} AS date, {DIMENSIONS_AND_MEASURES}, source_file_name
        FROM {with_file_date_format("records")} JOIN sound USING (source_file_name))"""


def _build_load_ctes(files_query: str = _LANDED_FILES) -> str:
    """Extend `_build_parse_ctes` with the `appended` (new rows) and `outcomes` (per-file load results) CTEs."""
    return f"""{_build_parse_ctes(files_query)},
    appended AS (SELECT * FROM cleaned WHERE NOT {_IS_LOADED}),
    outcomes AS (
        SELECT * REPLACE (coalesce(row_count, 0) AS row_count),
            CASE WHEN {_IS_LOADED} THEN 'SKIPPED' WHEN is_sound THEN 'INSERTED' ELSE 'ERROR' END AS status
        FROM verdicts LEFT JOIN (
            SELECT source_file_name, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date, {SUMS}
            FROM appended GROUP BY ALL) USING (source_file_name))"""


SANITIZE_FILE_NAMES = r"""
    SELECT upload_id, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
            remote_name, '\\[nrt]', '', 'g'), '[^ -~]', '', 'g'), '[\\<>:"|?*]', '', 'g'), '(?i)\.csv$', '.csv')
        ) AS safe_name, safe_name IS DISTINCT FROM remote_name AS changed
    FROM uploads"""

_DEDUPLICATED_UPLOADS = """
    SELECT *, count(*) OVER (PARTITION BY source_file_name) - 1 AS overwritten FROM (
        SELECT *, strftime(timezone('UTC', fetched_at), 'ads_spend_%Y%m%d_%H%M%S.csv') AS source_file_name
        FROM uploads WHERE content IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY source_file_name ORDER BY fetched_at DESC, upload_id DESC) = 1"""

LAND_UPLOADS = f"""
    SELECT source_file_name AS file_name, upload_id, strlen(content) AS size_bytes,
        sha256(content) AS sha256, overwritten
    FROM ({_DEDUPLICATED_UPLOADS})"""

INGEST_UPLOADS = f"""{_build_load_ctes(_DEDUPLICATED_UPLOADS)}
    SELECT source_file_name AS file_name, upload_id, status, row_count, first_date, last_date, spend, conversions
    FROM outcomes"""

LIST_NEW_FILES = f"""
    SELECT source_file_name AS file_name, landed_at, strlen(content) AS size_bytes,
        row_number() OVER (ORDER BY source_file_name) AS load_order
    FROM ({_LANDED_FILES}) WHERE NOT {_IS_LOADED}"""

CHECK_FILE_HEADERS = f"""{_build_parse_ctes()}
    SELECT source_file_name AS file_name, coalesce(names, 0)::INT AS column_count,
        coalesce(array_to_string([name FOR name IN {_REQUIRED_COLUMNS} IF name NOT IN coalesce(found, [])], ','), '')
            AS missing_columns,
        (column_count - coalesce(len(found), 0))::INT AS extra_count, missing_columns = '' AS valid,
        coalesce(found <> [name FOR name IN {_REQUIRED_COLUMNS} IF name IN found], false) AS reordered
    FROM files
    LEFT JOIN (SELECT source_file_name, count(*) AS names FROM header GROUP BY ALL) USING (source_file_name)
    LEFT JOIN (SELECT source_file_name, list(name ORDER BY place) AS found FROM wanted GROUP BY ALL)
        USING (source_file_name)"""

PARSE_CSV_RECORDS = f"{_build_parse_ctes()} SELECT source_file_name AS file_name, row_id AS record_no, {FIELDS} FROM records"
LOAD_LANDING_FILES = f"{_build_load_ctes()} SELECT * FROM appended"
LOAD_REPORT = (
    f"{_build_load_ctes()} SELECT source_file_name, status, row_count FROM outcomes"
)
LOAD_OUTCOMES = f"{_build_load_ctes()} SELECT source_file_name, status, row_count, last_date, spend, conversions FROM outcomes"

LOAD_NEW_WAREHOUSE = f"""{_build_parse_ctes()}
    SELECT {MONTH} AS month, count(*) AS row_count, count(DISTINCT source_file_name) AS file_count, {SPEND} AS spend,
        sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions, sum(conversions)::BIGINT AS conversions
    FROM cleaned GROUP BY ALL"""

LOAD_RESUME_AFTER_STOP = f"""{_build_load_ctes()}
    SELECT source_file_name, 0 AS loaded_in_run, count(*) AS row_count, {SUMS} FROM ads_spend GROUP BY source_file_name
    UNION ALL
    SELECT source_file_name, if(landed_at < TIMESTAMPTZ '2025-08-24 00:00:00+00', 1, 2), row_count, spend, conversions
    FROM outcomes WHERE row_count > 0"""

LOAD_THEN_COMPARE = f"""{_build_load_ctes()},
    loaded AS (SELECT {FIELDS} FROM ads_spend UNION ALL SELECT {FIELDS} FROM appended)
    SELECT anchor_date, {COMPARISON} FROM {window_sums(facts="loaded")}, {METRICS} ORDER BY place"""

LOAD_SKIP_REPEATED_CONTENT = f"""{_build_load_ctes()}
    SELECT source_file_name, if(duplicate_of IS NULL, status, 'DUPLICATE') AS status, duplicate_of,
        if(duplicate_of IS NULL, row_count, 0) AS row_count
    FROM (
        SELECT *, CASE WHEN status = 'INSERTED'
            THEN nullif(min(source_file_name) OVER (PARTITION BY status, content), source_file_name) END AS duplicate_of
        FROM outcomes)"""

RELOAD_CORRECTED_FILES = f"""{_build_parse_ctes()}
    SELECT source_file_name, if(is_sound, 'REPLACED', 'KEPT') AS status,
        stored.row_count AS rows_before, if(is_sound, coalesce(corrected.row_count, 0), rows_before) AS rows_after,
        stored.spend AS spend_before, if(is_sound, corrected.spend, spend_before) AS spend_after,
        stored.conversions AS conversions_before,
        if(is_sound, corrected.conversions, conversions_before) AS conversions_after
    FROM verdicts
    JOIN (SELECT source_file_name, count(*) AS row_count, {SUMS} FROM ads_spend GROUP BY ALL) stored
        USING (source_file_name)
    LEFT JOIN (SELECT source_file_name, count(*) AS row_count, {SUMS} FROM cleaned GROUP BY ALL) corrected
        USING (source_file_name)"""

RECONCILE_LOADED_FILES = f"""{_build_parse_ctes(f"{_LANDED_FILES} AND {_IS_LOADED}")},
    sides AS (
        SELECT source_file_name, {FIELDS}, 1 AS side FROM cleaned
        UNION ALL SELECT source_file_name, {FIELDS}, -1 FROM ads_spend WHERE source_file_name IN (FROM sound)),
    compared AS (
        SELECT *,
            sum(side) OVER (PARTITION BY source_file_name, {KEY}, spend + 0, clicks, impressions, conversions) AS gap
        FROM sides)
    SELECT source_file_name, {KEY},
        CASE WHEN min(side) = 1 THEN 'file_only' WHEN max(side) = -1 THEN 'warehouse_only' ELSE 'changed' END AS status,
        count(*) FILTER (side = 1) AS file_rows, count(*) FILTER (side = -1) AS warehouse_rows,
        coalesce(sum((side * spend)::DECIMAL(38, 6)), 0)::DOUBLE AS spend_difference,
        coalesce(sum(side * conversions::HUGEINT), 0)::BIGINT AS conversions_difference
    FROM compared GROUP BY source_file_name, {KEY} HAVING bool_or(gap <> 0)
    UNION ALL BY NAME SELECT source_file_name, 'invalid' AS status FROM verdicts WHERE NOT is_sound"""

SYNC_WAREHOUSE_AND_KPIS = f"""{_build_parse_ctes()},
    fates AS (
        SELECT date, account, spend, conversions, if(source_file_name IN (FROM sound), 'gone', 'stays') AS fate
        FROM ads_spend UNION ALL SELECT date, account, spend, conversions, 'new' FROM cleaned)
    SELECT date, account, row_count, {KPIS}, action FROM (
        SELECT date, account, count(*) FILTER (fate <> 'gone') AS row_count, {current_and_previous_sums("fate <> 'gone'")},
            CASE WHEN bool_and(fate = 'new') THEN 'inserted' WHEN bool_and(fate = 'gone') THEN 'deleted'
                WHEN bool_and(fate = 'stays') THEN 'kept' ELSE 'updated' END AS action
        FROM fates WHERE date IS NOT NULL GROUP BY date, account)"""
