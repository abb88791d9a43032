"""DuckDB SQL equivalents of the maintenance and audit jobs."""

from spendmill.plans.cleaning_sql import CLEAN_STAGED_ROWS
from spendmill.plans.shared_sql import (
    CAMPAIGN,
    DIMENSIONS,
    EXACT_SPEND,
    FIELDS,
    KEY,
    KPIS,
    MONTH,
    RANKED_FACTS,
    SPEND,
    SUMS,
    TODAY,
    WHITE_SPACE,
    cac,
    ratio,
    strip,
    utc_day,
)

UPSERT_STAGED_ROWS = f"""
    WITH changes AS (
        SELECT * FROM ({CLEAN_STAGED_ROWS}) JOIN (SELECT row_id, landed_at FROM staged_rows) USING (row_id)
        WHERE date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY landed_at DESC, row_id DESC) = 1),
    sides AS (
        SELECT {FIELDS}, source_file_name, false AS is_change FROM {RANKED_FACTS} WHERE is_newest
        UNION ALL SELECT {FIELDS}, source_file_name, true FROM changes)
    SELECT {FIELDS}, source_file_name,
        CASE WHEN count(*) OVER same_key = 2 THEN 'updated' WHEN is_change THEN 'inserted' ELSE 'kept' END AS action
    FROM sides WINDOW same_key AS (PARTITION BY {KEY}) QUALIFY is_change = max(is_change) OVER same_key"""

RESTATEMENT_HISTORY = f"""
    WITH loads AS (
        SELECT * FROM ads_spend WHERE date IS NOT NULL QUALIFY row_number() OVER (
            PARTITION BY {KEY}, load_date ORDER BY spend DESC NULLS LAST, conversions DESC NULLS LAST) = 1),
    changes AS (
        SELECT * FROM loads WINDOW in_order AS (PARTITION BY {KEY} ORDER BY load_date)
        QUALIFY row_number() OVER in_order = 1 OR spend IS DISTINCT FROM lag(spend) OVER in_order
            OR conversions IS DISTINCT FROM lag(conversions) OVER in_order)
    SELECT {KEY}, (row_number() OVER in_order)::INT AS version, spend, conversions, load_date AS valid_from,
        lead(load_date) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY {KEY} ORDER BY load_date)"""

REFRESH_DAILY_KPIS = f"""
    SELECT date, account, row_count, {KPIS},
        CASE later WHEN row_count THEN 'inserted' WHEN 0 THEN 'kept' ELSE 'updated' END AS action
    FROM (
        SELECT date, account, count(*) AS row_count, {SUMS},
            count(*) FILTER (load_date >= TIMESTAMPTZ '2025-08-01 00:00:00+00') AS later
        FROM ads_spend WHERE date IS NOT NULL GROUP BY ALL)"""

COMPACT_WAREHOUSE = f"""
    SELECT {FIELDS}, load_date, source_file_name, count(*) OVER (PARTITION BY {FIELDS}) AS copies FROM ads_spend
    QUALIFY row_number() OVER (PARTITION BY {FIELDS} ORDER BY load_date, source_file_name) = 1"""

DOUBLE_COUNT_AUDIT = f"""
    SELECT *, {cac("loaded_")} AS loaded_cac, {cac("net_")} AS net_cac,
        {ratio("loaded_spend", "net_spend")} AS spend_inflation
    FROM (
        SELECT account, {MONTH} AS month, count(*) AS row_count, count(*) FILTER (NOT is_newest) AS surplus_rows,
            {SPEND} AS loaded_spend, (sum({EXACT_SPEND}) FILTER (is_newest))::DOUBLE AS net_spend,
            sum(conversions)::BIGINT AS loaded_conversions,
            (sum(conversions) FILTER (is_newest))::BIGINT AS net_conversions
        FROM {RANKED_FACTS} GROUP BY ALL)"""

PROVENANCE_AUDIT = f"""
    WITH files AS (
        SELECT source_file_name, min(load_date) AS loaded_at, count(*) AS row_count,
            count(*) - count(date) AS undated_rows, min(date) AS first_date, max(date) AS last_date, {SPEND} AS spend
        FROM ads_spend GROUP BY ALL),
    different AS (
        SELECT source_file_name, row_number() OVER (PARTITION BY {FIELDS} ORDER BY loaded_at, source_file_name) AS seen
        FROM (SELECT DISTINCT {FIELDS}, source_file_name FROM ads_spend)
        JOIN (SELECT source_file_name, loaded_at FROM files) USING (source_file_name))
    SELECT *, known_rows = distinct_rows AS redundant FROM files JOIN (
        SELECT source_file_name, count(*) AS distinct_rows, count(*) FILTER (seen > 1) AS known_rows
        FROM different GROUP BY ALL) USING (source_file_name)"""

_NORMALIZED_NAME = strip(
    r"regexp_replace(lower(nfc_normalize(name)), '\p{Cf}', '', 'g')"
)

DIMENSION_NAME_VARIANTS = f"""
    SELECT dimension, name, first(name) OVER same_name AS usual_name, row_count, spend, conversions
    FROM (
        SELECT dimension, name, count(*) AS row_count, {SUMS}
        FROM (UNPIVOT ads_spend ON {DIMENSIONS} INTO NAME dimension VALUE name) GROUP BY ALL)
    WINDOW same_name AS (
        PARTITION BY dimension, regexp_replace({_NORMALIZED_NAME}, '{WHITE_SPACE}+', ' ', 'g')
        ORDER BY row_count DESC, name)
    QUALIFY name <> usual_name"""

MISSING_DAY_GAPS = f"""
    SELECT {CAMPAIGN}, date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - date - 1)::INT AS missing_days
    FROM (SELECT *, lead(date) OVER (PARTITION BY {CAMPAIGN} ORDER BY date) AS next_date
        FROM ads_spend WHERE date <= {TODAY})
    WHERE next_date > date + 1"""

LATE_ARRIVAL_PROFILE = f"""
    SELECT platform, {MONTH} AS month, count(*) AS row_count, count(*) FILTER (days < 0) AS early_rows,
        count(*) FILTER (days > 7) AS late_rows,
        coalesce(sum({EXACT_SPEND}) FILTER (days > 7), 0)::DOUBLE AS late_spend,
        list(days ORDER BY days)[(50 * count(*) + 99) // 100] AS median_lag,
        list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_lag, max(days) AS max_lag
    FROM (SELECT *, ({utc_day("load_date")} - date)::INT AS days FROM ads_spend WHERE date IS NOT NULL) GROUP BY ALL"""

_COMPLETE_KEY = " AND ".join(f"{name} <> ''" for name in DIMENSIONS.split(", "))
OVERLAPPING_FILE_GROUPS = f"""
    WITH RECURSIVE keyed AS (SELECT DISTINCT {KEY}, source_file_name FROM ads_spend WHERE {_COMPLETE_KEY}),
    links AS MATERIALIZED (
        SELECT DISTINCT one.source_file_name, other.source_file_name AS linked
        FROM keyed one JOIN keyed other USING ({KEY})),
    reach(source_file_name, origin) AS (
        SELECT DISTINCT source_file_name, source_file_name FROM ads_spend
        UNION SELECT linked, origin FROM reach JOIN links USING (source_file_name) WHERE origin < linked)
    SELECT source_file_name, group_name, count(*) OVER (PARTITION BY group_name) AS group_files,
        (sum(row_count) OVER (PARTITION BY group_name))::BIGINT AS group_rows
    FROM (SELECT source_file_name, min(origin) AS group_name FROM reach GROUP BY ALL)
    JOIN (SELECT source_file_name, count(*) AS row_count FROM ads_spend GROUP BY ALL) USING (source_file_name)"""
