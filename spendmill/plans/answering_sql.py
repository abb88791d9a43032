"""DuckDB reference queries for the jobs that answer KPI requests and questions."""

from spendmill import schema
from spendmill.plans.shared_sql import (
    COMPARISON,
    DIMENSIONS,
    MARKDOWN,
    METRICS,
    WHITE_SPACE,
    current_and_previous_sums,
    strip,
    utc_day,
)


def _anchor_date(timestamp: str) -> str:
    return f"least({utc_day(timestamp)}, (SELECT max(date) FROM ads_spend))"


def _parse_date_or_default(text: str, default: str) -> str:
    return rf"""CASE WHEN NOT is_single OR coalesce({text}, '') = '' THEN {default}
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d?-\d\d?') THEN try_cast({text} AS DATE) END"""


def _extract_json_string(key: str) -> str:
    return f"CASE WHEN json_type(parsed, '$.{key}') = 'VARCHAR' THEN nullif(parsed ->> '$.{key}', '') END"


def _mentions(terms: str) -> str:
    return rf"regexp_matches(question, '(?i)(^|[^\pL\pN_])({terms})($|[^\pL\pN_])')"


VALIDATE_METRIC_REQUESTS = f"""
    WITH modes AS (SELECT *, coalesce(lower(mode) = 'single', false) AS is_single FROM metric_requests),
    ends AS (
        SELECT *, {_parse_date_or_default("end_date", _anchor_date("requested_at"))} AS last_day,
            [{strip("name")} FOR name IN string_split(if(is_single, coalesce(group_by, ''), ''), ',')] AS listed
        FROM modes),
    judged AS (
        SELECT *, {_parse_date_or_default("start_date", "last_day - 29")} AS first_day,
            [name FOR name, place IN listed IF name <> '' AND list_position(listed, name) = place] AS names,
            CASE WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date' WHEN first_day > last_day THEN 'bad_range'
                WHEN NOT list_has_all({list(schema.DIMENSIONS)}, names) THEN 'bad_group_by' ELSE 'ok' END AS status
        FROM ends)
    SELECT request_id, if(is_single, 'single', 'compare') AS mode, status,
        if(status = 'ok', first_day, NULL) AS start_date, if(status = 'ok', last_day, NULL) AS end_date,
        if(status = 'ok', coalesce(array_to_string(names, ','), ''), NULL) AS group_by
    FROM judged"""

_GROUP_BY_COLUMNS = ", ".join(
    f"if(contains(group_by, '{name}'), {name}, NULL) AS {name}"
    for name in schema.DIMENSIONS
)
ANSWER_METRIC_REQUESTS = f"""
    WITH accepted AS MATERIALIZED (
        SELECT *, start_date - if(mode = 'compare', 30, 0) AS first_day FROM ({VALIDATE_METRIC_REQUESTS})
        WHERE status = 'ok'),
    sums AS (
        SELECT request_id, {_GROUP_BY_COLUMNS}, {current_and_previous_sums("date >= start_date")}
        FROM accepted LEFT JOIN ads_spend ON date BETWEEN first_day AND end_date
        WHERE date IS NOT NULL OR group_by = '' GROUP BY ALL)
    SELECT * RENAME (current_value AS value)
    FROM (SELECT request_id, {DIMENSIONS}, {COMPARISON} FROM sums, {METRICS})"""

INTENT_FLAGS = f"""
    {_mentions("cac|roas")} AS has_kpi, {_mentions("compare|vs|versus|comparar")} AS has_compare,
    {_mentions(f"(last|past|últimos){WHITE_SPACE}*30")} AS has_last_30,
    {_mentions(f"(prior|previous|prev|anteriores){WHITE_SPACE}*30")} AS has_prior_30"""

_INTENTS = f"""(
    SELECT request_id, asked_at, question, {_anchor_date("asked_at")} AS anchor_date, {INTENT_FLAGS},
        CASE WHEN question = '' THEN 'missing' WHEN has_kpi AND has_compare AND has_last_30 AND has_prior_30
            THEN 'matched' ELSE 'unmatched' END AS status
    FROM (
        SELECT *, {strip(f"coalesce({_extract_json_string('question')}, {_extract_json_string('q')}, '')")} AS question
        FROM (SELECT *, try_cast(body AS JSON) AS parsed FROM ask_requests)))"""

_DAILY_COMPARISONS = f"""(
    SELECT anchor_date, place, {COMPARISON} FROM (
        SELECT anchor_date, {current_and_previous_sums("date > anchor_date - 30")}
        FROM (SELECT DISTINCT {_anchor_date("asked_at")} AS anchor_date FROM ask_requests)
        LEFT JOIN ads_spend ON date BETWEEN anchor_date - 59 AND anchor_date GROUP BY ALL), {METRICS})"""

QUESTION_INTENT = f"SELECT * EXCLUDE (asked_at, anchor_date) FROM {_INTENTS}"

ANSWER_QUESTIONS = f"""
    SELECT request_id, status, figures.* EXCLUDE (place), CASE status WHEN 'missing' THEN 'missing ''question'''
        WHEN 'unmatched' THEN
            'No KPI compare intent detected. Try: ''Compare CAC and ROAS for last 30 days vs prior 30 days.'''
        END AS message
    FROM {_INTENTS} asked
    LEFT JOIN {_DAILY_COMPARISONS} figures ON figures.anchor_date = if(status = 'matched', asked.anchor_date, NULL)"""

BUILD_SUMMARY_PROMPTS = f"""
    SELECT request_id, concat_ws(chr(10), 'Question: ' || question, '',
        'Anchor date (end of last-30 window): ' || anchor_date, 'Metrics table (last 30 vs prior 30):', report, '',
        'Summarize CAC and ROAS changes in 1–2 short sentences.') AS prompt
    FROM {_INTENTS}
    JOIN (SELECT anchor_date, {MARKDOWN} AS report FROM {_DAILY_COMPARISONS} GROUP BY ALL) USING (anchor_date)
    WHERE status = 'matched'"""

_MISSING_INTENT_PARTS = ", ".join(
    f"if(has_{part}, NULL, '{part}')"
    for part in ("kpi", "compare", "last_30", "prior_30")
)
UNMATCHED_QUESTION_REPORT = f"""
    SELECT (row_number() OVER (ORDER BY requests DESC, wording))::INT AS position, * FROM (
        SELECT regexp_replace(lower(question), '{WHITE_SPACE}+', ' ', 'g') AS wording, count(*) AS requests,
            min(asked_at) AS first_asked, max(asked_at) AS last_asked,
            arg_min(concat_ws(',', {_MISSING_INTENT_PARTS}), request_id) AS lacking
        FROM {_INTENTS} WHERE status = 'unmatched' GROUP BY ALL)
    QUALIFY position <= 100"""

HOURLY_INTENT_COUNTS = f"""
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', asked_at))) AS hour_start, count(*) AS requests,
        count(*) FILTER (status = 'matched') AS "matched", count(*) FILTER (status = 'unmatched') AS unmatched,
        count(*) FILTER (status = 'missing') AS missing, "matched" / nullif("matched" + unmatched, 0) AS match_rate
    FROM {_INTENTS} GROUP BY hour_start"""
