"""DuckDB reference queries for the cleaning jobs."""

from spendmill.functions.values import MISSING_TOKENS
from spendmill.plans.shared_sql import strip
from spendmill.schema import COUNTS, DIMENSIONS

# Maps each supported date format to its regex and strptime format.
_DATE_FORMATS = {
    "yyyy-M-d": (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    "yyyy-M-d HH:mm:ss": (r"\d{4}-\d\d?-\d\d? \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
    "yyyy/M/d": (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    "M/d/yyyy": (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    "yyyyMMdd": (r"\d{8}", "%Y%m%d"),
}


def _is_missing(text: str) -> str:
    return f"(coalesce({text}, '') IN {('', *MISSING_TOKENS)})"


def _number(text: str) -> str:
    return rf"nullif(regexp_extract({text}, '^[\t-\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*$', 1), '')"


def _count(text: str) -> str:
    number = _number(text)
    return f"""if(regexp_matches({number}, '[.eE]'),
        try_cast(round_even(try_cast({number} AS DOUBLE), 0) AS BIGINT), try_cast({number} AS BIGINT))"""


def _overflows(text: str) -> str:
    return rf"""(regexp_full_match(coalesce({text}, ''), '(?i)[\t-\r ]*[+-]?inf(inity)?[\t-\r ]*')
        OR {_number(text)} IS NOT NULL AND {_count(text)} IS NULL)"""


def _case_by_date_format(result_template: str) -> str:
    branches = " ".join(
        f"""WHEN regexp_full_match(date, '{pattern}') AND year(try_strptime(date, '{strptime_format}')) BETWEEN 1678 AND 2261
            THEN {result_template.format(shape=date_format, layout=strptime_format)}"""
        for date_format, (pattern, strptime_format) in _DATE_FORMATS.items()
    )
    return f"CASE {branches} END"


_DETECTED_DATE_FORMAT = _case_by_date_format("'{shape}'")
_PARSED_DATE = _case_by_date_format("try_strptime(date, '{layout}')::DATE")
_SPEND_DIGITS = "regexp_replace(spend, '[^0-9.-]', '', 'g')"
_PARSED_SPEND = rf"""CASE WHEN NOT {_is_missing("spend")} AND regexp_full_match({_SPEND_DIGITS}, '-?(\d+\.?\d*|\.\d+)') THEN
    if({strip("spend")} LIKE '(%)', -abs({_SPEND_DIGITS}::DOUBLE), {_SPEND_DIGITS}::DOUBLE) END"""
_CLEANED_DIMENSION_COLUMNS = ", ".join(
    f"CASE WHEN NOT {_is_missing(name)} THEN {strip(name)} END AS {name}"
    for name in DIMENSIONS
)
_PARSED_COUNT_COLUMNS = ", ".join(f"{_count(name)} AS {name}" for name in COUNTS)

OVERFLOW = " OR ".join(map(_overflows, COUNTS))
DIMENSIONS_AND_MEASURES = (
    f"{_CLEANED_DIMENSION_COLUMNS}, {_PARSED_SPEND} AS spend, {_PARSED_COUNT_COLUMNS}"
)
DATE_IN_FILE_FORMAT = (
    f"CASE WHEN file_shape IS NULL OR shape = file_shape THEN {_PARSED_DATE} END"
)


def with_file_date_format(records: str) -> str:
    """Add each raw record's date format (`shape`) and its file's (`file_shape`). Requires source_file_name and row_id."""
    return f"""(
        SELECT *, first_value(shape) OVER (
            PARTITION BY source_file_name ORDER BY {_is_missing("date")}, row_id) AS file_shape
        FROM (SELECT *, {_DETECTED_DATE_FORMAT} AS shape FROM {records}))"""


CLEAN_DIMENSIONS = f"SELECT row_id, {_CLEANED_DIMENSION_COLUMNS} FROM staged_rows"
CLEAN_SPEND = f"SELECT row_id, {_PARSED_SPEND} AS spend FROM staged_rows"
PARSE_COUNTS = (
    f"SELECT row_id, {_PARSED_COUNT_COLUMNS}, {OVERFLOW} AS overflow FROM staged_rows"
)
PARSE_DATES_PER_FILE = f"SELECT row_id, file_shape, {DATE_IN_FILE_FORMAT} AS date FROM {with_file_date_format('staged_rows')}"
CLEAN_STAGED_ROWS = f"SELECT row_id, source_file_name, {_PARSED_DATE} AS date, {DIMENSIONS_AND_MEASURES} FROM staged_rows"

_FIELD_VALUES = " UNION ALL ".join(
    f"""SELECT source_file_name, row_id, '{field}' AS field, {field} AS text,
        {_is_missing(field)} AS is_missing, ({value}) IS NOT NULL AS is_parsed FROM staged_rows"""
    for field, value in {
        "date": _PARSED_DATE,
        "spend": _PARSED_SPEND,
        **{name: _count(name) for name in COUNTS},
    }.items()
)
COERCION_LOSS_REPORT = f"""
    SELECT source_file_name, field, count(*) AS row_count, count(*) FILTER (is_missing) AS missing,
        count(*) FILTER (is_parsed) AS parsed, count(*) FILTER (NOT is_missing AND NOT is_parsed) AS lost,
        lost / nullif(lost + parsed, 0) AS loss_rate,
        arg_min(text, row_id) FILTER (NOT is_missing AND NOT is_parsed) AS first_lost
    FROM ({_FIELD_VALUES}) GROUP BY source_file_name, field"""
