"""Strict date parsing, and UTC calendar arithmetic that does not depend on the session's time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMAT = "yyyy-M-d"

# Date formats used in source exports.
DATE_FORMATS = (ISO_FORMAT, "yyyy-M-d HH:mm:ss", "yyyy/M/d", "M/d/yyyy", "yyyyMMdd")

# Range of full years that fit in a nanosecond timestamp. Downstream tools fail on dates outside it.
STORABLE_YEARS = (1678, 2261)

_FORMAT_TOKEN_PATTERNS = {
    "yyyy": r"(?<year>\d{4})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def _format_to_regex(date_format: str) -> str:
    tokens = re.split(f"({'|'.join(_FORMAT_TOKEN_PATTERNS)})", date_format)
    pattern = "".join(
        _FORMAT_TOKEN_PATTERNS.get(token) or re.escape(token) for token in tokens
    )
    if sorted(re.findall(r"\(\?<(\w+)>", pattern)) != ["day", "month", "year"]:
        raise ValueError(
            f"The date format {date_format!r} needs one each of yyyy, M or MM, and d or dd"
        )
    return rf"\A{pattern}\z"


def parse_date(
    text: Column,
    formats: Sequence[str] = DATE_FORMATS,
    years: tuple[int, int] = STORABLE_YEARS,
) -> Column:
    """Parse untrimmed text with the first format that fully matches. Return null if invalid or outside `years`."""

    def to_iso(date_format: str) -> Column:
        pattern = _format_to_regex(date_format)
        iso_text = (
            text
            if date_format == ISO_FORMAT
            else F.regexp_replace(text, pattern, "${year}-${month}-${day}")
        )
        return F.when(text.rlike(pattern), iso_text)

    day = F.coalesce(*map(to_iso, formats)).try_cast("date")
    return F.when(F.year(day).between(*years), day)


def detect_date_format(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the 1-based index of the first matching format, even if the text is not a valid calendar date."""
    return F.coalesce(
        *[
            F.when(text.rlike(_format_to_regex(fmt)), index)
            for index, fmt in enumerate(formats, 1)
        ]
    )


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def format_utc_timestamp(instant: Column | str) -> Column:
    """Format a timestamp as yyyyMMdd_HHmmss in UTC."""
    seconds = F.pmod(F.unix_seconds(instant), F.lit(_SECONDS_PER_DAY))
    day = F.date_format(utc_day(instant), "yyyyMMdd")
    return F.format_string(
        "%s_%02d%02d%02d",
        day,
        F.floor(seconds / _SECONDS_PER_HOUR),
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )
