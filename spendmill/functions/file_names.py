"""File name helpers for the landing folder."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmill.functions.dates import format_utc_timestamp

# Disallowed in file names: literal line break or tab escape sequences, characters outside printable ASCII, and
# characters reserved on Windows.
_UNSAFE_CHARS_PATTERN = r'\\[nrt]|[^\x20-\x7E]|[\\<>:"|?*]'
_CSV_SUFFIX = r"(?i)\.csv\z"


def is_top_level_csv(path: Column) -> Column:
    """Check whether a path is eligible for loading: top-level, with a case-insensitive .csv extension."""
    return ~path.contains("/") & path.rlike(_CSV_SUFFIX)


def landed_name(fetched_at: Column) -> Column:
    """Build an export's landing file name from its fetch timestamp."""
    return F.concat(
        F.lit("ads_spend_"), format_utc_timestamp(fetched_at), F.lit(".csv")
    )


def safe_name(name: Column) -> Column:
    """Sanitize an incoming file name: remove unsafe characters, lowercase the .csv extension and trim spaces."""
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(name, _UNSAFE_CHARS_PATTERN, ""), _CSV_SUFFIX, ".csv"
        )
    )
