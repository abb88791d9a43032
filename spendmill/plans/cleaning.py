"""Jobs that clean individual fields or entire staged records."""

from pyspark.sql import DataFrame, SparkSession

from spendmill.operators import cleaning
from spendmill.operators.skew import spread
from spendmill.schema import COUNTS, DIMENSIONS, FIELDS
from spendmill.sources.datasets import read_table
from spendmill.sources.scratch import resolve_work_folder
from spendmill.sources.stored_table import save_table


def _read_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_rows")


def clean_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the five dimension columns so that surrounding whitespace does not split a group.

    Missing-value tokens such as N/A become null. Other values are trimmed of leading and trailing Unicode whitespace.
    """
    return cleaning.clean(_read_staged_rows(spark, data_dir), DIMENSIONS).select(
        "row_id", *DIMENSIONS
    )


def clean_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's spend from a currency string to a number.

    Symbols, separators and words are dropped, and parentheses mean negative: ($1,234.50) is -1234.5.
    """
    return cleaning.clean(_read_staged_rows(spark, data_dir), ("spend",)).select(
        "row_id", "spend"
    )


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn each record's clicks, impressions and conversions into whole numbers.

    Halves round to even, and junk gives null. `overflow` marks a count too large to store, for which a load rejects the
    file.
    """
    return cleaning.clean_with_overflow(
        _read_staged_rows(spark, data_dir), COUNTS
    ).select("row_id", *COUNTS, "overflow")


def parse_dates_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates as the loader does, using the format of each file's first date, since exports should not mix formats.

    Returns one row per record with its file's format and its parsed date. If no format can be inferred from the first
    date, the format is null and any supported format is accepted.
    """
    return cleaning.dates_per_file(_read_staged_rows(spark, data_dir))


def clean_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast all ten fields of each record, accepting any supported date format.

    Records are processed independently and none are dropped, so this is also suitable for streaming.
    """
    staged = spread(_read_staged_rows(spark, data_dir), "row_id")
    return cleaning.clean(staged, FIELDS).select("row_id", "source_file_name", *FIELDS)


def coercion_loss_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report values that cleaning silently coerces to null, and write the affected records to `<work_dir>/quarantine`.

    Returns one row per file and parsed field with missing, parsed and lost counts, and the first unparseable value.
    """
    staged = _read_staged_rows(spark, data_dir)
    quarantined = save_table(
        cleaning.find_records_with_parse_failures(staged),
        f"{resolve_work_folder(spark, work_dir)}/quarantine",
    )
    return cleaning.parse_failure_report(staged, quarantined)
