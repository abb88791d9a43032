"""Parse records of ten string fields into typed fact rows, and report parse failures."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.dates import DATE_FORMATS, detect_date_format, parse_date
from spendmill.functions.values import (
    MISSING_TOKENS,
    clean_name,
    count_overflows,
    is_missing,
    parse_count,
    parse_money,
)
from spendmill.operators.skew import Lookup, null_safe_join
from spendmill.schema import COUNTS, FIELDS, MEASURES, FILE_NAME

# Fields whose values can fail to parse.
PARSED_FIELDS = ("date", *MEASURES)


@dataclass(frozen=True)
class CleaningRules:
    """Missing-value tokens and accepted date formats. Omit the token "NA" to preserve Namibia's country code."""

    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    date_formats: tuple[str, ...] = DATE_FORMATS

    def parse(self, field: str, text: Column) -> Column:
        """Parse a string column into the type of the given field."""
        if field == "date":
            return parse_date(text, self.date_formats)
        if field == "spend":
            return parse_money(text, self.missing_tokens)
        return (
            parse_count(text)
            if field in COUNTS
            else clean_name(text, self.missing_tokens)
        )


DEFAULT_CLEANING_RULES = CleaningRules()


def clean(
    raw: DataFrame, fields: Iterable[str], rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Replace the given fields with their parsed values. Rows are processed independently and never dropped."""
    return raw.withColumns(
        {field: rules.parse(field, F.col(field)) for field in fields}
    )


def clean_with_overflow(
    raw: DataFrame, fields: Sequence[str], rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Apply `clean` and add an `overflow` flag, set when any of the three counts is too large to store."""
    cleaned = clean(
        raw.withColumn("_written", F.array(*COUNTS)),
        dict.fromkeys([*fields, *COUNTS]),
        rules,
    )
    overflows = F.zip_with("_written", F.array(*COUNTS), count_overflows)
    return cleaned.withColumn("overflow", F.array_max(overflows)).drop("_written")


def clean_for_load(
    raw: DataFrame, position: Column, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Clean all ten fields, and add the overflow flag and date format columns used for file-level validation."""
    return clean_with_overflow(with_date_formats(raw, position, rules), FIELDS, rules)


def with_date_formats(
    raw: DataFrame, position: Column, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Add the columns needed by `infer_file_date_format` and `date_in_file_format`. Call before cleaning `date`.

    `shape` is the 1-based index of the date format. `date_position` is the row position, or null for a missing date.
    """
    text = F.col("date")
    date_position = F.when(~is_missing(text, rules.missing_tokens), position)
    return raw.withColumns(
        {
            "shape": detect_date_format(text, rules.date_formats),
            "date_position": date_position,
        }
    )


def infer_file_date_format() -> Column:
    """Aggregate a file's rows into `file_shape`: the format of its first date, or null if that date is invalid."""
    return F.min_by(
        F.when(F.col("date").isNotNull(), F.col("shape")), "date_position"
    ).alias("file_shape")


def date_in_file_format() -> Column:
    """Return the date if it matches the file's inferred format. Accept any format if none was inferred."""
    return F.when(
        F.col("file_shape").isNull() | (F.col("shape") == F.col("file_shape")),
        F.col("date"),
    )


def dates_per_file(
    staged: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Parse each staged row's date using the format inferred from the first date in its file."""
    rows = with_date_formats(
        staged.select("row_id", FILE_NAME, "date"), F.col("row_id"), rules
    )
    rows = clean(rows, ["date"], rules)
    file_formats = Lookup(
        rows.groupBy(FILE_NAME).agg(infer_file_date_format()), [FILE_NAME]
    )
    format_name = F.try_element_at(F.lit(list(rules.date_formats)), "file_shape")
    return file_formats.join(rows).select(
        "row_id", format_name.alias("file_shape"), date_in_file_format().alias("date")
    )


def undated_records(
    staged: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Return the raw records whose date is missing or invalid."""
    return staged.filter(rules.parse("date", F.col("date")).isNull())


def find_records_with_parse_failures(
    staged: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Return one row per raw record with unparseable non-missing values, listing those fields in `lost_fields`."""
    failed_fields = [
        F.when(
            rules.parse(field, F.col(field)).isNull()
            & ~is_missing(F.col(field), rules.missing_tokens),
            field,
        )
        for field in PARSED_FIELDS
    ]
    invalid_records = staged.withColumn(
        "lost_fields", F.concat_ws(",", *failed_fields)
    ).filter("lost_fields != ''")
    return invalid_records.withColumn("lost_fields", F.split("lost_fields", ","))


def parse_failure_report(
    staged: DataFrame,
    quarantined: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Count missing, parsed and unparseable values per file and field, with the first failure as an example.

    `quarantined` is the result of `find_records_with_parse_failures`, reused to avoid parsing every record twice.
    """
    keys = [FILE_NAME, "field"]
    missing_counts = [
        F.count_if(is_missing(F.col(field), rules.missing_tokens)).alias(field)
        for field in PARSED_FIELDS
    ]
    field_counts = (
        staged.groupBy(FILE_NAME)
        .agg(F.count("*").alias("row_count"), *missing_counts)
        .unpivot([FILE_NAME, "row_count"], PARSED_FIELDS, "field", "missing")
    )
    failures = (
        quarantined.unpivot(
            [FILE_NAME, "row_id", "lost_fields"], PARSED_FIELDS, "field", "text"
        )
        .filter("array_contains(lost_fields, field)")
        .groupBy(*keys)
        .agg(F.count("*").alias("lost"), F.min_by("text", "row_id").alias("first_lost"))
    )
    present_count = F.col("row_count") - F.col("missing")
    failure_count = F.zeroifnull("lost")
    return null_safe_join(field_counts, failures, keys, "left").select(
        *keys,
        "row_count",
        "missing",
        (present_count - failure_count).alias("parsed"),
        failure_count.alias("lost"),
        F.try_divide(failure_count, present_count).alias("loss_rate"),
        "first_lost",
    )
