"""Parse raw export fields into typed values. Invalid input returns null and never raises an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmill.functions.literals import array_literal
from spendmill.functions.text import SPACE_PATTERN, strip

# Missing-value markers used by spreadsheets and data tools.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_UNSIGNED_NUMBER = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def is_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Check whether the untrimmed text is null, empty or an exact match for one of `tokens`."""
    return text.isNull() | F.array_contains(array_literal(["", *tokens]), text)


def clean_name(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Trim a dimension value. Missing-value tokens are checked first, so "NA" is null but " NA" is a country code."""
    return F.when(~is_missing(text, tokens), strip(text))


def parse_money(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Parse a monetary amount, ignoring symbols, separators and words. Accounting parentheses mean negative."""
    amount = F.regexp_replace(text, r"[^0-9.\-]+", "").try_cast("double")
    in_parentheses = text.rlike(rf"(?s)\A{SPACE_PATTERN}*+\(.*\){SPACE_PATTERN}*+\z")
    signed_amount = F.when(in_parentheses, -F.abs(amount)).otherwise(amount)
    # Failed casts are far more expensive than successful ones, so skip the cast for text with no digits.
    return F.when(text.rlike(r"\d") & ~is_missing(text, tokens), signed_amount)


def parse_count(text: Column) -> Column:
    """Parse decimal or scientific notation as a bigint with half-even rounding. Return null on overflow."""
    # Uncommon notations are parsed in a lambda, which Spark interprets. This also makes codegen emit one short method
    # per cleaned field; a single method for all ten would be too large for the JVM to compile.
    return F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint")).when(
        text.rlike(rf"\A\s*+[+-]?{_UNSIGNED_NUMBER}\s*+\z"),
        F.get(F.transform(F.array(text), _round_to_integer), 0),
    )


def count_overflows(text: Column, parsed: Column) -> Column:
    """Check whether `parse_count` returned null because the number is infinite or outside the bigint range."""
    is_number = text.rlike(
        rf"\A\s*+[+-]?(?:{_UNSIGNED_NUMBER}|(?i:inf|infinity))\s*+\z"
    )
    return parsed.isNull() & text.isNotNull() & is_number


def _round_to_integer(number: Column) -> Column:
    # The double is only used for a range check, so extreme exponents never reach the exact decimal parser.
    magnitude = F.abs(number.try_cast("double"))
    # Collapse a nonzero tail after the 17th decimal place to a sticky 1, so a near-tie is not rounded as a tie.
    truncated = F.regexp_replace(number, r"(\.\d{17})0*+[1-9]\d*+\s*+\z", r"$1\1")
    rounded = F.bround(truncated.try_cast("decimal(38,18)")).try_cast("bigint")
    return F.when(magnitude < 0.25, 0).when(magnitude < 1e19, rounded)
