"""Column expressions shared by several operators. All run in at most O(n log n) time in the length of the text."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UTF32_BYTES = 4
_UTF32_BOM = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per use and inside loops."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe for Python workers by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return null_to_empty(F.make_valid_utf8(text))


def fingerprint(text: Column | str) -> Column:
    """Return the 128-bit MD5 digest of the text. A 64-bit hash would collide across billions of documents."""
    return F.unhex(F.md5(null_to_empty(text)))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN)


def split_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based `line_numbers`. The text is unchanged if `line_numbers` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull() | text.isNull(), text).otherwise(
        let(split_lines(text), join_remaining_lines)
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. `combine` must be associative.

    Appending to an array copies it, so a plain fold would be quadratic. This doubles the stride at each step instead.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def to_code_points(text: Column) -> Column:
    """Encode text as UTF-32 so `cut` can slice it in constant time. String `substring` rescans from the start."""
    return F.encode(text, "UTF-32")


def cut(code_points: Column, start: Column, end: Column | None = None) -> Column:
    """Return the substring from code point `start` (inclusive) to `end` (exclusive)."""
    byte_count = F.length(code_points) if end is None else (end - start) * _UTF32_BYTES
    # The decoder strips one leading BOM, so prepend one to preserve any BOM that belongs to the text.
    return F.decode(
        F.concat(
            F.lit(_UTF32_BOM),
            F.substring(code_points, start * _UTF32_BYTES + 1, byte_count),
        ),
        "UTF-32",
    )


def nest_input_row(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and nest the input in a `row` struct to avoid name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unnest_input_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct and append `results`. A result replaces any input column with the same name."""
    names = df.schema["row"].dataType.names
    input_columns = {
        name.lower(): F.col("row").getField(name).alias(name) for name in names
    }
    return df.select(
        *(
            input_columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )
