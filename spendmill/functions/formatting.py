"""Format numbers for reports. Rounding is half-even on the exact binary value, and nulls are preserved."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(value: Column, decimals: int) -> Column:
    """Format a value with comma thousands separators and a fixed number of decimal places."""
    # format_number treats the double nearest to half a unit in the last decimal place as a tie and rounds it to zero.
    half_unit = float(f"5e-{decimals + 1}")
    rounded_half_unit = F.signum(value) * round(half_unit, decimals)
    return F.format_number(
        F.when(F.abs(value) == half_unit, rounded_half_unit).otherwise(value), decimals
    )


def display_number(value: Column) -> Column:
    """Format with four decimal places for magnitudes below 1,000, which covers ratios, and two otherwise."""
    return F.when(F.abs(value) < 1000, fixed(value, 4)).otherwise(fixed(value, 2))


def format_percent(fraction: Column) -> Column:
    """Format the absolute value of a fraction as a percentage, such as 6.40%."""
    return F.concat(F.replace(fixed(F.abs(fraction) * 100, 2), F.lit(",")), F.lit("%"))


def signed_percent(fraction: Column) -> Column:
    """Format a fraction as a signed percentage. Zero is formatted as +0.00%."""
    return F.concat(F.when(fraction < 0, "-").otherwise("+"), format_percent(fraction))


def format_markdown_table(
    header: Sequence[str], rows: Sequence[Sequence[Column]]
) -> Column:
    """Build a Markdown table from string columns. Null cells are rendered as nan."""
    header_lines = [F.lit(" | ".join(header)), F.lit(" | ".join("---" for _ in header))]
    lines = header_lines + [
        F.array_join(F.array(*cells), " | ", "nan") for cells in rows
    ]
    return F.concat(F.lit("| "), F.concat_ws(" |\n| ", *lines), F.lit(" |"))
