"""The two core reports, and other views of the same five KPIs: spend, conversions, revenue, CAC and ROAS."""

import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.measures import (
    REVENUE_PER_CONVERSION,
    exact_sums,
    kpi_columns,
    compute_kpis,
    unpivot_metrics,
    relative_change,
)
from spendmill.operators import periods
from spendmill.operators.periods import WINDOW_DAYS, ComparisonWindows
from spendmill.schema import DIMENSIONS

GroupBy = str | Sequence[str] | None

# Transforms a report's grouped sums, given its dimensions, before each group is unpivoted into five metric rows.
Arrange = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class KpiReport:
    """Report rows, with the mode, dates and dimensions that produced them in `meta`."""

    rows: DataFrame
    meta: dict


def in_report_order(sums: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Sort the groups. Unpivoting afterwards preserves the order, so only a fifth as many rows are shuffled."""
    return sums.orderBy(*map(F.asc_nulls_last, dimensions)) if dimensions else sums


def compare_report(
    facts: DataFrame,
    today: date | None = None,
    days: int = WINDOW_DAYS,
    group_by: GroupBy = None,
    revenue_per_conversion: float = REVENUE_PER_CONVERSION,
    arrange: Arrange = in_report_order,
) -> KpiReport:
    """Compare the last `days` days with the preceding `days` days: five rows per group, or always five if ungrouped."""
    dimensions = parse_group_by(group_by)
    windows = periods.anchored_windows(facts, today, days)
    sums = arrange(periods.window_totals(facts, windows, dimensions), dimensions)
    meta = {
        "mode": "compare",
        "anchor_date": windows.anchor,
        "days": days,
        "group_by": dimensions,
    }
    return KpiReport(comparison_rows(sums, dimensions, revenue_per_conversion), meta)


def single_report(
    facts: DataFrame,
    start: date | str | None = None,
    end: date | str | None = None,
    group_by: GroupBy = None,
    today: date | None = None,
    revenue_per_conversion: float = REVENUE_PER_CONVERSION,
    arrange: Arrange = in_report_order,
) -> KpiReport:
    """Compute the KPIs from `start` to `end` inclusive: five rows per group, or always five if ungrouped.

    `end` defaults to the anchor date, and the range is 30 days long if `start` is omitted. Raises ValueError for an
    invalid date, a start after the end or an unknown dimension.
    """
    start = parse_date_arg(start)
    end = parse_date_arg(end)
    dimensions = parse_group_by(group_by)
    end = end or periods.anchor_date(facts, today)
    start = start or ComparisonWindows(end).current_start
    if start > end:
        raise ValueError(f"The start, {start}, is after the end, {end}")
    sums = arrange(
        periods.aggregate_totals(
            periods.filter_date_range(facts, start, end), dimensions
        ),
        dimensions,
    )
    rows = sums.select(
        *dimensions,
        unpivot_metrics(
            value=compute_kpis(revenue_per_conversion=revenue_per_conversion)
        ),
    )
    return KpiReport(
        rows, {"mode": "single", "start": start, "end": end, "group_by": dimensions}
    )


def kpi_report(
    facts: DataFrame,
    mode: str = "compare",
    start: date | str | None = None,
    end: date | str | None = None,
    group_by: GroupBy = None,
    today: date | None = None,
    arrange: Arrange = in_report_order,
) -> KpiReport:
    """Build the report selected by `mode`. Compare mode derives its own dates and ignores `start` and `end`."""
    if mode == "compare":
        return compare_report(facts, today, group_by=group_by, arrange=arrange)
    if mode == "single":
        return single_report(facts, start, end, group_by, today, arrange=arrange)
    raise ValueError(f"The mode is compare or single, not {mode!r}")


def parse_date_arg(value: date | str | None) -> date | None:
    """Parse an argument given as a date or a yyyy-M-d string. Return None if it is missing or empty."""
    if isinstance(value, datetime):
        return value.date()
    if not value or isinstance(value, date):
        return value or None
    if match := re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", value, re.ASCII):
        with suppress(ValueError):
            return date(*map(int, match.groups()))
    raise ValueError(f"{value!r} is not a date of the form yyyy-M-d")


def parse_group_by(group_by: GroupBy) -> list[str]:
    """Parse a list or comma-separated string into deduplicated dimensions, preserving order."""
    names = group_by.split(",") if isinstance(group_by, str) else group_by or ()
    dimensions = list(dict.fromkeys(filter(None, map(str.strip, names))))
    if unknown := [name for name in dimensions if name not in DIMENSIONS]:
        raise ValueError(
            f"Cannot group by {unknown}; the dimensions are {sorted(DIMENSIONS)}"
        )
    return dimensions


def comparison_rows(
    sums: DataFrame,
    group_by: Sequence[Column | str],
    revenue_per_conversion: float = REVENUE_PER_CONVERSION,
) -> DataFrame:
    """Unpivot both windows' sums into five rows per group: metric, current_value, previous_value and pct_change."""
    values = unpivot_metrics(
        current_value=compute_kpis("", revenue_per_conversion),
        previous_value=compute_kpis("previous_", revenue_per_conversion),
    )
    change = relative_change(F.col("current_value"), F.col("previous_value"))
    return sums.select(*group_by, values).withColumn("pct_change", change)


def compare_window_lengths(
    facts: DataFrame, anchor: date, lengths: Sequence[int], group_by: Sequence[str]
) -> DataFrame:
    """Compare KPIs for several window lengths, using a single scan that pre-aggregates the facts by day."""
    longest = ComparisonWindows(anchor, max(lengths))
    daily_sums = periods.aggregate_partial_totals(
        periods.filter_date_range(facts, longest.previous_start, anchor),
        [*group_by, "date"],
    )
    age_days = F.datediff(F.lit(anchor), "date")
    window_days = F.col("window_days")
    windowed = daily_sums.withColumn(
        "window_days", F.explode(F.lit(sorted(set(lengths))))
    ).filter(age_days < 2 * window_days)
    keys = ["window_days", *group_by]
    return comparison_rows(
        periods.split_totals(windowed, keys, age_days < window_days), keys
    )


def pivot_window_kpis(
    facts: DataFrame, windows: ComparisonWindows, group_by: Sequence[str]
) -> DataFrame:
    """Return one wide row per group with each KPI for both windows, such as cac_last_30 and cac_prior_30."""
    names = ("spend", "conv", "revenue", "cac", "roas")
    columns = [
        value.alias(f"{name}_{window}_{windows.days}")
        for name, *values in zip(names, kpi_columns(), kpi_columns("previous_"))
        for window, value in zip(("last", "prior"), values)
    ]
    return periods.window_totals(facts, windows, group_by).select(*group_by, *columns)


def window_rows(facts: DataFrame, windows: ComparisonWindows) -> DataFrame:
    """Return the fact rows in both comparison windows, with their window name and row-level KPIs."""
    window_name = F.when(
        F.col("date") >= windows.current_start, f"last_{windows.days}"
    ).otherwise(f"prior_{windows.days}")
    rows = periods.filter_date_range(facts, windows.previous_start, windows.anchor)
    return rows.select(
        window_name.alias("window_name"),
        "date",
        *DIMENSIONS,
        *kpi_columns(),
        "source_file_name",
    )


def daily_kpis(facts: DataFrame) -> DataFrame:
    """Compute the KPIs for each date present in the facts."""
    return periods.aggregate_totals(periods.drop_null_dates(facts), ["date"]).select(
        "date", *kpi_columns()
    )


def cube(facts: DataFrame, windows: ComparisonWindows) -> DataFrame:
    """Compute the current window's KPIs for all 32 grouping sets. `group_by` identifies each row's grouping set."""
    # Pre-aggregate to the finest grain, because the cube expands each input row 32 times.
    partial_sums = periods.aggregate_partial_totals(
        periods.filter_date_range(facts, windows.current_start, windows.anchor),
        DIMENSIONS,
    )
    grouping_set = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in DIMENSIONS]
    )
    grouped = (
        partial_sums.cube(*DIMENSIONS)
        .agg(grouping_set.alias("group_by"), *exact_sums(partial_sums))
        .filter("group_by != ''")
    )
    # Compute the grand total separately, because the cube returns no rows when the window is empty.
    grand_total = periods.aggregate_totals(partial_sums, []).withColumn(
        "group_by", F.lit("")
    )
    return grouped.unionByName(grand_total, allowMissingColumns=True).select(
        "group_by", *DIMENSIONS, *kpi_columns()
    )
