"""Compute any number of KPI reports, each with its own date range and grouping, in at most two fact table scans.

A report is identified by the four `REPORT_KEY` columns:

- grouping: its dimensions as a bit mask, from `build_grouping_mask`;
- start_date and end_date: its date range;
- previous_start: the first day of the preceding comparison window, or null if there is no comparison.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spendmill.operators import periods
from spendmill.operators.skew import Lookup
from spendmill.schema import DIMENSIONS

REPORT_KEY = ("grouping", "start_date", "end_date", "previous_start")

_DIMENSION_BITS = {name: 1 << index for index, name in enumerate(DIMENSIONS)}
# Dimensions whose cardinality grows with the table.
_FINE_GRAIN_MASK = _DIMENSION_BITS["account"] | _DIMENSION_BITS["campaign"]
_PERIOD_KEY = ("grouping", "is_month", "period")
_EMPTY_SPAN = Row(grouping=0, first=0, last=-1)


def build_grouping_mask(names: Column) -> Column:
    """Encode an array of dimension names as a bit mask, ignoring order and duplicates."""
    return sum(
        F.when(F.array_contains(names, name), bit).otherwise(0)
        for name, bit in _DIMENSION_BITS.items()
    )


def report_totals(
    facts: DataFrame, reports: DataFrame, data_span: periods.DateSpan
) -> DataFrame:
    """Return current and previous window totals (see `periods.split_totals`) per distinct report and group.

    Dimensions outside a report's grouping are null. An ungrouped report returns one row even if it has no data.

    A range join between reports and facts would compare every pair of rows. Instead, each range is exploded into whole
    months and remaining days, then equi-joined to monthly and daily fact totals. Only the part of a range within
    `data_span`, the dates that have data, is exploded.
    """
    reports = reports.select(*REPORT_KEY)
    lookup = Lookup(_explode_report_periods(reports.distinct(), data_span), _PERIOD_KEY)
    # Collect one row per grouping (at most 32) with its first and last requested date, as days since the epoch.
    first = "min(unix_date(period))"
    last = "max(unix_date(if(is_month, last_day(period), period)))"
    spans = (
        lookup.rows.groupBy("grouping")
        .agg(F.expr(first).alias("first"), F.expr(last).alias("last"))
        .collect()
    )

    # Most reports are coarse. Aggregate them separately so fine-grained totals are not replicated per coarse grouping.
    coarse_spans = [span for span in spans if not span.grouping & _FINE_GRAIN_MASK] or [
        _EMPTY_SPAN
    ]
    totals = _period_totals(facts, coarse_spans)
    if fine_spans := [span for span in spans if span.grouping & _FINE_GRAIN_MASK]:
        totals = totals.union(_period_totals(facts, fine_spans))

    placeholder_rows = reports.filter("grouping = 0")
    report_rows = lookup.join(totals).unionByName(
        placeholder_rows, allowMissingColumns=True
    )
    return periods.split_totals(
        report_rows, [*REPORT_KEY, *DIMENSIONS], F.col("period") >= F.col("start_date")
    )


def _explode_report_periods(
    reports: DataFrame, data_span: periods.DateSpan
) -> DataFrame:
    """Explode each report's windows into one row per whole month or remaining day, within the months of `data_span`."""
    first, last = (F.lit(day).cast("date") for day in data_span)
    bounds = {
        "since": F.greatest("since", F.trunc(first, "month")),
        "until": F.least("until", F.last_day(last)),
    }
    windows = "stack(2, start_date, end_date, previous_start, date_sub(start_date, 1)) AS (since, until)"
    month_count = "int(months_between(trunc(until, 'month'), trunc(since, 'month')))"
    months = f"transform(sequence(0, {month_count}), number -> add_months(trunc(since, 'month'), number))"
    days = "sequence(unix_date(greatest(since, month)), unix_date(least(until, last_day(month))))"
    return (
        reports.selectExpr("*", windows)
        .filter((F.col("since") <= last) & (F.col("until") >= first))
        .withColumns(bounds)
        .filter("since <= until")
        .selectExpr("*", f"explode({months}) AS month")
        .selectExpr("*", "since <= month AND last_day(month) <= until AS is_month")
        .selectExpr(
            "*", f"explode(if(is_month, array(unix_date(month)), {days})) AS day"
        )
        .selectExpr(*REPORT_KEY, "is_month", "date_from_unix_date(day) AS period")
    )


def _period_totals(facts: DataFrame, spans: list[Row]) -> DataFrame:
    """Compute daily and monthly totals for each grouping over its requested date span."""

    def in_spans(date_spans: list[Row]) -> str:
        return (
            " OR ".join(
                f"unix_date(date) BETWEEN {span.first} AND {span.last}"
                for span in date_spans
            )
            or "false"
        )

    first = min(span.first for span in spans)
    last = max(span.last for span in spans)
    filtered = periods.filter_date_range(
        facts, F.date_from_unix_date(F.lit(first)), F.date_from_unix_date(F.lit(last))
    )

    # Null out a dimension on days when no report groups by it, so one campaign-level request does not keep the whole
    # year at that grain.
    masked = [
        _null_unless(in_spans([span for span in spans if span.grouping & bit]), name)
        for name, bit in _DIMENSION_BITS.items()
    ]
    daily = periods.aggregate_partial_totals(filtered, ["date", *masked])

    groupings = ", ".join(
        f"if({in_spans([span])}, {span.grouping}, NULL)" for span in spans
    )
    exploded = (
        daily.selectExpr("*", f"explode(array({groupings})) AS grouping")
        .filter("grouping IS NOT NULL")
        .selectExpr(
            "*",
            "stack(2, false, date, true, trunc(date, 'month')) AS (is_month, period)",
        )
    )
    grouping_columns = [
        _null_unless(f"grouping & {bit} != 0", name)
        for name, bit in _DIMENSION_BITS.items()
    ]
    return periods.aggregate_partial_totals(exploded, [*_PERIOD_KEY, *grouping_columns])


def _null_unless(condition: str, name: str) -> Column:
    return F.expr(f"if({condition}, {name}, NULL) AS {name}")
