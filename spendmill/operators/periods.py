"""Anchor date resolution, comparison windows and date range aggregations."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.literals import array_literal
from spendmill.functions.measures import exact_sums, partial_sums
from spendmill.sources.stored_table import PERIOD_COLUMNS

WINDOW_DAYS = 30

DateSpan = tuple[date | None, date | None]


@dataclass(frozen=True)
class ComparisonWindows:
    """Two consecutive windows of `days` calendar days each. The current window ends on the anchor date."""

    anchor: date
    days: int = WINDOW_DAYS

    def __post_init__(self):
        if self.days < 1:
            raise ValueError(f"A window needs at least one day, not {self.days}")

    @property
    def current_start(self) -> date:
        return self.anchor - timedelta(self.days - 1)

    @property
    def previous_start(self) -> date:
        return self.current_start - timedelta(self.days)


def utc_today() -> date:
    return datetime.now(UTC).date()


def latest_date(facts_df: DataFrame, today: date | None = None) -> date | None:
    """Return the latest date with data, including future dates. Older rows are scanned only if no recent ones exist."""
    recent_df = filter_date_range(
        facts_df, ComparisonWindows(today or utc_today()).previous_start, date.max
    )
    return (
        recent_df.agg(F.max("date")).first()[0]
        or facts_df.agg(F.max("date")).first()[0]
    )


def date_span(facts_df: DataFrame) -> DateSpan:
    """Return the minimum and maximum dates, or (None, None) if there are no dated rows."""
    return tuple(facts_df.agg(F.min("date"), F.max("date")).first())


def anchor_date(facts_df: DataFrame, today: date | None = None) -> date:
    """Return the earlier of today (UTC by default) and the latest date with data, so stale data still yields a report.

    The date is collected to the driver so that Spark can push the window bounds down to the scan.
    """
    today = today or utc_today()
    return min(latest_date(facts_df, today) or today, today)


def anchored_windows(
    facts_df: DataFrame, today: date | None = None, days: int = WINDOW_DAYS
) -> ComparisonWindows:
    return ComparisonWindows(anchor_date(facts_df, today), days)


def window_bounds(
    facts_df: DataFrame, as_of_dates: Sequence[date], days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the latest date with data, the anchor date and the bounds of both windows for each as-of date."""
    max_date_df = facts_df.agg(F.max("date").alias("max_date"))
    anchor = F.least("max_date", "today")
    return max_date_df.select(
        F.explode(F.lit(list(as_of_dates))).alias("today"), "max_date"
    ).withColumns(
        {
            "anchor_date": anchor,
            "current_start": F.date_sub(anchor, days - 1),
            "previous_start": F.date_sub(anchor, 2 * days - 1),
            "previous_end": F.date_sub(anchor, days),
        }
    )


def drop_null_dates(facts_df: DataFrame) -> DataFrame:
    return facts_df.filter(F.col("date").isNotNull())


def filter_date_range(
    facts_df: DataFrame, start: date | Column, end: date | Column
) -> DataFrame:
    """Filter to dates from `start` to `end` inclusive, with partition pruning when scanning a stored table."""
    start, end = F.lit(start), F.lit(end)
    for column, to_period_start in PERIOD_COLUMNS.items():
        if column in facts_df.columns:
            facts_df = facts_df.filter(
                F.col(column).between(to_period_start(start), end)
            )
    return facts_df.filter(F.col("date").between(start, end))


def aggregate_totals(
    df: DataFrame, by: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Return `extra_aggs` followed by exact spend and conversion totals for each group."""
    return df.groupBy(*by).agg(*extra_aggs, *exact_sums(df))


def aggregate_partial_totals(
    df: DataFrame, by: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Like `aggregate_totals`, but return cheaper partial sums that are only valid as input to another aggregation."""
    return df.groupBy(*by).agg(*extra_aggs, *partial_sums(df))


def current_totals(
    facts_df: DataFrame, windows: ComparisonWindows, by: Sequence[str]
) -> DataFrame:
    """Return exact spend and conversion totals per group for the current window."""
    return aggregate_totals(
        filter_date_range(facts_df, windows.current_start, windows.anchor), by
    )


def split_totals(df: DataFrame, by: Sequence[str], is_current: Column) -> DataFrame:
    """Sum spend and conversions per group, separately for current rows and the rest (prefixed with `previous_`)."""
    return df.groupBy(*by).agg(
        *exact_sums(df, where=is_current),
        *exact_sums(df, where=~is_current, prefix="previous_"),
    )


def window_totals(
    facts_df: DataFrame, windows: ComparisonWindows, by: Sequence[str] = ()
) -> DataFrame:
    """Compute current and previous window totals in one pass for each group with rows in either window."""
    filtered_df = filter_date_range(facts_df, windows.previous_start, windows.anchor)
    return split_totals(filtered_df, by, F.col("date") >= windows.current_start)


def window_totals_by_anchor(
    facts_df: DataFrame, anchors: Collection[date], days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute both windows' totals for each `anchor_date` from a single scan that pre-aggregates the facts by day."""
    start, end = (
        (ComparisonWindows(min(anchors), days).previous_start, max(anchors))
        if anchors
        else (None, None)
    )
    daily_df = aggregate_partial_totals(
        filter_date_range(facts_df, start, end), ["date"]
    )
    anchor = F.explode(array_literal(map(str, sorted(anchors)), "date")).alias(
        "anchor_date"
    )
    offsets_df = facts_df.sparkSession.range(2 * days, numPartitions=1).select(
        anchor, F.col("id").cast("int").alias("age")
    )
    joined_df = offsets_df.join(
        daily_df, F.col("date") == F.date_sub("anchor_date", "age"), "left"
    )
    return split_totals(joined_df, ["anchor_date"], F.col("age") < days)
