"""KPI time series. Facts are pre-aggregated by day or month, so window partition size is bounded by the date range."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmill.functions.dates import month_of, utc_day
from spendmill.functions.measures import (
    ADDITIVE_MEASURES,
    difference,
    exact_sums,
    kpi_columns,
    compute_kpis,
    unpivot_metrics,
    relative_change,
)
from spendmill.operators import periods
from spendmill.operators.periods import WINDOW_DAYS
from spendmill.sources.scratch import materialize


def trailing_sums(
    daily: DataFrame, by: Sequence[str], days: int, lag: int = 0, prefix: str = ""
) -> list[Column]:
    """Return columns summing spend and conversions over the `days` calendar days ending `lag` days before each row.

    Spark recomputes a sliding frame for every row, so this subtracts two running totals instead. The result is exact
    because the daily totals are decimals.
    """
    date_window = Window.partitionBy(F.xxhash64(*by), *by).orderBy(F.unix_date("date"))
    through_end, before_start = (
        date_window.rangeBetween(Window.unboundedPreceding, -offset)
        for offset in (lag, lag + days)
    )

    def trailing_sum(name: str) -> Column:
        has_values = F.count(name).over(through_end) > F.count(name).over(before_start)
        return F.when(
            has_values,
            difference(F.sum(name).over(through_end), F.sum(name).over(before_start)),
        )

    return [trailing_sum(name).alias(prefix + name) for name in ADDITIVE_MEASURES]


def rolling_comparison(
    facts: DataFrame, by: Sequence[str], today: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compare each group's current and previous windows as of every date on which it has rows, up to `today`."""
    daily = periods.aggregate_totals(
        facts.filter(F.col("date") <= today), [*by, "date"]
    )
    sums = daily.select(
        *by,
        F.col("date").alias("anchor_date"),
        *trailing_sums(daily, by, days),
        *trailing_sums(daily, by, days, lag=days, prefix="previous_"),
    )
    return _with_changes(sums, [*by, "anchor_date"])


def monthly_change(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute month-over-month KPI changes per group. Previous values are null if the preceding month has no rows."""
    monthly = periods.aggregate_totals(
        periods.drop_null_dates(facts), [*by, month_of("date").alias("month")]
    )
    month_window = Window.partitionBy(*by).orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    sums = monthly.withColumns(
        {
            f"previous_{name}": F.when(is_consecutive, F.lag(name).over(month_window))
            for name in ADDITIVE_MEASURES
        }
    )
    return _with_changes(sums, [*by, "month"])


def point_in_time_comparison(
    facts: DataFrame,
    first: date,
    last: date,
    interval_days: int = 7,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Reconstruct the KPIs as of each report date from `first` to `last`, with revisions from late-arriving data.

    Each report sees only the rows loaded before the start of its UTC day and derives its anchor date from them.
    """
    num_reports = (last - first).days // interval_days + 1
    if num_reports < 1:
        raise ValueError(f"The first report date, {first}, is after the last, {last}")
    next_report_index = (
        F.floor(F.datediff(utc_day("load_date"), F.lit(first)) / interval_days) + 1
    ).cast("int")
    known_from = F.least(
        F.greatest(next_report_index, F.lit(0)), F.lit(num_reports)
    ).alias("known_from")
    # This is the only scan of the facts. It yields at most one row per date and report.
    daily_totals = materialize(
        periods.aggregate_totals(periods.drop_null_dates(facts), ["date", known_from])
    )

    schedule = facts.sparkSession.range(num_reports, numPartitions=1).select(
        F.col("id").cast("int").alias("report")
    )
    visible_in_reports = F.explode(
        F.sequence("known_from", F.lit(num_reports - 1))
    ).alias("report")
    latest_dates = (
        daily_totals.filter(F.col("known_from") < num_reports)
        .groupBy("known_from")
        .agg(F.max("date").alias("date"))
    )
    report_date = F.date_add(F.lit(first), F.col("report") * interval_days)
    anchors = (
        schedule.unionByName(
            latest_dates.select(visible_in_reports, "date"), allowMissingColumns=True
        )
        .groupBy("report")
        .agg(
            report_date.alias("report_date"),
            F.least(F.max("date"), report_date).alias("anchor_date"),
        )
    )

    window_days = anchors.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    window_rows = window_days.withColumn("date", F.date_sub("anchor_date", "age")).join(
        daily_totals, "date", "left"
    )
    was_known = F.col("known_from") <= F.col("report")
    keys = ["report_date", "anchor_date"]
    sums = periods.aggregate_totals(
        window_rows, keys, *exact_sums(window_rows, where=was_known, prefix="known_")
    )
    metrics = sums.select(
        *keys,
        unpivot_metrics(
            reported_value=compute_kpis("known_"), final_value=compute_kpis()
        ),
    )
    return metrics.withColumn(
        "revision", relative_change(F.col("final_value"), F.col("reported_value"))
    )


def _with_changes(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    period_kpis = sums.select(*keys, *kpi_columns(), *kpi_columns("previous_")).drop(
        "revenue", "previous_revenue"
    )
    return period_kpis.withColumns(
        {
            f"{name}_change": relative_change(F.col(name), F.col(f"previous_{name}"))
            for name in ("cac", "roas")
        }
    )
