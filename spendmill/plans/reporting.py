"""KPI reports, trends and exports over the fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.operators import (
    campaigns,
    kpis,
    periods,
    reports,
    restatements,
    trends,
    warehouses,
)
from spendmill.plans.inputs import REPORT_DATE, read_facts_and_windows
from spendmill.schema import CAMPAIGN, DIMENSIONS
from spendmill.sources.datasets import read_facts, table_path
from spendmill.sources.scratch import resolve_work_folder
from spendmill.sources.stored_table import save_table

# Start and end dates, both inclusive.
DateRange = tuple[date | str, date | str]

JUNE = ("2025-06-01", "2025-06-30")
JULY = ("2025-07-01", "2025-07-30")


def kpi_compare(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Compare overall spend, conversions, revenue, CAC and ROAS for the last 30 days with the prior 30 days.

    The current window ends on the earlier of `today` and the latest date in the data. Always returns five rows;
    `pct_change` is a fraction.
    """
    return kpis.compare_report(read_facts(spark, data_dir), today).rows


def kpi_compare_by_platform(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return the 30-day comparison for each platform, in report order."""
    return kpis.compare_report(
        read_facts(spark, data_dir), today, group_by="platform"
    ).rows


def kpi_compare_by_campaign(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return the 30-day comparison for each campaign with rows in either window, including new and stopped ones."""
    return kpis.comparison_rows(
        periods.window_totals(
            *read_facts_and_windows(spark, data_dir, today), CAMPAIGN
        ),
        CAMPAIGN,
    )


def kpi_compare_net(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Compare overall KPIs using the latest record per key, so reloaded and restated rows are not double-counted."""
    facts_df, windows = read_facts_and_windows(spark, data_dir, today)
    latest_df = restatements.get_latest_records(
        periods.filter_date_range(facts_df, windows.previous_start, windows.anchor)
    )
    return kpis.comparison_rows(periods.window_totals(latest_df, windows), [])


def kpi_compare_window_lengths(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Compare each platform's KPIs over 7, 14, 30 and 90 days to distinguish short-term from sustained changes."""
    facts_df, windows = read_facts_and_windows(spark, data_dir, today)
    return kpis.compare_window_lengths(
        facts_df, windows.anchor, (7, 14, 30, 90), ["platform"]
    )


def kpi_single(spark: SparkSession, data_dir: str, days: DateRange = JUNE) -> DataFrame:
    """Compute the five KPIs for an inclusive date range. Always returns five rows, with nulls if there is no data."""
    return kpis.single_report(read_facts(spark, data_dir), *days).rows


def kpi_single_by_platform(
    spark: SparkSession, data_dir: str, days: DateRange = JUNE
) -> DataFrame:
    """Compute the five KPIs per platform for a date range, sorted by name with nulls last."""
    return kpis.single_report(
        read_facts(spark, data_dir), *days, group_by="platform"
    ).rows


def kpi_single_by_platform_country(
    spark: SparkSession, data_dir: str, days: DateRange = JUNE
) -> DataFrame:
    """Compute the five KPIs per platform and country for a date range, sorted by name with nulls last."""
    return kpis.single_report(
        read_facts(spark, data_dir), *days, group_by="platform,country"
    ).rows


def kpi_single_all_dimensions(
    spark: SparkSession, data_dir: str, days: DateRange = JULY
) -> DataFrame:
    """Compute the five KPIs for a date range at the finest grain: platform, account, campaign, country and device."""
    return kpis.single_report(
        read_facts(spark, data_dir), *days, group_by=DIMENSIONS
    ).rows


def kpi_single_default_window(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return each platform's KPIs for the default date range, along with its start and end dates."""
    report = kpis.single_report(
        read_facts(spark, data_dir), group_by="platform", today=today
    )
    return report.rows.withColumns(
        {
            "start_date": F.lit(report.meta["start"]),
            "end_date": F.lit(report.meta["end"]),
        }
    )


def anchor_and_windows(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return the latest date with data, the anchor date and the bounds of both comparison windows.

    The result has one row as of the end of June 2025 and one as of `today`.
    """
    return periods.window_bounds(
        read_facts(spark, data_dir), [date(2025, 6, 30), today]
    )


def compare_window_rows(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Drill down from the overall comparison to its fact rows, each with its window name and row-level KPIs."""
    return kpis.window_rows(*read_facts_and_windows(spark, data_dir, today))


def window_pivot_by_account(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Pivot both windows' KPIs into one wide row per account, for dashboards."""
    return kpis.pivot_window_kpis(
        *read_facts_and_windows(spark, data_dir, today), ["account"]
    )


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs for each date with data, for charts. CAC and ROAS are ratios of the daily totals."""
    return kpis.daily_kpis(read_facts(spark, data_dir))


def kpi_cube(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Precompute the last 30 days' KPIs for all 32 grouping sets into `<work_dir>/kpi_cube` to avoid per-request scans.

    `group_by` lists each row's grouping dimensions, which distinguishes a null value from a rolled-up dimension.
    """
    return save_table(
        kpis.cube(*read_facts_and_windows(spark, data_dir, today)),
        f"{resolve_work_folder(spark, work_dir)}/kpi_cube",
    )


def kpi_display(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Format the comparison per platform and country for display, e.g. 7,310.00, 41.2500 and +6.40%."""
    return reports.format_comparison(
        *read_facts_and_windows(spark, data_dir, today), ["platform", "country"]
    )


def report_existing_warehouse(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    days: DateRange = JUNE,
) -> DataFrame:
    """Build printable reports from an externally written fact table, read in place.

    Renders two aligned text tables: the overall comparison, and KPIs per platform and country for a date range.
    Returns one row per line of text, with its mode and source.
    """

    def build_report_lines(mode: str, *report_args: date | str) -> DataFrame:
        report = warehouses.build_warehouse_report(
            spark, table_path(data_dir, "ads_spend"), mode, *report_args, today=today
        )
        return report.rows.select(
            F.lit(mode).alias("mode"), "*", F.lit(report.meta["source"]).alias("source")
        )

    return build_report_lines("compare").union(
        build_report_lines("single", *days, "platform,country")
    )


def kpi_markdown_reports(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Render each account's comparison as a Markdown table for use in a report or prompt."""
    return reports.markdown_reports(
        *read_facts_and_windows(spark, data_dir, today), ["account"]
    )


def kpi_records_json(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Serialize each account's comparison as a JSON response payload, including the mode and anchor date."""
    return reports.build_json_payloads(
        kpis.compare_report(read_facts(spark, data_dir), today, group_by="account")
    )


def export_kpi_json(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    days: DateRange = JUNE,
) -> DataFrame:
    """Export a date range's KPIs per account and campaign as JSON to `<work_dir>/kpi_json/current`, for other tools.

    Values are rounded to ten decimal places and nulls are written explicitly. Returns the records read back from the
    export.
    """
    path = f"{resolve_work_folder(spark, work_dir)}/kpi_json"
    return reports.export_report(
        read_facts(spark, data_dir), path, "json", "single", *days, "account,campaign"
    ).rows


def export_kpi_csv(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    days: DateRange = JULY,
) -> DataFrame:
    """Export a date range's KPIs per campaign and country as CSV to `<work_dir>/kpi_csv/current`, for spreadsheets.

    Returns the records read back from the export.
    """
    path = f"{resolve_work_folder(spark, work_dir)}/kpi_csv"
    return reports.export_report(
        read_facts(spark, data_dir), path, "csv", "single", *days, "campaign,country"
    ).rows


def kpi_compare_backfill(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Backfill each account's 30-day comparison for every date it has data, giving rolling CAC and ROAS trends."""
    return trends.rolling_comparison(read_facts(spark, data_dir), ["account"], today)


def kpi_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs and month-over-month change per platform and country."""
    return trends.monthly_change(read_facts(spark, data_dir), ["platform", "country"])


def kpi_as_known_at(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Compare point-in-time KPIs with their current values to measure the impact of late-arriving data.

    Returns five rows for each Monday since the start of 2025: the 30-day KPIs from the rows loaded by then, their
    current values, and the relative change between the two.
    """
    return trends.point_in_time_comparison(
        read_facts(spark, data_dir), first=date(2025, 1, 6), last=today
    )


def top_campaigns_by_roas(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return each platform's top ten and bottom ten campaigns by 30-day ROAS, among those that spent at least 500."""
    return campaigns.rank_campaigns_by_roas(
        *read_facts_and_windows(spark, data_dir, today)
    )


def cac_change_drivers(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Decompose the change in overall CAC between the two windows into campaign contributions.

    Returns one row per campaign. Positive contributions increase CAC, and all contributions sum to the overall change.
    """
    return campaigns.cac_contributions(*read_facts_and_windows(spark, data_dir, today))


def funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break CAC down into CPM, click-through rate, cost per click and conversion rate per campaign and device."""
    return campaigns.funnel_metrics(read_facts(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaigns by descending spend, with cumulative spend share and CAC, to show budget concentration."""
    return campaigns.concentration(read_facts(spark, data_dir))


def cac_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a campaign's CAC exceeds three times its prior 30-day baseline, e.g. due to overbidding."""
    return campaigns.detect_cac_anomalies(read_facts(spark, data_dir))
