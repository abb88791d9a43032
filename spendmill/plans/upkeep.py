"""Warehouse maintenance and audit jobs."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendmill.functions.measures import kpi_columns
from spendmill.operators import audits, restatements, upkeep
from spendmill.plans.inputs import REPORT_DATE
from spendmill.sources.datasets import read_facts, read_table
from spendmill.sources.scratch import resolve_work_folder
from spendmill.sources.stored_table import save_table

FIRST_BUILD_CUTOFF = datetime(2025, 8, 1, tzinfo=UTC)


def upsert_staged_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the staged records into `<work_dir>/current_figures`, so that restated values replace the old ones.

    Returns that table, with one row per fact key and its merge action (inserted, updated or kept). Records with a null
    date are written to `<work_dir>/undated_records`.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    table = restatements.open_current_table(
        spark, f"{work_dir}/current_figures", read_facts(spark, data_dir)
    )
    undated_df = restatements.upsert_staged(
        read_table(spark, data_dir, "staged_rows"), table
    )
    save_table(undated_df, f"{work_dir}/undated_records")
    return table.read_with_actions()


def restatement_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of the facts to `<work_dir>/restatement_history`.

    Returns one row per version of each fact key, valid from its load time until that of the next version.
    """
    history_df = restatements.build_version_history(read_facts(spark, data_dir))
    return save_table(
        history_df,
        f"{resolve_work_folder(spark, work_dir)}/restatement_history",
        split_by="date",
    )


def refresh_daily_kpis(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh `<work_dir>/daily_by_account`.

    The table is built from the loads before August 2025, then later loads are merged in by each row's event date.
    Returns the KPIs per date and account, with the merge action (inserted, updated or kept).
    """
    facts_df = read_facts(spark, data_dir)
    path = f"{resolve_work_folder(spark, work_dir)}/daily_by_account"
    base_version = upkeep.refresh_daily(
        facts_df, path, ["account"], loaded_before=FIRST_BUILD_CUTOFF
    ).stored.version
    table = upkeep.refresh_daily(facts_df, path, ["account"])
    return table.read_with_actions(since=base_version).select(
        "date", "account", "row_count", *kpi_columns(), "action"
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the facts and write them to `<work_dir>/ads_spend_compact`, partitioned by month.

    Keeps the earliest loaded row of each set of duplicates, with their count in `copies`. All restated rows are kept.
    """
    return upkeep.compact(
        read_facts(spark, data_dir),
        f"{resolve_work_folder(spark, work_dir)}/ads_spend_compact",
    )


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much reloaded and restated rows inflate the reports.

    Returns spend, conversions and CAC per account and month, both as loaded and net (latest row per key only).
    """
    return audits.audit_double_counting(read_facts(spark, data_dir))


def provenance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant source files that added no new rows.

    Returns each loaded file's row count, date range, spend and number of distinct rows already seen in earlier files.
    """
    return audits.audit_file_provenance(read_facts(spark, data_dir))


def dimension_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ from a more frequent one only in case, whitespace or encoding, and so split its KPIs."""
    return audits.find_name_variants(read_facts(spark, data_dir))


def missing_day_gaps(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Find gaps in each campaign's date range, which silently lower a reporting window's totals."""
    return audits.missing_days(read_facts(spark, data_dir), today)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving data to show how long a window's KPIs take to become complete.

    Returns one row per platform and month: counts of rows that arrived early or over a week late, and the median, 95th
    percentile and maximum lag in days.
    """
    return audits.arrival_lags(read_facts(spark, data_dir))


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share fact keys, directly or transitively, so they can be reviewed or reloaded together.

    Returns one row per loaded file, with its group's name (the minimum file name), file count and row count.
    """
    return audits.find_overlapping_files(read_facts(spark, data_dir))
