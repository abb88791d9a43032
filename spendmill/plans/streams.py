"""Streaming jobs that process all available data and stop. Reusing `work_dir` resumes from the last checkpoint."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendmill.plans.inputs import REPORT_DATE, open_warehouse
from spendmill.sources.datasets import stream_table
from spendmill.sources.scratch import resolve_work_folder
from spendmill.streaming import kpis, loading, questions


def stream_load_landing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each incoming CSV file into the fact table exactly once, even across restarts.

    Returns one row per file processed so far, with its status and the count, latest date and totals of inserted rows.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    landing_stream = stream_table(spark, data_dir, "landing_files")
    outcomes_df = loading.load_incoming_files(
        landing_stream,
        open_warehouse(spark, data_dir, work_dir),
        f"{work_dir}/landing_stream",
    )
    return outcomes_df.drop("error", "first_date")


def stream_clean_distinct_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean, deduplicate and store incoming records. Duplicates are dropped no matter how late they arrive.

    Returns the stored rows. Records without a valid date are quarantined.
    """
    state_dir = f"{resolve_work_folder(spark, work_dir)}/distinct_stream"
    return loading.append_distinct(
        stream_table(spark, data_dir, "staged_rows"), state_dir
    )


def stream_daily_kpis(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain daily KPIs per platform and country. Days are never finalized, so late-arriving rows are included."""
    state_dir = f"{resolve_work_folder(spark, work_dir)}/daily_stream"
    return kpis.maintain_daily_kpis(
        stream_table(spark, data_dir, "ads_spend"), state_dir, ["platform", "country"]
    )


def stream_kpi_compare(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Republish each account's 30-day comparison as new rows advance the anchor date, and return the latest version."""
    state_dir = f"{resolve_work_folder(spark, work_dir)}/comparison_stream"
    comparison_df = kpis.maintain_comparison(
        stream_table(spark, data_dir, "ads_spend"), state_dir, ["account"], today
    )
    return comparison_df.drop("anchor_date")


def stream_restated_kpis(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain monthly KPIs per account, treating restated rows as upserts to avoid double-counting."""
    state_dir = f"{resolve_work_folder(spark, work_dir)}/restated_stream"
    return kpis.maintain_restated_kpis(
        stream_table(spark, data_dir, "ads_spend"), state_dir, ["account"]
    )


def stream_route_questions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route incoming questions to outputs by status, and return hourly counts of those matching the intent rule."""
    state_dir = f"{resolve_work_folder(spark, work_dir)}/question_stream"
    return questions.route_questions(
        stream_table(spark, data_dir, "ask_requests"), state_dir
    )
