"""Jobs that ingest fetched exports into the fact table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.functions.file_names import safe_name
from spendmill.functions.measures import kpi_columns, reported
from spendmill.operators import (
    audits,
    csv_files,
    kpis,
    loading,
    periods,
    redeliveries,
    upkeep,
    uploads,
)
from spendmill.plans.inputs import REPORT_DATE, open_warehouse
from spendmill.sources.datasets import read_facts, read_table
from spendmill.sources.landing import LandingFolder
from spendmill.sources.scratch import resolve_work_folder
from spendmill.sources.stored_table import save_table

FIRST_RUN_CUTOFF = datetime(2025, 8, 24, tzinfo=UTC)


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def sanitize_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize uploaded file names for use in a landing folder.

    Returns one row per upload with its `safe_name`, free of control, non-ASCII and forbidden characters, and a
    `changed` flag that is true if it differs from the original.
    """
    sanitized = read_table(spark, data_dir, "uploads").withColumn(
        "safe_name", safe_name(F.col("remote_name"))
    )
    return sanitized.select(
        "upload_id",
        "safe_name",
        (~F.equal_null("safe_name", "remote_name")).alias("changed"),
    )


def land_uploads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write fetched exports byte for byte to `<work_dir>/landing`, named by fetch time.

    Returns one row per file with its upload ID, size, SHA-256, and the number of uploads from the same second that it
    overwrote.
    """
    folder = LandingFolder(spark, f"{resolve_work_folder(spark, work_dir)}/landing")
    return uploads.write_to_landing(read_table(spark, data_dir, "uploads"), folder)


def ingest_uploads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run end-to-end ingestion: write fetched exports to the landing folder, then load it into the fact table.

    Returns one row per landed file with its upload ID, load status, and the count, dates and sums of its inserted rows.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    folder = LandingFolder(spark, f"{work_dir}/landing")
    return uploads.ingest(
        read_table(spark, data_dir, "uploads"),
        folder,
        open_warehouse(spark, data_dir, work_dir),
    )


def list_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files pending for the next load without parsing them.

    Returns one row per top-level CSV file whose name is not in the fact table, with its size and position in name order.
    """
    return loading.list_pending_files(
        _read_landing_files(spark, data_dir), read_facts(spark, data_dir)
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in export headers before a load rejects the files.

    Returns one row per CSV file with its missing required columns, extra column count, and whether columns are reordered.
    """
    return csv_files.header_report(_read_landing_files(spark, data_dir))


def parse_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse files with differing headers into one table of raw strings, for inspecting the source data.

    Returns one row per record, with the ten fields matched by column name. Malformed files yield no rows.
    """
    return csv_files.parse_valid_records(_read_landing_files(spark, data_dir))


def load_landing_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate, clean and append new landing files to the fact table at `<work_dir>/ads_spend`.

    Returns the appended rows with their source file and load time. Each file is loaded atomically and only once.
    """
    return loading.load_files(
        _read_landing_files(spark, data_dir), open_warehouse(spark, data_dir, work_dir)
    ).rows


def load_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load new landing files and report the status of each.

    Returns one row per CSV file: INSERTED with its row count, SKIPPED if its name was already loaded, or ERROR with the
    reason. The report and run totals are stored in `<work_dir>/load_report`.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    load_result = loading.load_files(
        _read_landing_files(spark, data_dir), open_warehouse(spark, data_dir, work_dir)
    )
    return loading.save_report(load_result, f"{work_dir}/load_report")


def load_new_warehouse(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table_name: str = "ads_spend",
) -> DataFrame:
    """Initialize a warehouse: create the fact table `<work_dir>/<table_name>` and load all landing files into it.

    Returns monthly control totals for source reconciliation: row count, file count and the sums of the four measures.
    """
    table = loading.fact_table(
        spark, f"{resolve_work_folder(spark, work_dir)}/{table_name}"
    )
    loading.load_files(_read_landing_files(spark, data_dir), table)
    return audits.monthly_control_totals(table.read())


def load_resume_after_stop(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run three loads whose only shared state is the stored table, and report which run loaded each file.

    The first run sees only files that landed before its cutoff and produces no report. Run 0 denotes rows that were
    already in the table.
    """
    work_dir, landing_files = resolve_work_folder(spark, work_dir), _read_landing_files(
        spark, data_dir
    )
    run_inputs = (
        landing_files.filter(F.col("landed_at") < FIRST_RUN_CUTOFF),
        landing_files,
        landing_files,
    )
    load_times = [
        loading.load_files(files, open_warehouse(spark, data_dir, work_dir)).loaded_at
        for files in run_inputs
    ]

    run_number = (
        F.max(F.array_position(F.lit(load_times), F.col("load_date")))
        .cast("int")
        .alias("loaded_in_run")
    )
    facts = open_warehouse(spark, data_dir, work_dir).read()
    file_totals = periods.aggregate_totals(
        facts, ["source_file_name"], run_number, F.count("*").alias("row_count")
    )
    return file_totals.select(
        "source_file_name",
        "loaded_in_run",
        "row_count",
        reported("spend"),
        reported("conversions"),
    )


def load_then_compare(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load new landing files, then compare the stored table's KPIs for the current and previous windows.

    Returns five rows, one per KPI, each with the anchor date.
    """
    table = open_warehouse(spark, data_dir, work_dir)
    loading.load_files(_read_landing_files(spark, data_dir), table)
    report = kpis.compare_report(table.scan(), REPORT_DATE)
    return report.rows.select(
        F.lit(report.meta["anchor_date"]).alias("anchor_date"), "*"
    )


def load_skip_repeated_content(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load new landing files, deduplicating by content so an export delivered under several names is counted once.

    Returns one row per CSV file with its status; a DUPLICATE row names the original file. The ledger in
    `<work_dir>/content_ledger` lets later runs detect duplicates too.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    table = open_warehouse(spark, data_dir, work_dir)
    return redeliveries.load_distinct_content(
        _read_landing_files(spark, data_dir), table, f"{work_dir}/content_ledger"
    )


def reload_corrected_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reload corrected exports, replacing the rows previously loaded under the same file names.

    Returns one row per corrected file with before and after totals: REPLACED, or KEPT if the correction is invalid.
    """
    return redeliveries.reload_files(
        _read_landing_files(spark, data_dir), open_warehouse(spark, data_dir, work_dir)
    )


def reconcile_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile already loaded files, which a load skips by name, against the fact table to detect changes.

    Returns one row per mismatched combination of file, date and dimensions, with both row counts and the differences in
    spend and conversions. A file that can no longer be loaded yields a single row marking it invalid.
    """
    return redeliveries.reconcile(
        _read_landing_files(spark, data_dir), read_facts(spark, data_dir)
    )


def sync_warehouse_and_kpis(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load new files, reload corrected ones, and refresh the daily KPIs in `<work_dir>/synced_daily`.

    Returns one row per date and account, with its KPIs and whether this run inserted, updated, kept or deleted them.
    Per-file results are stored in `<work_dir>/sync_report`.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    by = ["account"]
    table = open_warehouse(spark, data_dir, work_dir)
    daily_path = f"{work_dir}/synced_daily"
    previous_version = upkeep.refresh_daily(table, daily_path, by).stored.version
    save_table(
        redeliveries.sync(_read_landing_files(spark, data_dir), table, daily_path, by),
        f"{work_dir}/sync_report",
    )

    daily = upkeep.daily_table(spark, daily_path, by)
    deleted = daily.deleted_since(previous_version).withColumns(
        {"row_count": F.lit(0), "action": F.lit("deleted")}
    )
    rows = daily.read_with_actions(previous_version).unionByName(
        deleted, allowMissingColumns=True
    )
    return rows.select("date", *by, "row_count", *kpi_columns(), "action")
