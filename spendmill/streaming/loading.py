"""Incrementally load incoming files and staged records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.operators import periods
from spendmill.operators.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    clean,
    undated_records,
)
from spendmill.operators.csv_files import filter_csv_files
from spendmill.operators.loading import prepare_load, with_file_totals
from spendmill.operators.merging import get_max_row_per_key
from spendmill.operators.skew import Lookup, null_safe_join, spread
from spendmill.schema import FIELDS, FIELDS_SCHEMA, FILE_NAME
from spendmill.sources.landing import LandingFolder
from spendmill.sources.stored_table import StoredTable
from spendmill.streaming.runner import (
    process_available_batches,
    get_markers_if_uncommitted,
)

OUTCOME_SCHEMA = (
    "source_file_name string, status string, row_count bigint, error string, "
    "first_date date, last_date date, spend double, conversions bigint"
)


def load_incoming_files(
    source: LandingFolder | DataFrame,
    table: StoredTable,
    state_dir: str,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Load each CSV file from a watched folder or file stream exactly once, and return all load outcomes so far.

    A batch's outcomes are committed before its rows. If it fails between the two writes, the retry keeps those outcomes
    and appends the rows. If it fails after both, the retry finds the file names in the table and appends nothing.
    """
    if isinstance(source, LandingFolder):
        return _load_watched_folder(source, table, f"{state_dir}/outcome_log", rules)
    outcomes = StoredTable.open_or_create(
        table.spark, f"{state_dir}/outcomes", OUTCOME_SCHEMA
    )
    checkpoint_dir = f"{state_dir}/checkpoint"

    def load_batch(files: DataFrame, batch_id: int) -> None:
        prepared_load = prepare_load(files, table, rules)
        if markers := get_markers_if_uncommitted(outcomes, checkpoint_dir, batch_id):
            outcomes.write(
                with_file_totals(prepared_load.report, prepared_load.rows),
                marks=markers,
            )
        table.write(prepared_load.stamped())

    process_available_batches(filter_csv_files(source), load_batch, checkpoint_dir)
    return outcomes.read()


def _load_watched_folder(
    folder: LandingFolder, table: StoredTable, log_path: str, rules: CleaningRules
) -> DataFrame:
    """Run one trigger as a batch load of the folder, and log new or changed outcomes.

    Spark's file stream source is unsuitable here. It skips empty files and names that start with "_" or ".", and never
    reprocesses a file, though a rejected one may be corrected in place.
    """
    log = StoredTable.open_or_create(
        table.spark, log_path, f"{OUTCOME_SCHEMA}, trigger bigint"
    )

    def get_latest_outcomes() -> DataFrame:
        return get_max_row_per_key(log.read(), [FILE_NAME], ["trigger"]).drop("trigger")

    prepared_load = prepare_load(folder, table, rules)
    logged_outcomes = get_latest_outcomes()
    # A file loaded by an earlier trigger is skipped now, but keeps its INSERTED status.
    loaded_files = logged_outcomes.filter("row_count > 0").select(
        FILE_NAME, F.lit("SKIPPED").alias("status")
    )
    outcomes = with_file_totals(
        prepared_load.report.join(loaded_files, loaded_files.columns, "anti"),
        prepared_load.rows,
    )
    log.write(
        outcomes.subtract(logged_outcomes).withColumn("trigger", F.lit(log.version + 1))
    )
    table.write(prepared_load.stamped())
    return get_latest_outcomes()


def append_distinct(
    staged: DataFrame, state_dir: str, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Clean and deduplicate a stream of staged records, append them to `<state_dir>/rows`, and return that table.

    Records without a valid date are quarantined unchanged in `<state_dir>/undated`. Duplicates may arrive arbitrarily
    far apart, so streaming state would grow without bound. Instead, each batch is deduplicated against the stored rows
    in its date range.
    """
    spark = staged.sparkSession
    checkpoint_dir = f"{state_dir}/checkpoint"
    table = StoredTable.open_or_create(
        spark, f"{state_dir}/rows", FIELDS_SCHEMA, split_by="date"
    )
    quarantine = StoredTable.open_or_create(
        spark, f"{state_dir}/undated", staged.schema
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if markers := get_markers_if_uncommitted(quarantine, checkpoint_dir, batch_id):
            quarantine.write(undated_records(batch_df, rules), marks=markers)
        lookup = Lookup(
            clean(spread(batch_df, "row_id"), FIELDS, rules).select(*FIELDS).distinct(),
            FIELDS,
        )
        new_df = periods.drop_null_dates(lookup.rows)
        if parts := table.parts_for(new_df):
            min_date, max_date = new_df.agg(F.min("date"), F.max("date")).first()
            stored_df = periods.filter_date_range(table.read(parts), min_date, max_date)
            # An anti join cannot broadcast its left side, so first reduce the stored rows to the batch's duplicates.
            new_df = null_safe_join(
                new_df,
                lookup.join(stored_df, "semi") if lookup.is_small else stored_df,
                FIELDS,
                "anti",
            )
        table.write(new_df)

    process_available_batches(staged, append_batch, checkpoint_dir)
    return table.read()
