"""Load redelivered exports: duplicate content under a new file name, or corrections under the same name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.functions.measures import (
    ADDITIVE_MEASURES,
    difference,
    exact_sums,
    reported,
)
from spendmill.operators.cleaning import DEFAULT_CLEANING_RULES, CleaningRules
from spendmill.operators.loaded_files import loaded_files
from spendmill.operators.loading import (
    StagedBatch,
    FileSource,
    CandidateFiles,
    read_staged_batch,
)
from spendmill.operators.merging import get_max_row_per_key
from spendmill.operators.skew import Lookup
from spendmill.operators.upkeep import refresh_daily
from spendmill.schema import FACT_KEY, FIELDS, FILE_NAME
from spendmill.sources.scratch import materialize
from spendmill.sources.stored_table import ADOPTED, StoredTable

LEDGER_SCHEMA = "source_file_name string, digest string, row_count bigint, run bigint"


def load_distinct_content(
    files: FileSource,
    table: StoredTable,
    ledger_path: str,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Load new files, deduplicated by content. Keep the first file by name and skip content loaded by an earlier run.

    Returns source_file_name, status (a load report status or DUPLICATE), duplicate_of and row_count.
    """
    ledger = StoredTable.open_or_create(table.spark, ledger_path, LEDGER_SCHEMA)
    loaded_df = loaded_files(table)
    candidates = CandidateFiles(files, loaded_df)
    new_files = Lookup(
        _with_original_file(
            materialize(candidates.new_digests()), ledger.read(), loaded_df
        ),
        ["file_path"],
    )
    is_original = F.col("file_path") == F.col("original")
    batch = read_staged_batch(
        candidates.contents(new_files, "semi", where=is_original), rules
    )

    # Duplicate files are not parsed. They inherit the original's ERROR status or are marked DUPLICATE.
    status_df = Lookup(
        batch.report.withColumnRenamed(FILE_NAME, "original"), ["original"]
    ).join(new_files.rows, "left")
    status = F.when(
        is_original | (F.col("status") == "ERROR"), F.col("status")
    ).otherwise("DUPLICATE")
    report_df = status_df.select(
        F.col("file_path").alias(FILE_NAME),
        status.alias("status"),
        F.when(status == "DUPLICATE", F.col("original")).alias("duplicate_of"),
        F.when(is_original, F.col("row_count")).otherwise(0).alias("row_count"),
        "digest",
    )

    ledger.write(
        report_df.filter("status = 'INSERTED'").withColumn(
            "run", F.lit(ledger.version + 1)
        )
    )
    table.write(batch.stamped())
    return candidates.with_skipped(report_df.drop("digest"))


def reload_files(
    files: FileSource, table: StoredTable, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Replace the rows of previously loaded files with those of valid files redelivered under the same names.

    Returns each file's status (REPLACED or KEPT) with its row count, spend and conversions before and after.
    """
    loaded_df = loaded_files(table)
    batch = read_staged_batch(CandidateFiles(files, loaded_df).known_files(), rules)
    status = F.when(F.col("error").isNull(), "REPLACED").otherwise("KEPT")
    statuses = Lookup(
        batch.report.select(FILE_NAME, status.alias("status")), [FILE_NAME]
    )
    return _summarize_reload(
        statuses, _replace_file_rows(batch, statuses, table, loaded_df), batch.rows
    )


def load_and_reload(
    files: FileSource, table: StoredTable, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Append new files and replace corrected files in a single write.

    Returns source_file_name, row_count, error and status: INSERTED or ERROR for new file names, else REPLACED or KEPT.
    """
    loaded_df = loaded_files(table)
    candidates = CandidateFiles(files, loaded_df)
    batch = read_staged_batch(candidates.all_files(), rules)
    known_df = candidates.known.rows.select(
        F.col("file_path").alias(FILE_NAME), F.lit(True).alias("is_known")
    )
    reload_status = F.when(F.col("error").isNull(), "REPLACED").otherwise("KEPT")
    status = F.when(F.col("is_known"), reload_status).otherwise(F.col("status"))
    report_df = (
        batch.report.join(known_df, FILE_NAME, "left")
        .withColumn("status", status)
        .drop("is_known")
    )
    statuses = Lookup(report_df, [FILE_NAME])
    _replace_file_rows(batch, statuses, table, loaded_df)
    return statuses.rows


def sync(
    files: FileSource,
    table: StoredTable,
    daily_path: str,
    by: Sequence[str],
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Run the recurring update: call `load_and_reload`, refresh the daily table and return the load report.

    If the job stops between the two steps, the next refresh picks up all inserts and deletes in the fact table.
    """
    report_df = load_and_reload(files, table, rules)
    refresh_daily(table, daily_path, by)
    return report_df


def reconcile(
    files: FileSource,
    facts_df: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Compare landed files whose names are already loaded against their rows in the fact table, without modifying it.

    Returns one row per file and key whose records differ in values or duplicate counts, with a status (file_only,
    warehouse_only or changed), the row count on each side, and the file totals minus the table totals. A file that
    fails validation yields a single row with the status invalid.
    """
    batch = read_staged_batch(CandidateFiles(files, facts_df).known_files(), rules)
    valid_files = Lookup(
        batch.report.filter("error IS NULL").select(FILE_NAME), [FILE_NAME]
    )
    in_file = F.col("in_file")
    keys = [FILE_NAME, *FACT_KEY]
    combined_df = batch.rows.select(FILE_NAME, *FIELDS, F.lit(True).alias("in_file"))
    combined_df = combined_df.union(
        valid_files.join(facts_df, "semi").select(FILE_NAME, *FIELDS, F.lit(False))
    )
    counts_df = combined_df.groupBy(FILE_NAME, *FIELDS).agg(
        F.count_if(in_file).alias("file_rows"),
        F.count_if(~in_file).alias("warehouse_rows"),
        *exact_sums(combined_df, where=in_file, prefix="file_"),
        *exact_sums(combined_df, where=~in_file, prefix="warehouse_"),
    )
    totals = [
        F.sum(name).alias(name)
        for name in counts_df.columns
        if name.startswith(("file_", "warehouse_"))
    ]
    key_totals_df = counts_df.groupBy(*keys).agg(
        F.expr("bool_or(file_rows != warehouse_rows) AS differs"), *totals
    )

    status = F.when(F.col("file_rows") == 0, "warehouse_only").when(
        F.col("warehouse_rows") == 0, "file_only"
    )
    diff_cols = {
        f"{name}_difference": difference(f"file_{name}", f"warehouse_{name}")
        for name in ADDITIVE_MEASURES
    }
    mismatched_df = key_totals_df.filter("differs").withColumns(
        {"status": status.otherwise("changed"), **diff_cols}
    )
    mismatched_df = mismatched_df.select(
        *keys, "status", "file_rows", "warehouse_rows", *map(reported, diff_cols)
    )
    invalid_df = batch.report.filter("error IS NOT NULL").select(
        FILE_NAME, F.lit("invalid").alias("status")
    )
    return mismatched_df.unionByName(invalid_df, allowMissingColumns=True)


def _replace_file_rows(
    batch: StagedBatch, statuses: Lookup, table: StoredTable, loaded_df: DataFrame
) -> DataFrame:
    """Write the batch, overwriting REPLACED files. Return the prior contents of the parts that held any of its files.

    Only the parts containing replaced files are rewritten. For adopted data, the file names are just marked withdrawn.
    """
    is_replaced = F.col("status") == "REPLACED"
    is_stale_by_part = dict(
        statuses.join(loaded_df)
        .groupBy("fact_part")
        .agg(F.bool_or(is_replaced))
        .collect()
    )
    stale_parts = {
        part
        for part, is_stale in is_stale_by_part.items()
        if is_stale and part != ADOPTED
    }
    before_df = table.read(is_stale_by_part)
    table.write(
        batch.stamped(),
        replacing=stale_parts,
        keeping=(
            statuses.join(table.read(stale_parts), "anti", where=is_replaced)
            if stale_parts
            else None
        ),
        withdrawing=(
            statuses.rows.filter(is_replaced).select(FILE_NAME)
            if is_stale_by_part.get(ADOPTED)
            else None
        ),
    )
    return before_df


def _with_original_file(
    digests_df: DataFrame, ledger_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    """Add `original`: the previously loaded file with the same digest, or else the first such new file by name."""
    # The ledger is written before the facts, and a run may stop in between. Use only the latest entry per file, and
    # trust it only if the file's rows are in the table or its row count is zero.
    ledger_df = get_max_row_per_key(ledger_df, [FILE_NAME], ["run"])
    matched_df = ledger_df.join(
        loaded_df.select(FILE_NAME).distinct(), FILE_NAME, "semi"
    )
    committed_df = matched_df.union(ledger_df.filter("row_count = 0")).select(
        "digest", F.col(FILE_NAME).alias("earlier")
    )
    candidates_df = committed_df.unionByName(digests_df, allowMissingColumns=True)
    first_files_df = candidates_df.groupBy("digest").agg(
        F.min("earlier").alias("earlier"), F.min("file_path").alias("new")
    )
    originals_df = first_files_df.filter("new IS NOT NULL").select(
        "digest", F.coalesce("earlier", "new").alias("original")
    )
    return Lookup(originals_df, ["digest"]).join(digests_df)


def _summarize_reload(
    statuses: Lookup, existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return each file's status with its row count, spend and conversions before and after the reload."""
    is_before = F.col("was_stored")
    is_after = ~is_before | (F.col("status") == "KEPT")
    combined_df = existing_df.select(
        FILE_NAME, *ADDITIVE_MEASURES, F.lit(True).alias("was_stored")
    )
    combined_df = combined_df.union(
        incoming_df.select(FILE_NAME, *ADDITIVE_MEASURES, F.lit(False))
    )
    totals_df = (
        statuses.join(combined_df)
        .groupBy(FILE_NAME, "status")
        .agg(
            F.count_if(is_before).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            *exact_sums(combined_df, where=is_before, prefix="before_"),
            *exact_sums(combined_df, where=is_after, prefix="after_"),
        )
    )
    phases = ("before", "after")
    measure_cols = [
        reported(f"{phase}_{name}").alias(f"{name}_{phase}")
        for name in ADDITIVE_MEASURES
        for phase in phases
    ]
    return totals_df.select(
        FILE_NAME, "status", "rows_before", "rows_after", *measure_cols
    )
