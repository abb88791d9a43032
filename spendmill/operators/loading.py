"""Load landed CSV files into the fact table.

A file is considered loaded when the table has rows with its name. All valid files in a run are appended in one atomic
write, so an interrupted load never leaves a file partially loaded and is safe to retry.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.functions.measures import ADDITIVE_MEASURES, control_total
from spendmill.operators import cleaning, periods
from spendmill.operators.cleaning import DEFAULT_CLEANING_RULES, CleaningRules
from spendmill.operators.csv_files import (
    POSITION_COLUMNS,
    filter_csv_files,
    split_into_records,
)
from spendmill.operators.loaded_files import loaded_files
from spendmill.operators.running import with_running_totals
from spendmill.operators.skew import Lookup
from spendmill.schema import FACT_COLUMNS, FACT_SCHEMA, FILE_NAME
from spendmill.sources.landing import LandingFolder
from spendmill.sources.scratch import materialize, stage
from spendmill.sources.stored_table import StoredTable, save_table

# Files come from a landing folder, or from a table with file_path and content.
FileSource = LandingFolder | DataFrame


def fact_table(spark: SparkSession, path: str, adopt: str | None = None) -> StoredTable:
    """Open the twelve-column fact table. If it does not exist, create it empty or from the Parquet data at `adopt`."""
    return StoredTable.open_or_create(
        spark, path, FACT_SCHEMA, split_by="date", adopt=adopt
    )


class CandidateFiles:
    """CSV files eligible for loading, classified as new or already loaded by source_file_name in `loaded`."""

    def __init__(self, files: FileSource, loaded: DataFrame):
        self._folder = files if isinstance(files, LandingFolder) else None
        self.listing = filter_csv_files(
            self._folder.listing() if self._folder else files
        )
        loaded_paths = loaded.select(F.col(FILE_NAME).alias("file_path")).distinct()
        self.known = Lookup(
            loaded_paths.join(self.listing.select("file_path"), "file_path", "semi"),
            ["file_path"],
        )

    def all_files(self) -> DataFrame:
        return self._folder.read(self.listing) if self._folder else self.listing

    def new_files(self) -> DataFrame:
        return self.contents(self.known, "anti")

    def known_files(self) -> DataFrame:
        return self.contents(self.known, "semi")

    def contents(
        self, paths: Lookup, how: str, where: Column | None = None
    ) -> DataFrame:
        """Read the files selected by a semi or anti join with `paths`. Other files in a folder are not opened."""
        selected = paths.join(self.listing, how, where)
        return self._folder.read(selected) if self._folder else selected

    def new_digests(self) -> DataFrame:
        """Return file_path and `digest` (SHA-256 of the bytes) per new file. All unreadable files share one digest."""
        new_files = self.known.join(self.listing, "anti")
        hashed = (
            self._folder.digests(new_files)
            if self._folder
            else new_files.withColumn("digest", F.sha2("content", 256))
        )
        return hashed.select("file_path", "digest").fillna("unreadable")

    def with_skipped(self, report: DataFrame) -> DataFrame:
        """Append a SKIPPED row for each already loaded file to the report on new files."""
        skipped = self.known.rows.selectExpr(
            f"file_path AS {FILE_NAME}", "'SKIPPED' AS status", "0L AS row_count"
        )
        return report.unionByName(skipped, allowMissingColumns=True)


@dataclass(frozen=True)
class StagedBatch:
    """A batch of files that has been read, validated and cleaned, but not yet written to the table.

    `rows` holds the fields and source_file_name of the records from valid files. `report` has one row per file:
    source_file_name, status (INSERTED, SKIPPED or ERROR), row_count and error.
    """

    rows: DataFrame
    report: DataFrame

    def stamped(self, loaded_at: datetime | None = None) -> DataFrame:
        """Return the rows in the fact schema, with load_date set to `loaded_at` or the current time."""
        return self.rows.withColumn(
            "load_date", F.lit(loaded_at or datetime.now(UTC))
        ).select(*FACT_COLUMNS)


@dataclass(frozen=True)
class LoadResult:
    """The result of a completed load: the appended rows, as stored, and the report from its `StagedBatch`."""

    rows: DataFrame
    report: DataFrame
    loaded_at: datetime


def read_staged_batch(
    files: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> StagedBatch:
    """Parse and clean the files once. One bad record rejects its whole file without affecting other files."""
    records = split_into_records(files).withColumnRenamed("file_name", FILE_NAME)
    records = stage(
        cleaning.clean_for_load(records, F.struct(*POSITION_COLUMNS), rules)
    )
    error = F.coalesce(
        F.min("problem"), F.when(F.bool_or("overflow"), "a count is too large to store")
    )
    validation_results = records.groupBy(FILE_NAME).agg(
        error.alias("error"),
        F.count("index").alias("record_count"),
        cleaning.infer_file_date_format(),
    )
    validation_results = Lookup(validation_results, [FILE_NAME])

    is_valid = F.col("error").isNull()
    valid_rows = validation_results.join(
        records.filter("index IS NOT NULL"), where=is_valid
    )
    report = validation_results.rows.select(
        FILE_NAME,
        F.when(is_valid, "INSERTED").otherwise("ERROR").alias("status"),
        F.when(is_valid, F.col("record_count")).otherwise(0).alias("row_count"),
        "error",
    )
    return StagedBatch(
        valid_rows.withColumn("date", cleaning.date_in_file_format()), report
    )


def prepare_load(
    files: FileSource, table: StoredTable, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> StagedBatch:
    """Stage a load without appending any rows. Files whose name is already in the table are skipped unparsed."""
    candidates = CandidateFiles(files, loaded_files(table))
    batch = read_staged_batch(candidates.new_files(), rules)
    return StagedBatch(batch.rows, candidates.with_skipped(batch.report))


def load_files(
    files: FileSource, table: StoredTable, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> LoadResult:
    """Append the records of all new, valid CSV files to the table. Idempotent: a rerun appends nothing."""
    batch = prepare_load(files, table, rules)
    loaded_at = datetime.now(UTC)
    return LoadResult(table.write(batch.stamped(loaded_at)), batch.report, loaded_at)


def load_folder(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> LoadResult:
    """Load a landing folder into the fact table at `table_path`, creating the table if it does not exist."""
    return load_files(
        LandingFolder(spark, landing_dir), fact_table(spark, table_path), rules
    )


def save_report(load_result: LoadResult, path: str) -> DataFrame:
    """Write the report to `<path>/files`, append the run's totals to `<path>/runs`, and return the stored report."""
    report = save_table(load_result.report, f"{path}/files")
    run_summary = report.agg(
        F.lit(load_result.loaded_at).alias("loaded_at"),
        F.count("*").alias("files_found"),
        F.count_if(F.col("status") == "SKIPPED").alias("files_skipped"),
        F.count("error").alias("files_rejected"),
        F.zeroifnull(F.sum("row_count")).alias("rows_inserted"),
    )
    StoredTable.open_or_create(
        run_summary.sparkSession, f"{path}/runs", run_summary.schema
    ).write(run_summary)
    return report


def with_file_totals(report: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each file's first_date, last_date, and spend and conversions totals to a report."""
    sums = periods.aggregate_partial_totals(
        rows,
        [FILE_NAME],
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return report.join(
        sums.withColumns(
            {name: control_total(sums, name) for name in ADDITIVE_MEASURES}
        ),
        FILE_NAME,
        "left",
    )


def list_pending_files(files: FileSource, facts: DataFrame) -> DataFrame:
    """List the files the next load will process, with their size and load order (by file name)."""
    candidates = CandidateFiles(files, facts)
    pending = candidates.known.join(candidates.listing, "anti")
    size_expr = (
        "size_bytes"
        if "size_bytes" in pending.columns
        else "bigint(octet_length(content)) AS size_bytes"
    )
    pending = materialize(
        pending.selectExpr("file_path AS file_name", "landed_at", size_expr)
    )
    return with_running_totals(
        pending, order=["file_name"], totals={"load_order": F.lit(1)}
    )
