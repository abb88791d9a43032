"""Write fetched exports (upload_id, fetched_at, content) to the landing folder and run end-to-end ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.functions.file_names import landed_name
from spendmill.operators.cleaning import DEFAULT_CLEANING_RULES, CleaningRules
from spendmill.operators.loading import load_files, with_file_totals
from spendmill.schema import FILE_NAME
from spendmill.sources.landing import LandingFolder
from spendmill.sources.stored_table import StoredTable


def write_to_landing(uploads: DataFrame, folder: LandingFolder) -> DataFrame:
    """Write fetched exports to the landing folder, named by fetch time. Only the latest upload per second is kept."""
    latest = F.max_by(
        F.struct("upload_id", "content"), F.struct("fetched_at", "upload_id")
    )
    latest_uploads = (
        uploads.filter(F.col("content").isNotNull())
        .groupBy(landed_name(F.col("fetched_at")).alias("file_name"))
        .agg(latest.alias("winner"), (F.count("*") - 1).alias("overwritten"))
    )
    content = F.col("winner.content")
    return folder.write(
        latest_uploads.select(
            "file_name",
            "winner.upload_id",
            F.octet_length(content).cast("bigint").alias("size_bytes"),
            F.sha2(content, 256).alias("sha256"),
            "overwritten",
            content,
        )
    )


def ingest(
    uploads: DataFrame,
    folder: LandingFolder,
    table: StoredTable,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Write uploads to the landing folder, load it into the table, and return the load result for each file written."""
    landed_files = write_to_landing(uploads, folder).select("file_name", "upload_id")
    load_result = load_files(folder, table, rules)
    file_results = with_file_totals(
        load_result.report.drop("error"), load_result.rows
    ).withColumnRenamed(FILE_NAME, "file_name")
    return landed_files.join(file_results, "file_name")
