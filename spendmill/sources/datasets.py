"""Read input tables with their declared schemas. Each is a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from spendmill.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ads_spend")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the table as a stream that also picks up Parquet files added later."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A streaming source requires a literal path to be a folder, but a glob can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
