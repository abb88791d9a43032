"""Persist intermediate results in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spendmill.sources.folders import Folder

# A low compression level and small row groups limit writer memory. Small row groups also make files splittable.
_STAGING_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": 2**24,
}
_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir.

    Only a local session may go without. It then gets a temporary folder, which is removed when Python ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="spendmill-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def resolve_work_folder(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return `work_dir` if set, otherwise a new unique path under the shared folder."""
    return (
        work_dir
        or f"{get_shared_folder(spark).rstrip('/')}/spendmill-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a reliable checkpoint so that downstream steps can reuse them without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize the rows as Parquet in the shared folder, so that downstream steps benefit from column pruning.

    Each call writes to a new folder that is deleted when the application exits. `options` are passed to the writer.
    """
    spark = rows.sparkSession
    folder = resolve_work_folder(spark)
    rows.write.options(**{**_STAGING_OPTIONS, **(options or {})}).parquet(folder)
    Folder(spark, folder).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def small_footprint(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches and eager shuffle cleanup for queries over large rows built and run in this context.

    Otherwise a task holds many large rows at once, and shuffle files remain until garbage collection runs.
    """
    original_settings = {
        setting: spark.conf.get(setting) for setting in _LOW_FOOTPRINT_SETTINGS
    }
    try:
        for setting, value in _LOW_FOOTPRINT_SETTINGS.items():
            spark.conf.set(setting, value)
        yield
    finally:
        for setting, value in original_settings.items():
            spark.conf.set(setting, value)
