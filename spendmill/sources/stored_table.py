"""Versioned Parquet tables with atomic writes.

A job that fails while appending to or overwriting plain Parquet leaves partial output. To avoid this, each write goes
to its own directory and becomes visible only once it is committed in a small version file:

    <table>/data/write_id=<id>/date_month=<first day>/*.parquet
    <table>/versions/0000000007.json

A part is one monthly partition of one write, and is the unit that a rewrite replaces. If a month is too large to
rewrite, set spark.spendmill.splitUnit to day before creating the table. The version file also stores the writer's
checkpoints (`marks`), so they are committed atomically with the data. Files are never deleted, so a DataFrame read from
the table stays valid after later writes. Adopted data (existing Parquet files registered in place) is never rewritten
either; its rows are removed by equality deletes (`withdrawals`), which list the column values to exclude on read.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping
from copy import copy
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendmill.functions.dates import month_of
from spendmill.sources.folders import Folder, generate_unique_name

# Supported partition columns, each mapped to a function that truncates a date to the start of its period.
PERIOD_COLUMNS = {"date_month": month_of, "date_day": F.to_date}

# Sentinel part name for the existing data registered when the table was created.
ADOPTED = "adopted"

_UNDATED = "__HIVE_DEFAULT_PARTITION__"
_LANES = 8


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table after this job opened it. Reopen the table and retry the job."""


class StoredTable:
    """A snapshot of the table at a path, as of when it was opened or last written through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        if not (version_count := _count_versions(self._folder)):
            raise FileNotFoundError(f"There is no table at {path}")
        self._state = json.loads(
            self._folder.read_text(_version_file_path(version_count - 1))
        )
        self._period_column = self._state["period_column"]
        self.schema = StructType.fromJson(self._state["schema"])

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        split_by: str | None = None,
        adopt: str | None = None,
    ) -> Self:
        """Open the table, creating it if it does not exist.

        `split_by` is the date column to partition by. `adopt` is the path of existing Parquet data to register as a new
        table's initial contents; it is read in place and never modified.
        """
        schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        folder = Folder(spark, path)
        if not folder.has(_version_file_path(0)):
            granularity = spark.conf.get("spark.spendmill.splitUnit", "month")
            if f"date_{granularity}" not in PERIOD_COLUMNS:
                raise ValueError(
                    f"spark.spendmill.splitUnit is month or day, not {granularity!r}"
                )
            state = {
                "version": 0,
                "schema": schema.jsonValue(),
                "split_by": split_by,
                "period_column": f"date_{granularity}",
                "adopted": adopt and Folder(spark, adopt).path,
                "parts": [ADOPTED] if adopt else [],
                "marks": {},
            }
            _record(folder, state)
        table = cls(spark, path)
        if table.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"The table at {path} is {table.schema.simpleString()}, not {schema.simpleString()}"
            )
        return table

    @property
    def version(self) -> int:
        """The snapshot's version, which equals the number of committed writes."""
        return self._state["version"]

    @property
    def marks(self) -> Mapping[str, int]:
        """The checkpoint of each job that writes to the table."""
        return self._state["marks"]

    @property
    def parts(self) -> list[str]:
        """The names of the parts in this snapshot."""
        return list(self._state["parts"])

    def parts_at(self, version: int) -> list[str]:
        """Return the names of the parts in the given version."""
        return self.at(version).parts

    def at(self, version: int) -> Self:
        """Return a snapshot of the table at the given version, for time travel reads."""
        snapshot = copy(self)
        snapshot._state = json.loads(
            self._folder.read_text(_version_file_path(version))
        )
        return snapshot

    @property
    def latest_period(self) -> date | None:
        """The start date of the latest partition that has been written to."""
        return max(
            (
                date.fromisoformat(name)
                for name in map(period_of, self.parts)
                if name[0].isdigit()
            ),
            default=None,
        )

    def parts_since(self, day: date) -> list[str]:
        """Return the parts that may hold `day` or later dates. Unlike a filter, this avoids listing pruned files."""
        min_period = str(
            day.replace(day=1) if self._period_column == "date_month" else day
        )
        return [
            part
            for part in self.parts
            if part == ADOPTED or min_period <= period_of(part) != _UNDATED
        ]

    def parts_for(self, df: DataFrame) -> list[str]:
        """Return the parts that may overlap the date partitions in `df`."""
        if not self.parts:
            return []
        periods = {
            period
            for (period,) in df.select(_period_name(self._period()))
            .distinct()
            .collect()
        }
        return [
            part
            for part in self.parts
            if period_of(part) in periods or (periods and part == ADOPTED)
        ]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given parts."""
        return self.scan(parts).drop(self._period_column, "part")

    def scan(self, parts: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but include each row's `part` and the partition column, which enables partition pruning."""
        parts = self.parts if parts is None else parts
        if part_paths := [
            f"{self.path}/data/{part}" for part in parts if part != ADOPTED
        ]:
            read_schema = (
                StructType(list(self.schema))
                .add("write_id", "string")
                .add(self._period_column, "date")
            )
            df = (
                self.spark.read.schema(read_schema)
                .option("basePath", f"{self.path}/data")
                .parquet(*part_paths)
            )
            period = _period_name(F.col(self._period_column))
            part = F.concat(
                F.lit("write_id="),
                "write_id",
                F.lit(f"/{self._period_column}="),
                period,
            )
            df = df.withColumn("part", part).drop("write_id")
            return df.unionByName(self.scan([ADOPTED])) if ADOPTED in parts else df
        df = self.spark.read.schema(self.schema).parquet(
            *([self._state["adopted"]] if parts else [])
        )
        df = self.without_withdrawn(df) if parts else df
        return df.withColumns(
            {self._period_column: self._period(), "part": F.lit(ADOPTED)}
        )

    def without_withdrawn(self, adopted: DataFrame) -> DataFrame:
        """Apply the table's equality deletes to rows derived from the adopted data."""
        return (
            self._match_withdrawn(adopted, self._withdrawals, "anti")
            if self._withdrawals
            else adopted
        )

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows added and the rows removed since `version`. Rows rewritten unchanged appear in both."""
        snapshot = self.at(version)
        current_parts = set(self.parts)
        previous_parts = set(snapshot.parts)
        removed_df = snapshot.read(previous_parts - current_parts)
        if ADOPTED in current_parts and (
            withdrawals := self._withdrawals[len(snapshot._withdrawals) :]
        ):
            removed_df = removed_df.union(
                self._match_withdrawn(snapshot.read([ADOPTED]), withdrawals, "semi")
            )
        return self.read(current_parts - previous_parts), removed_df

    def write(
        self,
        df: DataFrame,
        replacing: Collection[str] = (),
        keeping: DataFrame | None = None,
        marks: Mapping[str, int] | None = None,
        withdrawing: DataFrame | None = None,
        in_date_ranges: bool = False,
    ) -> DataFrame:
        """Atomically add `df`, remove the parts in `replacing` and update checkpoints. Return the rows written.

        `keeping` holds rows to retain from the replaced parts. They are already partitioned, so are not reshuffled.
        `withdrawing` holds equality deletes on a subset of the table's columns. Matching adopted rows are excluded.
        `in_date_ranges` indicates that `df` is already range-partitioned by date, so its shuffle is skipped too.
        """
        write_dir = f"write_id={generate_unique_name()}"
        output_df = self._laid_out(df, keeping, in_date_ranges)
        output_df.write.partitionBy(self._period_column).parquet(
            f"{self.path}/data/{write_dir}"
        )
        if withdrawing is not None:
            withdrawing.write.parquet(f"{self.path}/withdrawn/{write_dir}")

        added_parts = self._written_parts(write_dir)
        removed_parts = set(replacing)
        state = self._state | {
            "version": self.version + 1,
            "parts": [part for part in self.parts if part not in removed_parts]
            + added_parts,
            "withdrawals": self._withdrawals + [write_dir] * (withdrawing is not None),
            "marks": {**self.marks, **(marks or {})},
        }
        _record(self._folder, state)
        self._state = state
        return self.read(added_parts)

    def unused_folders(self) -> list[str]:
        """Return the directories of replaced parts and uncommitted writes, for a retention job to expire."""
        on_disk = {
            part
            for write_dir in self._folder.names("data")
            for part in self._written_parts(write_dir)
        }
        return [
            f"{self.path}/data/{part}" for part in sorted(on_disk - set(self.parts))
        ]

    @property
    def _withdrawals(self) -> list[str]:
        return self._state.get("withdrawals", [])

    def _match_withdrawn(
        self, df: DataFrame, withdrawals: list[str], how: str
    ) -> DataFrame:
        deletes_df = self.spark.read.parquet(
            *[f"{self.path}/withdrawn/{write_dir}" for write_dir in withdrawals]
        )
        return df.join(deletes_df, deletes_df.columns, how).select(df.columns)

    def _laid_out(
        self, df: DataFrame, keeping: DataFrame | None, in_date_ranges: bool
    ) -> DataFrame:
        """Distribute rows for writing so that large date partitions span many tasks and small ones produce few files.

        Each date partition is salted into a few buckets, which Spark then splits or coalesces based on runtime size.
        """
        partition_col = self._period_column
        date_col = self._state["split_by"]
        df = df.to(self.schema).withColumn(partition_col, self._period())
        if date_col and not in_date_ranges:
            salted_df = df.withColumn(
                "_lane", F.pmod(F.hash(F.spark_partition_id(), date_col), F.lit(_LANES))
            )
            df = salted_df.hint("rebalance", partition_col, "_lane").drop("_lane")
        if keeping is not None:
            df = df.unionByName(keeping.withColumn(partition_col, self._period()))
        return df.sortWithinPartitions(partition_col, date_col) if date_col else df

    def _written_parts(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{partition_dir}"
            for partition_dir in self._folder.names(f"data/{write_dir}")
        ]

    def _period(self) -> Column:
        split_by = self._state["split_by"]
        return (
            PERIOD_COLUMNS[self._period_column](F.col(split_by))
            if split_by
            else F.lit(None).cast("date")
        )


def save_table(
    df: DataFrame, path: str, split_by: str | None = None, in_date_ranges: bool = False
) -> DataFrame:
    """Create or overwrite the table at `path` with `df`, and return the stored rows."""
    table = StoredTable.open_or_create(df.sparkSession, path, df.schema, split_by)
    return table.write(df, replacing=table.parts, in_date_ranges=in_date_ranges)


def period_of(part: str) -> str:
    """Return a part's partition value: the first day of the month, or the date itself for daily partitions."""
    return part.rpartition("=")[2]


def _period_name(period: Column) -> Column:
    return F.coalesce(period.cast("string"), F.lit(_UNDATED))


def _version_file_path(version: int) -> str:
    return f"versions/{version:010d}.json"


def _count_versions(folder: Folder) -> int:
    """Count versions by binary search to avoid listing a long history. Version numbers are contiguous."""
    upper_bound = 1
    while folder.has(_version_file_path(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound),
        True,
        key=lambda version: not folder.has(_version_file_path(version)),
    )


def _record(folder: Folder, state: dict) -> None:
    try:
        folder.create_text(_version_file_path(state["version"]), json.dumps(state))
    except FileExistsError as exc:
        raise ConcurrentWriteError(
            f"Another job wrote version {state['version']} of {folder.path}"
        ) from exc
