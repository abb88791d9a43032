"""Stored tables with one row per key, maintained by incremental merges."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from spendmill.operators.skew import (
    Lookup,
    repartition_by_key_range,
    is_small,
    null_safe_join,
    aggregate_by_key_range,
)
from spendmill.sources.scratch import stage
from spendmill.sources.stored_table import StoredTable, period_of

# An upsert compacts a date partition once it has this many parts, to limit the retractions that reads must apply.
MAX_PARTS = 16


class KeyedTable:
    """A stored table with a unique key whose first column is a date. Key comparisons are null-safe.

    Each row also records the table versions in which it was created and last changed. Changes must have unique keys
    too, so a merge processes at most two rows per key and cannot be skewed.

    Small upserts are merge-on-read: they write only the new rows and a retraction (a copy with `sign` -1) for each
    replaced row. Upserts too large to broadcast are copy-on-write: they rewrite the affected date partitions, which
    every later read would otherwise have to shuffle. Summing the signed rows added and removed since a given version
    yields the delta of any total.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        schema = f"{schema}, created_in bigint, changed_in bigint, sign int"
        self.stored = StoredTable.open_or_create(spark, path, schema, split_by=keys[0])
        self._keys = list(keys)
        self._columns = self.stored.schema.names[:-3]

    def read(self) -> DataFrame:
        return self._live(self.stored, self.stored.parts).select(self._columns)

    def read_with_actions(self, since: int | None = None) -> DataFrame:
        """Return rows with their `action` (inserted, updated or kept) in the latest merge, or after version `since`."""
        since = self.stored.version - 1 if since is None else since
        action = F.when(F.col("created_in") > since, "inserted").when(
            F.col("changed_in") > since, "updated"
        )
        rows = self._live(self.stored, self.stored.parts)
        return rows.select(*self._columns, action.otherwise("kept").alias("action"))

    def deleted_since(self, version: int) -> DataFrame:
        """Return the keys that existed at `version` and have since been deleted."""
        snapshot = self.stored.at(version)
        current_parts = set(self.stored.parts)
        rewritten = self._live(
            snapshot, [part for part in snapshot.parts if part not in current_parts]
        )
        return null_safe_join(
            rewritten.select(self._keys),
            self.read().select(self._keys),
            self._keys,
            "anti",
        )

    def upsert(
        self,
        changes: DataFrame,
        newest_by: Sequence[str] = (),
        in_date_ranges: bool = False,
    ) -> None:
        """Insert or fully replace each key's row, unless the existing row is greater in the `newest_by` columns.

        See `StoredTable.write` for `in_date_ranges`.
        """
        if not self.stored.parts:
            self.stored.write(self._stamped(changes), in_date_ranges=in_date_ranges)
            return

        incoming = stage(self._stamped(changes))
        parts = self.stored.parts_for(incoming)
        existing = self._live(self.stored, parts)
        newest_first = Window.partitionBy(*self._keys).orderBy(
            *map(F.desc, (*newest_by, "changed_in"))
        )
        merge_columns = {
            "created_in": F.least(
                "created_in", F.lead("created_in").over(newest_first)
            ),
            "sign": F.when(F.row_number().over(newest_first) == 1, 1).otherwise(-1),
        }
        if not is_small(incoming):
            merged = repartition_by_key_range(
                existing.unionByName(incoming), self._keys
            ).withColumns(merge_columns)
            self.stored.write(
                merged.filter("sign > 0"), replacing=parts, in_date_ranges=True
            )
            return

        part_counts = Counter(map(period_of, parts))
        parts_to_compact = [
            part for part in parts if part_counts[period_of(part)] >= MAX_PARTS
        ]
        candidates = (
            null_safe_join(existing, F.broadcast(incoming), self._keys, "semi")
            .unionByName(incoming)
            .withColumns(merge_columns)
        )
        # Keep only the accepted changes and the retractions of the rows they replace.
        delta = candidates.filter(
            (F.col("changed_in") > self.stored.version) == (F.col("sign") > 0)
        )
        self.stored.write(
            delta,
            parts_to_compact,
            keeping=(
                self._live(self.stored, parts_to_compact) if parts_to_compact else None
            ),
        )

    def accumulate(
        self,
        changes: DataFrame,
        checkpoints: Mapping[str, int],
        finalize: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Add the changes to the stored values, apply `finalize` to the sums and write them. `finalize` may drop keys.

        This is not idempotent, so `checkpoints` records that the changes were applied. Aggregate tables are small, so
        affected date partitions are rewritten and the table can be scanned directly, without applying retractions.
        Do not also call `upsert` on the same table.
        """
        if not self.stored.parts:
            self.stored.write(finalize(self._stamped(changes)), marks=checkpoints)
            return

        incoming = Lookup(self._stamped(changes), self._keys)
        parts = self.stored.parts_for(incoming.rows)
        existing = self.stored.read(parts)
        unchanged = None
        if incoming.is_small:
            # Existing rows with no matching change can be copied without a shuffle.
            existing, unchanged = incoming.join(existing, "semi"), incoming.join(
                existing, "anti"
            )
        sum_exprs = [
            F.sum(name).alias(name) for name in self._columns if name not in self._keys
        ]
        version_exprs = [
            F.min("created_in").alias("created_in"),
            F.max("changed_in").alias("changed_in"),
        ]
        sums = (
            existing.unionByName(incoming.rows)
            .groupBy(*self._keys, "sign")
            .agg(*sum_exprs, *version_exprs)
        )
        self.stored.write(
            finalize(sums), replacing=parts, keeping=unchanged, marks=checkpoints
        )

    def _stamped(self, changes: DataFrame) -> DataFrame:
        next_version = F.lit(self.stored.version + 1)
        metadata_columns = {
            "created_in": next_version,
            "changed_in": next_version,
            "sign": F.lit(1),
        }
        return changes.select(self._columns).withColumns(metadata_columns)

    def _live(self, table: StoredTable, parts: Sequence[str]) -> DataFrame:
        """Return the rows that have not been retracted. `parts` must cover whole date partitions."""
        rows = table.read(parts)
        join_keys = [*self._keys, "changed_in"]
        if table.version <= 1:
            return rows
        return Lookup(rows.filter("sign < 0").select(join_keys), join_keys).join(
            rows.filter("sign > 0"), "anti"
        )


def group_by_hashed_key(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys` for aggregates that select a row, which Spark runs as sort-based aggregations.

    Prepending the keys' hash as `_key_hash` lets the sort compare one number instead of several strings.
    """
    return df.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], in_ranges: bool = False
) -> DataFrame:
    """Return the single row with the greatest `order_by` values for each key. Nulls sort lowest.

    A key may have any number of rows. Use `in_ranges` for large tables where most keys have few rows: see
    `aggregate_by_key_range`.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_row = F.max(F.struct(*order_by, *other_columns)).alias("winner")
    deduplicated = (
        aggregate_by_key_range(df, keys, max_row)
        if in_ranges
        else group_by_hashed_key(df, keys).agg(max_row)
    )
    return deduplicated.select(
        [name if name in keys else f"winner.{name}" for name in df.columns]
    )
