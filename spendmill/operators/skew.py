"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

Two session settings control them: spark.spendmill.broadcastBytes, the maximum size of a broadcast lookup, and
spark.spendmill.hotKeyRows, the row count at which a key is considered hot and split across several tasks.
"""

from collections.abc import Sequence
from math import ceil, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.literals import array_literal
from spendmill.sources.scratch import materialize

BROADCAST_BYTES = 32 * 2**20
HOT_KEY_ROWS = 200_000

# A key outside the 1,000 most frequent holds under 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 50
# Salts are hash-partitioned, so several per task are needed to balance the load.
_MAX_SALTS_PER_TASK = 16
_BYTES_PER_VALUE = 16

# Minimum, target and maximum rows sorted per task. A fact row takes about 200 bytes during the sort.
_LEAST_RANGE_ROWS = 20_000
_RANGE_ROWS = 500_000
_MOST_RANGE_ROWS = 2_000_000
# Up to this many partitions, Spark by default writes shuffle output directly to disk without buffering it.
_BYPASS_MERGE_THRESHOLD = 200


class Lookup:
    """A lookup table that is materialized once and measured to choose a join strategy.

    A single-use lookup can skip both steps if `max_bytes`, an upper bound on its size, fits the broadcast threshold.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], max_bytes: float = inf):
        is_known_small = max_bytes <= _get_broadcast_threshold(df)
        self.rows = df if is_known_small else materialize(df)
        self.keys = list(keys)
        self.is_small = is_known_small or is_small(self.rows)

    def join(
        self, df: DataFrame, how: str = "inner", where: Column | None = None
    ) -> DataFrame:
        """Join `df` to the lookup (inner, left, semi or anti), optionally filtering the lookup by `where` first.

        Small lookups are broadcast; large ones use `salted_join`.
        """
        lookup_df = self.rows if where is None else self.rows.filter(where)
        if self.is_small:
            return null_safe_join(df, F.broadcast(lookup_df), self.keys, how)
        return salted_join(df, lookup_df, self.keys, how)


def salted_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `null_safe_join` (inner, left, semi or anti) on two large DataFrames, salting hot keys found by sampling.

    Each side distributes the rows of its own hot keys across several salts, and replicates its rows for every salt of
    the other side's hot keys.
    """
    left_salt_count = _salt_count(left_df, keys)
    # Only an inner join can replicate left rows; other join types would return spurious copies.
    right_salt_count = _salt_count(right_df, keys) if how == "inner" else None
    salt_cols = []
    if left_salt_count is not None:
        left_df, right_df = _add_salt(left_df, right_df, left_salt_count, "_left_salt")
        salt_cols.append("_left_salt")
    if right_salt_count is not None:
        right_df, left_df = _add_salt(
            right_df, left_df, right_salt_count, "_right_salt"
        )
        salt_cols.append("_right_salt")
    # Force a sort-merge join, or Spark might broadcast one side based on an inaccurate size estimate.
    return null_safe_join(
        left_df, right_df.hint("merge"), [*keys, *salt_cols], how
    ).drop(*salt_cols)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. The join keys are taken from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left_df.join(right_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def is_small(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame of strings, numbers and numeric arrays is small enough to broadcast."""
    size_exprs = [
        f"octet_length({name})"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    size_exprs += [
        f"8L * array_size({name})"
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    min_row_bytes = _BYTES_PER_VALUE * len(df.columns)
    threshold = _get_broadcast_threshold(df)
    row_sizes_df = df.selectExpr(
        " + ".join([str(min_row_bytes), *map("zeroifnull({})".format, size_exprs)])
        + " AS size"
    )
    # This many rows always exceed the threshold. A single task can stop there, avoiding a shuffle and a full scan.
    limited_df = row_sizes_df.coalesce(1).limit(
        min(threshold // min_row_bytes + 1, 2**31 - 1)
    )
    return (limited_df.selectExpr("sum(size)").first()[0] or 0) <= threshold


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get("spark.spendmill.broadcastBytes", str(BROADCAST_BYTES))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if it would otherwise leave most cores idle.

    Rows are hash-partitioned by the given columns, or by all columns. A scan with enough splits is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > cores
        else df.repartition(cores, *(by or df.columns))
    )


def repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by `keys` into partitions small enough to sort in memory.

    The input is counted and sampled first, so it should be cheap to recompute.
    """
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = max(
        min(row_count // _LEAST_RANGE_ROWS, cores),
        min(ceil(row_count / _RANGE_ROWS), _BYPASS_MERGE_THRESHOLD),
    )
    return df.repartitionByRange(
        max(target_partitions, ceil(row_count / _MOST_RANGE_ROWS), 1), *keys
    )


def aggregate_by_key_range(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by nearly unique keys with one shuffle and one sort, using `repartition_by_key_range`.

    Map-side aggregation would sort entire input splits for almost no reduction, so it is used only for hot keys.
    """
    # Spark normalises floating-point keys before grouping, so range-partitioning on raw values would add a shuffle.
    non_float_keys = [
        key for key in keys if dict(df.dtypes)[key] not in ("float", "double")
    ]
    if (is_hot_key := build_hot_key_predicate(df, non_float_keys)) is None:
        return (
            repartition_by_key_range(df, non_float_keys).groupBy(*keys).agg(*aggregates)
        )
    non_hot_df = (
        repartition_by_key_range(df.filter(~is_hot_key), non_float_keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return non_hot_df.union(df.filter(is_hot_key).groupBy(*keys).agg(*aggregates))


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are no hot keys."""
    weights = _estimate_hot_key_weights(df, keys)
    return F.xxhash64(*keys).isin(list(weights)) if weights else None


def _estimate_hot_key_weights(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot key's hash to its estimated row count as a multiple of the hot key threshold.

    The estimate comes from a sample. It only affects how work is distributed, never the results.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.spendmill.hotKeyRows", str(HOT_KEY_ROWS))
    )
    sample_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    counts_df = (
        df.select(*keys)
        .sample(sample_threshold / threshold, seed=0)
        .groupBy(F.xxhash64(*keys))
        .count()
    )
    hot_key_counts = (
        counts_df.filter(F.col("count") >= sample_threshold)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return {key_hash: count / sample_threshold for key_hash, count in hot_key_counts}


def _salt_count(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts per key, scaled by key frequency, or None if no key is hot."""
    if not (weights := _estimate_hot_key_weights(df, keys)):
        return None
    max_salts = _MAX_SALTS_PER_TASK * get_shuffle_partitions(df)
    key_hash = F.xxhash64(*keys)
    salt_counts = array_literal(
        [min(ceil(2 * weight), max_salts) for weight in weights.values()], "int"
    )
    salt_count_by_hash = F.map_from_arrays(
        array_literal(weights, "bigint"), salt_counts
    )
    return F.when(key_hash.isin(list(weights)), salt_count_by_hash[key_hash]).otherwise(
        1
    )


def _add_salt(
    skewed_df: DataFrame, replicated_df: DataFrame, salt_count: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    hashable_cols = [
        name
        for name, dtype in skewed_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # The partition ID separates exact duplicates and, unlike a random number, is stable across task retries.
    row_hash = F.hash(F.spark_partition_id(), *hashable_cols)
    return (
        skewed_df.withColumn(salt_col, F.pmod(row_hash, salt_count)),
        replicated_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
        ),
    )
