"""Distributed running totals and row numbers for data too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmill.operators.skew import null_safe_join
from spendmill.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum within each `by` group, including the current row, for each entry in `totals`.

    A plain window would send each group, or the whole table, to one task. Instead, range-partition the rows, sum within
    each partition, and add the group's total from preceding partitions as an offset. Values must not be null.
    """
    # Range boundaries are sampled, so materialize to ensure both downstream steps see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", F.spark_partition_id())
    )
    partition_keys = [*by, "_slice"]

    # This window only processes one row per group and partition.
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in totals}
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *partition_keys,
            *[
                F.sum(name).over(offset_window).alias(offset_col)
                for name, offset_col in offset_cols.items()
            ],
        )
        .dropna(subset=list(offset_cols.values()))
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.sum(value).over(running_window)
        + F.coalesce(offset_cols[name], F.lit(0))
        for name, value in totals.items()
    }
    # Only a partition's first group can start in an earlier one, so there is at most one offset row per partition.
    return (
        null_safe_join(partitioned_df, F.broadcast(offsets_df), partition_keys, "left")
        .withColumns(sums)
        .drop("_slice", *offset_cols.values())
    )
