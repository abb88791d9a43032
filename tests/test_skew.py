"""Test the skew-handling operators against their single-task equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendmill.operators.components import connected_components
from spendmill.operators.running import with_running_totals
from spendmill.operators.skew import Lookup, null_safe_join, spread
from tests.support import assert_same_rows, make_df, settings, collect_tuples


def largest_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in collect_tuples(
            df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def mostly_null_keys(spark):
    return spark.range(6000).select(
        "id", F.when(F.col("id") >= 4000, F.col("id") % 500).alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, mostly_null_keys, how):
    df = mostly_null_keys.union(spark.range(100).select("id", F.lit(-1)))
    labels = [(None, 0), (None, 1), (3, 2), *((7, label) for label in range(300))]
    lookup_df = make_df(spark, "key bigint, label int", labels)
    assert_same_rows(
        collect_tuples(Lookup(lookup_df, ["key"]).join(df, how)),
        collect_tuples(null_safe_join(df, lookup_df, ["key"], how)),
    )


def test_salted_join_distributes_hot_key_across_partitions(
    as_if_large, mostly_null_keys
):
    key_counts_df = mostly_null_keys.groupBy("key").count()
    assert (
        largest_partition_fraction(
            null_safe_join(mostly_null_keys, key_counts_df, ["key"])
        )
        > 0.6
    )
    assert (
        largest_partition_fraction(
            Lookup(key_counts_df, ["key"]).join(mostly_null_keys)
        )
        < 0.3
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(6400, numPartitions=64).select(
        (F.col("id") * 0).alias("key")
    )
    assert (
        largest_partition_fraction(
            Lookup(duplicates_df.groupBy("key").count(), ["key"]).join(duplicates_df)
        )
        < 0.3
    )


def test_spread_repartitions_only_scans_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = (
        spark.range(100, numPartitions=num_partitions) for num_partitions in (1, cores)
    )
    assert (
        spread(single_partition_df).rdd.getNumPartitions() == cores
        and spread(parallel_df) is parallel_df
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_window_functions(as_if_large, mostly_null_keys, by):
    df = mostly_null_keys
    order_by = [F.col("id") % 7, F.desc("id")]
    result = with_running_totals(
        df, order_by, {"number": F.lit(1), "total": F.col("id")}, by
    )
    window = Window.partitionBy(*by).orderBy(*order_by)
    assert_same_rows(
        collect_tuples(result),
        collect_tuples(
            df.select("*", F.row_number().over(window), F.sum("id").over(window))
        ),
    )
    assert largest_partition_fraction(result.filter("total >= 0")) < 0.5


@pytest.mark.parametrize("small_bytes", [0, 5000, 10**6])
def test_connected_components_finds_long_chain_star_and_pairs(spark, small_bytes):
    node_ids = [f"{i:04d}" for i in range(3000)]
    random.Random(0).shuffle(node_ids)
    chain = node_ids[:1000]
    star = node_ids[1000:2900]
    pair_nodes = node_ids[2900:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        *pairs,
        *pairs,
    ]
    with settings(spark, {"spark.spendmill.broadcastBytes": str(small_bytes)}):
        components_df = connected_components(
            make_df(spark, "a string, b string", edges)
        )
    result = components_df.groupBy("component").agg(F.collect_list("node"))
    assert sorted(sorted(nodes) for _, nodes in collect_tuples(result)) == sorted(
        map(sorted, [chain, star, *pairs])
    )
