"""Find connected components among linked group members without materializing every pair.

Each task processes a tile, a bounded subset of one group. It tests only pairs that are not yet connected, and emits
fewer edges than the tile has members. Most groups fit in one tile. Larger groups are first split into a ring of
overlapping tiles, which is sufficient for true near-duplicates. Members still outside the group's largest component are
then compared against the whole group, so no edge between two components is missed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.llm.batches import (
    offsets_to_parent_indices,
    find_run_offsets,
    rebatch_by_group,
)
from spendmill.operators.components import connected_components
from spendmill.operators.skew import Lookup
from spendmill.sources.scratch import materialize

# Takes a table of members and returns a predicate that maps two arrays of row indices to a mask of linked pairs.
PairPredicateFactory = Callable[
    [pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def find_linked_components(
    members: DataFrame, predicate_factory: PairPredicateFactory, block_rows: int
) -> DataFrame:
    """Return the `component` of each linked `node`. `members` must have bigint columns `group` and `node`.

    Pairs are tested only within a group, but a node may belong to many groups. Additional columns are available to
    `predicate_factory`. A tile holds about 2 * `block_rows` members. `members` is evaluated more than once.
    """
    sizes = members.groupBy("group").count().filter(F.col("count") > 2 * block_rows)
    large_groups = Lookup(
        sizes.select("group", F.ceil(F.col("count") / block_rows).alias("blocks")),
        ["group"],
    )

    block_count = F.col("blocks")
    block = _assign_block(block_count)
    ring_tiles = F.when(block_count.isNull(), F.array(F.lit(0))).otherwise(
        F.array(block, (block + 1) % block_count)
    )
    tiled = large_groups.join(members, "left").withColumns(
        {"component": F.col("node"), "tile": F.explode(ring_tiles)}
    )
    components = connected_components(
        _find_spanning_edges(tiled.drop("blocks"), predicate_factory)
    )
    if large_groups.rows.isEmpty():
        return components

    component_lookup = Lookup(components, ["node"])
    labeled = component_lookup.join(large_groups.join(members, "semi"), "left")
    labeled = labeled.withColumn("component", F.coalesce("component", "node"))
    new_edges = _find_spanning_edges(
        _build_remaining_tiles(labeled, block_rows), predicate_factory
    )
    return (
        component_lookup.rows
        if new_edges.isEmpty()
        else _merge_components(component_lookup, new_edges)
    )


def _merge_components(component_lookup: Lookup, new_edges: DataFrame) -> DataFrame:
    """Merge components along `new_edges`, whose endpoints are existing components or previously isolated nodes.

    Only the new edges are contracted, so adding a few is cheap regardless of how many were processed before.
    """
    merges = Lookup(
        connected_components(new_edges).toDF("component", "into"), ["component"]
    )
    relabeled = merges.join(component_lookup.rows, "left").select(
        "node", F.coalesce("into", "component").alias("component")
    )
    return relabeled.union(
        component_lookup.join(merges.rows.toDF("node", "component"), "anti")
    )


def _assign_block(block_count: Column) -> Column:
    return F.pmod(F.xxhash64("group", "node"), block_count)


def _build_remaining_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Build a tile for each pair of blocks in a group where at least one is outside the largest component."""
    component_sizes = members.groupBy("group", "component").count()
    layout = component_sizes.groupBy("group").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        F.ceil(F.max("count") / block_rows).alias("inner"),
        F.ceil((F.sum("count") - F.max("count")) / block_rows).alias("outer"),
    )
    main_blocks = F.col("inner")
    outer_blocks = F.col("outer")
    is_main = F.col("component") == F.col("main")
    block = F.when(is_main, outer_blocks + _assign_block(main_blocks)).otherwise(
        _assign_block(outer_blocks)
    )
    paired_blocks = F.array_remove(
        F.sequence(
            F.lit(0),
            F.when(is_main, outer_blocks).otherwise(outer_blocks + main_blocks) - 1,
        ),
        block,
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.least(block, other) * (outer_blocks + main_blocks)
        + F.greatest(block, other),
    )
    unresolved = Lookup(layout.filter(outer_blocks > 0), ["group"]).join(members)
    return unresolved.select(*members.columns, F.explode(tiles).alias("tile"))


def _find_spanning_edges(
    tiled: DataFrame, predicate_factory: PairPredicateFactory
) -> DataFrame:
    """Return edges (a, b) between components that form a spanning forest within each tile."""

    def find_tile_edges(batches):
        for tiles in rebatch_by_group(batches, ["group", "tile"]):
            group, tile, component = (
                tiles[name].to_numpy() for name in ("group", "tile", "component")
            )
            component_offsets = find_run_offsets(group, tile, component)
            roots = _find_component_roots(
                component_offsets[offsets_to_parent_indices(component_offsets)],
                find_run_offsets(group, tile),
                predicate_factory(tiles),
            )
            is_merged = component[roots] != component
            yield pa.record_batch(
                {"a": component[roots[is_merged]], "b": component[is_merged]}
            )

    ordered = tiled.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "component"
    )
    return materialize(
        ordered.mapInArrow(find_tile_edges, "a bigint, b bigint").distinct()
    )


def _find_component_roots(
    roots: np.ndarray, tile_offsets: np.ndarray, are_linked: Callable
) -> np.ndarray:
    """Return each row's lowest connected row index, using union-find. Step n tests rows n apart in every tile."""
    tile = offsets_to_parent_indices(tile_offsets)
    rows = np.arange(len(roots))
    rows_after = tile_offsets[tile + 1] - rows - 1
    for step in range(1, rows_after.max() + 1):
        if not len(rows := rows[rows_after[rows] >= step]):
            break
        left = rows[roots[rows] != roots[rows + step]]
        if not len(left) or not len(left := left[are_linked(left, left + step)]):
            continue
        while len(left):
            endpoint_roots = roots[left], roots[left + step]
            np.minimum.at(
                roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            left = left[roots[left] != roots[left + step]]
        is_tile_connected = (
            np.maximum.reduceat(roots, tile_offsets[:-1]) == tile_offsets[:-1]
        )
        rows = rows[~is_tile_connected[tile[rows]]]
    return roots
