"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.operators.skew import Lookup
from spendmill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (a, b) with a representative node of its `component`, ignoring self-loops.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours, until no edges remain. Even
    iterations rank nodes by value, which collapses cliques and stars centred on their smallest node in one step. Odd
    iterations rank by a reseeded hash, so the graph shrinks geometrically and a long chain takes O(log n) iterations.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mapping = Lookup(_find_merge_targets(edges, len(mappings)), ["node"])
        mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    # Compose in reverse so each mapping joins only the next smaller one, instead of joining all nodes to every mapping.
    components = mappings.pop().rows if mappings else edges
    for mapping in reversed(mappings):
        components = _relabel_nodes(
            mapping.rows.toDF("member", "root"),
            "root",
            Lookup(components.toDF("node", "into"), ["node"]),
        )
    return components.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` to its merge target (`into`) for this iteration."""
    edges_by_node = edges.withColumn("node", F.explode(F.array("a", "b"))).groupBy(
        "node"
    )
    if iteration % 2 == 0:
        return edges_by_node.agg(F.min("a").alias("into"))
    ranked = [
        F.struct(
            F.xxhash64(F.lit(iteration), endpoint).alias("rank"),
            F.col(endpoint).alias("end"),
        )
        for endpoint in "ab"
    ]
    return edges_by_node.agg(F.min(F.least(*ranked))["end"].alias("into"))


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace the nodes in `column` with their merge targets."""
    joined = mapping.join(df.withColumn("node", F.col(column)), "left")
    return joined.withColumn(column, F.coalesce("into", column)).select(df.columns)
