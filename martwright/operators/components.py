"""Find connected components by iterative graph contraction.

Each pass merges every node into its highest-priority neighbour, until no edges remain. Prioritizing nodes by
a reseeded hash removes a constant fraction of them in expectation for any graph (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020), so even a single long chain needs only
O(log n) passes. Prioritizing by node ID has no such bound, but contracts a group whose nodes are all
adjacent to its minimum ID in one pass; it is used as long as each pass at least halves the edge count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.operators.sizing import register_join_keys
from martwright.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the components of an undirected graph, given an edge list with integer columns ``a`` and ``b``.

    Return ``node`` and ``component``, where the label is the ID of one node in the component. Nodes
    with only self-loops are excluded.
    """
    edges = _materialize_edges(edges)
    mappings = []
    rank_by_id = True
    edge_count = edges.count()
    while edge_count:
        mapping = materialize(
            _merge_into_neighbours(edges, None if rank_by_id else len(mappings)),
            "merges",
        )
        mappings.append(mapping)
        edges = _materialize_edges(
            _relabel(
                _relabel(edges, "a", mapping, like=edges), "b", mapping, like=edges
            )
        )
        previous_edge_count = edge_count
        edge_count = edges.count()
        rank_by_id = rank_by_id and 2 * edge_count <= previous_edge_count

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = materialize(
            _relabel(mapping, "component", labels, like=mapping), "labels"
        )
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return register_join_keys(
        materialize(normalized.filter(F.col("a") != F.col("b")).distinct(), "edges"),
        "a",
        "b",
    )


def _merge_into_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    def priority(node_col: str) -> Column:
        return (
            F.col(node_col)
            if seed is None
            else F.xxhash64(F.col(node_col), F.lit(seed))
        )

    merge_target = F.when(priority("a") < priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), merge_target.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", priority("offer")).alias("component")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, like: DataFrame
) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup_join(df, lookup, column, like=like)
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
