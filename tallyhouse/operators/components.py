"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node is relabelled with the node that has the lowest hash among itself and
its neighbours. This removes a constant fraction of the nodes on average, so the number of iterations
is logarithmic in the graph's size, regardless of its diameter. High-degree nodes are only aggregated
and joined; their neighbours are never collected.
"""

from collections.abc import Hashable
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.replay import get_min_replay_rows
from tallyhouse.sources.scratch import (
    checkpoint,
    write_scratch_and_count,
    write_scratch_table,
)


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Find the connected components of ``raw_edges``, which has two non-null columns of the same type.

    Returns one row per node that has an edge to another node: ``node``, ``component`` (the smallest
    node in its component) and ``size`` (the number of nodes in the component).
    """
    edges = checkpoint(_normalize_edges(raw_edges.toDF("a", "b")))
    max_local_edges = get_min_replay_rows(raw_edges.sparkSession)
    label_mappings = []
    for seed in count():
        mapping_df = write_scratch_table(_find_min_hash_neighbours(edges, seed))
        label_mappings.append(mapping_df)
        edges, edge_count = write_scratch_and_count(_contract_edges(edges, mapping_df))
        if edge_count <= max_local_edges:
            break
    # The remaining edges fit in a single task, which avoids a long tail of iterations over a few edges.
    labels_df = edges.groupBy().applyInArrow(
        _merge_remaining_components, mapping_df.schema
    )
    for mapping_df in reversed(label_mappings):
        final_labels_df = labels_df.toDF("label", "final")
        labels_df = join_lookup(mapping_df, final_labels_df, "label").selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    labels_df = checkpoint(labels_df)
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(labels_df, components_df, "label").drop("label")


def with_component(
    df: DataFrame, components_df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component of each row's ``node_col`` as ``output_col``. An isolated node is its own component."""
    labels_df = components_df.select("node", "component").toDF(node_col, output_col)
    return join_lookup(df, labels_df, node_col).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    label_sql = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS label"
    candidates_df = edges.selectExpr("explode(array(a, b)) AS node", label_sql)
    return candidates_df.groupBy("node").agg(
        F.expr(f"min_by(label, xxhash64({seed}, label)) AS label")
    )


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges, mapping_df.toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
        )
    return _normalize_edges(edges.selectExpr("new_a AS a", "new_b AS b"))


def _merge_remaining_components(edges: pa.Table) -> pa.Table:
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        parents[find_root(a)] = find_root(b)
    node_type = edges["a"].type
    labels = [find_root(node) for node in parents]
    return pa.table(
        {"node": pa.array(parents, node_type), "label": pa.array(labels, node_type)}
    )
