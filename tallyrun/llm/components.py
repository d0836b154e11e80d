"""Connected components of a graph given as an edge list of 64-bit node ids.

Edges are hash-partitioned into groups of bounded size, and each group computes its local
components. Each node is then merged into its lowest-ranked root, using a ranking that changes
every round, and the process repeats on the edges between merged nodes. This is randomised
contraction (Boegeholz, Brand and Todor, 2020): the node count shrinks by a constant factor per
round for any graph topology, and a large component never has to fit in a single task.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrun.llm.windows import HASH_MULTIPLIER
from tallyrun.operators.joins import lookup_join
from tallyrun.sources.workspace import materialize

LINKS_PER_GROUP = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_group: int = LINKS_PER_GROUP
) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to its ``component``, a representative node id.

    Edges are undirected and may be duplicated. Edges with a null endpoint are ignored.
    """
    return _contract_graph(
        edges_df.select("a", "b").dropna(), edges_per_group, round_no=1
    )


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return nodes, nodes[parent]


def _contract_graph(
    edges_df: DataFrame, edges_per_group: int, round_no: int
) -> DataFrame:
    edges_df = materialize(edges_df, "links")
    n_groups = max(1, ceil(edges_df.count() / edges_per_group))
    rank_multiplier, inverse_multiplier = (
        np.uint64(pow(HASH_MULTIPLIER, power, 2**64)).view(np.int64)
        for power in (round_no, -round_no)
    )

    def build_star_edges(group: pa.Table) -> pa.Table:
        ranks, root_ranks = find_local_roots(
            *(group[endpoint].to_numpy() * rank_multiplier for endpoint in "ab")
        )
        return pa.table(
            {
                "node": ranks * inverse_multiplier,
                "root": root_ranks * inverse_multiplier,
                "rank": root_ranks,
            }
        )

    grouped_edges = edges_df.groupBy(F.pmod(F.xxhash64("a", "b"), F.lit(n_groups)))
    star_edges_df = materialize(
        grouped_edges.applyInArrow(build_star_edges, "node long, root long, rank long"),
        "stars",
    )
    if n_groups == 1:
        return star_edges_df.select("node", F.col("root").alias("component"))

    min_rank_roots_df = star_edges_df.groupBy("node").agg(
        F.min_by("root", "rank").alias("into")
    )
    node_mapping_df = materialize(min_rank_roots_df, "merges")
    remapped_df = lookup_join(
        lookup_join(star_edges_df, node_mapping_df.toDF("node", "a"), ["node"]),
        node_mapping_df.toDF("root", "b"),
        ["root"],
    )
    contracted_edges_df = remapped_df.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    components_df = _contract_graph(
        contracted_edges_df.distinct(), edges_per_group, round_no + 1
    )
    resolved_df = lookup_join(
        node_mapping_df, components_df.toDF("into", "component"), ["into"]
    )
    return materialize(
        resolved_df.select("node", F.coalesce("component", "into").alias("component")),
        "components",
    )
