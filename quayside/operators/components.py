"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from quayside.operators.joins import lookup_join
from quayside.storage.scratch import MaterializedResult, store


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    return (
        edges.filter(col("node") != col("other"))
        .select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest hash among itself and its neighbours."""
    endpoints = ("node", "other")
    ranked = (
        struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("leader")
        )
        for endpoint in endpoints
    )
    return (
        edges.select(
            least(*ranked).alias("best"), explode(array(*endpoints)).alias("end")
        )
        .groupBy(col("end").alias("node"))
        .agg(F.min("best")["leader"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: MaterializedResult) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    reversed_edges = lookup_join(edges, leaders, ["node"]).select(
        col("other").alias("node"), col("leader").alias("other")
    )
    dst_nodes = edges.select(col("other").alias("node"))
    relabelled = lookup_join(reversed_edges, leaders, ["node"], sample_from=dst_nodes)
    return _to_undirected_edges(relabelled.select(col("leader").alias("node"), "other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to an ``other`` with a ``component``, the id of one member.

    Each iteration merges nodes into their neighbours, removing a constant fraction in expectation.
    Even a path graph therefore needs only O(log n) iterations, and the graph never grows. Each
    iteration is materialized, then labels are propagated from the last iteration back to the first.
    """
    graph = store(_to_undirected_edges(edges))
    leader_maps: list[MaterializedResult] = []
    while not leader_maps or graph.n_rows:
        leader_maps.append(store(_select_leaders(graph.rows, seed=len(leader_maps))))
        contracted = store(_contract_edges(graph.rows, leader_maps[-1]))
        graph.folder.remove()
        graph = contracted

    labels = leader_maps.pop()
    for leaders in reversed(leader_maps):
        members = leaders.rows.select(
            col("node").alias("member"), col("leader").alias("node")
        )
        relabelled = lookup_join(members, labels, ["node"]).select(
            col("member").alias("node"), coalesce("leader", "node").alias("leader")
        )
        labels = leaders.same_size(relabelled)
    return labels.rows.withColumnRenamed("leader", "component")
