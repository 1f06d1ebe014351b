"""Connected components of an undirected graph, using randomised contraction (Bögeholz et al., ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.runtime.workspace import IterationState, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``. Edges (``node``, ``neighbour``) must be given in both directions.

    Each iteration rehashes the nodes and maps each to the lowest-hashed node among itself and its neighbours. This
    shrinks the graph by a constant factor regardless of topology, so even a long chain takes O(log n) iterations.
    High-degree nodes add no extra cost, because their neighbours are reduced to one minimum before the shuffle.
    """
    mappings, edge_state = [], IterationState()
    while not (mappings and edges.isEmpty()):
        rank_exprs = [
            f"struct(xxhash64({len(mappings)}, {endpoint}) AS rank, {endpoint} AS name)"
            for endpoint in ("node", "neighbour")
        ]
        mapping = materialize(
            edges.groupBy("node").agg(
                F.expr(f"min(least({', '.join(rank_exprs)})).name AS component")
            )
        )
        mappings.append(mapping)
        for _ in range(2):
            edges = edges.join(mapping, "node").selectExpr(
                "neighbour AS node", "component AS neighbour"
            )
        edges = edge_state.advance(edges.filter("node != neighbour").distinct())
    labels = mappings.pop()
    for mapping in reversed(mappings):
        component_labels = labels.toDF("component", "label")
        labels = mapping.join(component_labels, "component", "left").selectExpr(
            "node", "nvl(label, component) AS component"
        )
    return labels
