"""Connected components of a large graph, by contracting bounded parts of it inside tasks."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import hash_int64
from plyworks.runtime.workspace import materialize

EDGES_PER_TASK = 500_000


def find_representatives(
    left: np.ndarray, right: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of some links, the node of each one's component that a seeded hash ranks first, and its rank."""
    ends = np.concatenate([left, right])
    ranks, firsts, places = np.unique(
        hash_int64(ends ^ seed), return_index=True, return_inverse=True
    )
    left, right, root = places[: len(left)], places[len(left) :], np.arange(len(ranks))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := root[root], root):
            root = above
        apart = root[left] != root[right]
        left = root[left[apart]]
        right = root[right[apart]]
    return ends[firsts], ends[firsts[root]], ranks[root]


def label_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Each ``node`` of the links (``left`` and ``right``, both long) with a ``component`` label.

    In every pass the links are dealt out evenly, whatever their nodes, so a hub is spread over all tasks. Each
    node then merges into the best-ranked leader that any task found for it. Fresh ranks shrink a graph of any
    shape by a constant factor per pass, and the links that remain are stored, which cuts the lineage.
    """
    links = materialize(links.select("left", "right"))
    merges = []
    while True:
        parts = max(1, math.ceil(links.count() / links_per_task))
        dealt = links.groupBy(F.pmod(F.xxhash64("left", "right"), parts))
        found = dealt.applyInArrow(
            _make_contraction_fn(len(merges)), "node long, leader long, rank long"
        )
        labels = materialize(
            found.groupBy("node").agg(F.min_by("leader", "rank").alias("component"))
        )
        if parts == 1:
            break
        merges.append(labels)
        for _ in range(2):
            links = links.join(labels, F.expr("left = node")).selectExpr(
                "right AS left", "component AS right"
            )
        links = materialize(links.filter("left != right").distinct())
    for merge in reversed(merges):
        later = labels.toDF("component", "label")
        labels = merge.join(later, "component", "left").selectExpr(
            "node", "nvl(label, component) AS component"
        )
    return labels


def _make_contraction_fn(seed: int) -> Callable[[pa.Table], pa.Table]:
    def contract(links: pa.Table) -> pa.Table:
        found = find_representatives(
            links["left"].to_numpy(), links["right"].to_numpy(), seed
        )
        return pa.table(list(found), ["node", "leader", "rank"])

    return contract
