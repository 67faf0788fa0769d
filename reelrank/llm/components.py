"""Connected components, computed in memory within a task or distributed over an edge DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.frames import IterationCheckpointer
from reelrank.llm.salting import HotKeys


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of each `left`/`right` row pair and return the updated labels.

    A row's label is the lowest row index in its component.
    """
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels = grandparents
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` (`node`, `other`) to its `root`, the lowest node in its component.

    Root nodes have no output row. In each iteration, a node takes its lowest neighbour as its
    parent, shortcuts to its grandparent, and moves its other edges to the parents (Liu and Tarjan,
    2019), so even a chain converges in few iterations. Edges into high-degree roots are salted
    across tasks to mitigate skew.
    """
    parent_checkpointer = IterationCheckpointer()
    edge_checkpointer = IterationCheckpointer()
    while True:
        edges = edges.filter("node != other").selectExpr(
            "greatest(node, other) as node", "least(node, other) as other"
        )
        parents = parent_checkpointer.store(
            edges.groupBy("node").agg(F.min("other").alias("root"))
        )
        other_parents = parents.toDF("other", "above")
        hot_nodes = HotKeys.of(edges.groupBy("other").count(), "other")
        joined = edge_checkpointer.store(
            hot_nodes.join(edges.distinct(), other_parents, "left").join(
                parents, "node"
            )
        )
        if joined.filter("other != root or above is not null").isEmpty():
            return parents
        edges = joined.selectExpr(
            "if(other = root, node, root) as node", "coalesce(above, other) as other"
        )
