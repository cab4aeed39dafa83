"""Maximum-weight matching in a sparse bipartite graph."""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from sensorgrid.runtime import checkpoint

# Weights are scaled to integers so that sums are exact and floating-point error cannot decide a tie.
_WEIGHT_SCALE = 10**9


def max_weight_matching(
    edges: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    weight_col: str,
) -> DataFrame:
    """Return the subset of edges with maximum total weight in which each left and right key occurs at most once.

    Each connected component is solved independently, so the work stays distributed as long as each key has few
    candidates. The result does not depend on row order.
    """
    node_ids = {"_left": xxhash64(*left_keys), "_right": xxhash64(*right_keys)}
    scaled_weight = F.round(col(weight_col) * _WEIGHT_SCALE).cast("long")
    labelled = checkpoint(
        edges.withColumns(
            node_ids | {"_weight": scaled_weight, "_component": node_ids["_left"]}
        )
    )
    while True:
        labelled = labelled.withColumn("_before", col("_component"))
        for node_col in ("_right", "_left"):
            labelled = labelled.withColumn(
                "_component", F.min("_component").over(Window.partitionBy(node_col))
            )
        labelled = checkpoint(labelled)
        if labelled.filter("_component != _before").isEmpty():
            break

    def solve_component(component: pa.Table) -> pa.Table:
        candidates = list(
            zip(
                *(
                    component[name].to_pylist()
                    for name in ("_left", "_right", "_weight")
                )
            )
        )
        matching = _solve_assignment(candidates)
        return component.filter(
            [matching.get(left) == right for left, right, _ in candidates]
        )

    return (
        labelled.groupBy("_component")
        .applyInArrow(solve_component, labelled.schema)
        .select(*edges.columns)
    )


def _solve_assignment(edges: Iterable[tuple[Hashable, Hashable, int]]) -> dict:
    """Match left keys one at a time along the maximum-gain alternating path, which keeps the matching optimal."""
    adjacency = defaultdict(dict)
    left_to_right = {}
    right_to_left = {}
    for left, right, weight in sorted(edges):
        adjacency[left][right] = weight
    for source in adjacency:
        # For each displaced left key, track the best cumulative gain and its predecessor on that path.
        gain = {source: 0}
        predecessor = {}
        queue = deque([source])
        best_endpoint = (0, source, None)
        while queue:
            left = queue.popleft()
            endpoints = [(gain[left], left, None)]
            for right, weight in adjacency[left].items():
                if right not in right_to_left:
                    endpoints.append((gain[left] + weight, left, right))
                    continue
                matched_left = right_to_left[right]
                new_gain = gain[left] + weight - adjacency[matched_left][right]
                if matched_left not in gain or new_gain > gain[matched_left]:
                    gain[matched_left], predecessor[matched_left] = new_gain, left
                    queue.append(matched_left)
            best_endpoint = max(
                [best_endpoint, *endpoints], key=lambda endpoint: endpoint[0]
            )

        _, left, right = best_endpoint
        while left is not None:
            previous_right = left_to_right.pop(left, None)
            if right is not None:
                left_to_right[left], right_to_left[right] = right, left
            left = predecessor.get(left)
            right = previous_right
    return left_to_right
