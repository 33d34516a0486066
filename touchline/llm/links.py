"""Group near duplicates into connected components from the edges found by individual tasks."""

import numpy as np
from pyspark.sql import DataFrame

from touchline.operators.components import contract_to_stars, find_component_roots
from touchline.sources.storage import checkpoint


class SpanningForest:
    """A union-find structure that reduces any edge set to fewer edges than ids while preserving connectivity."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._nodes = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add edges between `left` and `right`, given as indices into `ids`."""
        left = self._roots[self._nodes[left]]
        right = self._roots[self._nodes[right]]
        needs_merge = left != right
        if needs_merge.any():
            self._roots = find_component_roots(
                left[needs_merge], right[needs_merge], len(self._roots)
            )[self._roots]

    def smallest_ids(self) -> np.ndarray:
        """Return the smallest id in the connected component of each element of `ids`."""
        return self._ids[self._roots[self._nodes]]


def find_components(links: DataFrame) -> DataFrame:
    """Return (node, component_id) for both endpoints of `links` (node, parent <= node), ignoring self-loops.

    The component id is the smallest reachable id.
    """
    edges = (
        links.filter("parent < node")
        .selectExpr("parent AS Low", "node AS High")
        .distinct()
    )
    return checkpoint(
        contract_to_stars(checkpoint(edges), []).toDF("node", "component_id")
    )
