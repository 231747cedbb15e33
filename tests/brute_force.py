"""Brute-force, single-machine reference implementations of the library's algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np


def simple_edges(edges) -> set[tuple]:
    return {(src, dst) for src, dst in edges if src != dst and None not in (src, dst)}


def adjacency_lists(edges) -> dict:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    return adjacency


def walks(first_hops, second_hops) -> list[tuple]:
    adjacency = adjacency_lists(second_hops)
    return [(src, mid, dst) for src, mid in first_hops for dst in adjacency[mid]]


def triangles(edges) -> set[tuple]:
    edges = simple_edges(edges)
    return {
        (a, b, c)
        for a, b, c in walks(edges, edges)
        if (c, a) in edges and a < min(b, c)
    }


def hits_by_rule(edges) -> dict[str, int]:
    edge_counts = Counter(edges)
    all_walks = walks(edges, edges)
    probe_walks = walks(edges, set(edges))
    return {
        "simple": 3 * len(triangles(edges)),
        "walks": sum(edge_counts[dst, src] for src, _, dst in all_walks),
        "set_probe": sum((dst, src) in edge_counts for src, _, dst in probe_walks),
        "guarded_semi": sum(
            (dst, src) in edge_counts for src, _, dst in all_walks if src != dst
        ),
        "guarded_probe": sum(
            (dst, src) in edge_counts for src, _, dst in probe_walks if src != dst
        ),
    }


def distances(start, adjacency: dict, limit: float = float("inf")) -> dict:
    """Return BFS hop counts from ``start``, up to ``limit`` hops, given the output of ``adjacency_lists``."""
    hops, queue = {start: 0}, [start]
    for vertex in queue:
        if hops[vertex] < limit:
            for neighbor in adjacency[vertex]:
                if neighbor not in hops:
                    hops[neighbor] = hops[vertex] + 1
                    queue.append(neighbor)
    return hops


def strong_components(edges, vertices=()) -> dict:
    """Map each vertex to the set of vertices in its strongly connected component."""
    forward = adjacency_lists(edges)
    backward = adjacency_lists((dst, src) for src, dst in edges)
    components = {}
    for vertex in {endpoint for edge in edges for endpoint in edge} | set(vertices):
        if vertex not in components:
            component = frozenset(
                distances(vertex, forward).keys() & distances(vertex, backward).keys()
            )
            components.update(dict.fromkeys(component, component))
    return components


def pagerank(edges, iterations: int, vertices=(), damping: float = 0.85) -> dict:
    pages = sorted({endpoint for edge in edges for endpoint in edge} | set(vertices))
    page_to_index = {page: index for index, page in enumerate(pages)}
    src_indices, dst_indices = (
        np.array([page_to_index[edge[side]] for edge in edges], dtype=int)
        for side in (0, 1)
    )
    out_degree = np.bincount(src_indices, minlength=len(pages))
    ranks = np.ones(len(pages))
    for _ in range(iterations):
        contributions = np.bincount(
            dst_indices, ranks[src_indices] / out_degree[src_indices], len(pages)
        )
        ranks = (
            1
            - damping
            + damping * (contributions + ranks[out_degree == 0].sum() / len(pages))
        )
    return dict(zip(pages, ranks.tolist(), strict=True))


def weighted_gini(class_counts: np.ndarray) -> np.ndarray:
    """Return the Gini impurity times the row count, given class counts along the last axis."""
    row_count = class_counts.sum(axis=-1)
    return row_count - (class_counts**2).sum(axis=-1) / row_count


@dataclass
class GreedyTree:
    """A Gini decision tree that evaluates every value of every feature as a split threshold."""

    counts: np.ndarray
    feature: int | None = None
    threshold: float = 0.0
    decrease: float = 0.0
    children: tuple = ()

    @classmethod
    def grow(
        cls, features: np.ndarray, labels: np.ndarray, max_depth: int = 5
    ) -> GreedyTree:
        one_hot = np.eye(3)[labels]
        node = cls(one_hot.sum(axis=0))
        for feature in range(features.shape[1] if max_depth else 0):
            order = np.argsort(features[:, feature])
            values = features[order, feature]
            split_indices = np.flatnonzero(values[:-1] < values[1:])
            left_counts = one_hot[order].cumsum(axis=0)[split_indices]
            decreases = (
                weighted_gini(node.counts)
                - weighted_gini(left_counts)
                - weighted_gini(node.counts - left_counts)
            )
            if len(split_indices) and decreases.max() > node.decrease + 1e-9:
                node.feature, node.decrease = feature, decreases.max()
                node.threshold = values[split_indices[decreases.argmax()]]
        if node.feature is not None:
            left_mask = features[:, node.feature] <= node.threshold
            node.children = tuple(
                cls.grow(features[mask], labels[mask], max_depth - 1)
                for mask in (left_mask, ~left_mask)
            )
        return node

    def shares(self, features: np.ndarray) -> np.ndarray:
        """Return the class probabilities of the leaf that each row reaches."""
        probabilities = np.tile(self.counts / self.counts.sum(), (len(features), 1))
        if self.children:
            left_mask = features[:, self.feature] <= self.threshold
            for child, mask in zip(self.children, (left_mask, ~left_mask), strict=True):
                probabilities[mask] = child.shares(features[mask])
        return probabilities

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.shares(features).argmax(axis=1)

    def decreases(self, feature_count: int) -> np.ndarray:
        """Return the total impurity decrease per feature."""
        node_decreases = (
            np.eye(feature_count)[self.feature] * self.decrease
            if self.children
            else np.zeros(feature_count)
        )
        return node_decreases + sum(
            child.decreases(feature_count) for child in self.children
        )


def area_under_curve(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the ROC AUC: the probability that a positive row outscores a negative one, counting ties as half."""
    negative_scores = np.sort(scores[~is_positive])
    negatives_below = (
        sum(
            np.searchsorted(negative_scores, scores[is_positive], side)
            for side in ("left", "right")
        )
        / 2
    )
    return negatives_below.mean() / len(negative_scores)
