"""Random-projection spill forest that routes vectors with high cosine similarity to a common leaf.

Each node projects its vectors onto a random direction and splits them at the median. Vectors within a margin of the
median spill into both children. Nodes use binary-heap numbering, and a node's id selects its direction from a fixed
pool, so a forest of any depth stores only that pool and the splits that could be estimated from a sample.
"""

import math
from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import find_runs, mix64

# Spill margin on either side of the median, in standard deviations of the node's projections.
SPILL = 0.15
MAX_TREES = 256

_DIRECTIONS = 256
_MIN_TREES = 3
_MIN_DEPTH = 2
_MIN_FITTED_ROWS = 24
_PROBES = 2048


class Forest(NamedTuple):
    """Projection `directions` (one per column), with a (median, margin) split per direction and per `fitted` node.

    The first tree's root has node id `MAX_TREES`. A node with too few samples falls back to its direction's split.
    """

    n_trees: int
    depth: int
    directions: np.ndarray
    direction_splits: np.ndarray
    fitted: np.ndarray
    fitted_splits: np.ndarray

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, leaf) arrays for every leaf that each unit vector reaches, sorted by row and then leaf."""
        projections = unit_vectors @ self.directions
        rows, trees = np.divmod(
            np.arange(len(unit_vectors) * self.n_trees), self.n_trees
        )
        nodes = MAX_TREES + trees
        for _ in range(self.depth):
            indices = np.searchsorted(self.fitted, nodes, "right") - 1
            is_fitted = (self.fitted[indices] == nodes)[:, None]
            splits = np.where(
                is_fitted,
                self.fitted_splits[indices],
                self.direction_splits[_direction_index(nodes)],
            )
            rows, nodes = _route_to_children(
                rows, nodes, projections[rows, _direction_index(nodes)], splits
            )
        return rows, nodes


def _direction_index(nodes: np.ndarray) -> np.ndarray:
    return (mix64(nodes.view(np.uint64)) % _DIRECTIONS).view(np.int64)


def _route_to_children(
    rows: np.ndarray, nodes: np.ndarray, values: np.ndarray, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    centered = values - splits[:, 0]
    margins = splits[:, 1]
    indices, sides = np.nonzero(
        np.stack([centered <= margins, centered > -margins], axis=1)
    )
    return rows[indices], 2 * nodes[indices] + sides


def node_depth(node: int) -> int:
    """Return the depth of a node, where a root has depth 0."""
    return node.bit_length() - MAX_TREES.bit_length()


def required_depth(n_vectors: int, leaf_size: int, spill: float = SPILL) -> int:
    """Return the depth at which leaves hold at most `leaf_size` vectors on average."""
    reduction_factor = 2 / (1 + math.erf(spill / math.sqrt(2)))
    return max(
        _MIN_DEPTH, math.ceil(math.log(max(n_vectors, 1) / leaf_size, reduction_factor))
    )


def _rotate_randomly(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector in a random direction so that its cosine similarity to the original is `cosine`."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * np.sum(
        orthogonal * unit_vectors, axis=1, keepdims=True
    )
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    rotated = cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
    return rotated / np.linalg.norm(rotated, axis=1, keepdims=True)


def _fit_node_splits(
    nodes: np.ndarray, values: np.ndarray, spill: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes that have enough samples, and their (median, margin) splits."""
    order = np.lexsort((values, nodes))
    nodes, values = nodes[order], values[order]
    starts, sizes = find_runs(nodes)
    medians = values[starts + sizes // 2]
    rms_deviations = np.sqrt(
        np.add.reduceat(np.square(values - np.repeat(medians, sizes)), starts) / sizes
    )
    has_min_samples = sizes >= _MIN_FITTED_ROWS
    return (
        nodes[starts][has_min_samples],
        np.stack([medians, spill * rms_deviations], axis=1)[has_min_samples],
    )


def _find_colliding_probes(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the indices of the probe pairs whose two vectors share a node."""
    node_probe_keys, counts = np.unique(
        (nodes * _PROBES + rows % _PROBES)[rows < 2 * _PROBES], return_counts=True
    )
    return node_probe_keys[counts == 2] % _PROBES


def fit_forest(
    sample: np.ndarray,
    depth: int,
    cosine: float,
    recall: float,
    seed: int,
    spill: float = SPILL,
) -> Forest:
    """Fit a forest to a `sample` of unit vectors.

    Trees are added until the fraction of probe pairs that collide in a leaf reaches `recall`. Each pair is a sampled
    vector and a synthetic neighbour with similarity exactly `cosine`, so closer pairs are more likely to collide, and
    a deeper forest gets more trees. If `MAX_TREES` cannot reach the target, the forest is truncated to the deepest
    level that does, which preserves recall at the cost of larger leaves.
    """
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((sample.shape[1], _DIRECTIONS))
    anchors = np.resize(sample, (_PROBES, sample.shape[1]))
    projections = (
        np.concatenate([anchors, _rotate_randomly(anchors, cosine, rng), sample])
        @ directions
    )
    sample_projections = projections[2 * _PROBES :]
    direction_splits = np.tile([0.0, spill], (_DIRECTIONS, 1))
    if len(sample) >= _MIN_FITTED_ROWS:
        direction_splits = np.stack(
            [
                np.median(sample_projections, axis=0),
                spill * sample_projections.std(axis=0),
            ],
            axis=1,
        )

    # Node 0 is a sentinel outside every tree; it ensures that a binary search of the fitted nodes finds an entry.
    fitted = [(np.zeros(1, np.int64), np.zeros((1, 2)))]
    has_collided = np.zeros((depth + 1, _PROBES), bool)
    trees_by_depth = {0: 1}
    for tree in range(MAX_TREES):
        rows = np.arange(len(projections))
        nodes = np.full(len(projections), MAX_TREES + tree)
        for level in range(1, depth + 1):
            values = projections[rows, _direction_index(nodes)]
            splits = direction_splits[_direction_index(nodes)]
            fitted_nodes, fitted_splits = _fit_node_splits(
                nodes[rows >= 2 * _PROBES], values[rows >= 2 * _PROBES], spill
            )
            is_fitted = np.isin(nodes, fitted_nodes)
            splits[is_fitted] = fitted_splits[
                np.searchsorted(fitted_nodes, nodes[is_fitted])
            ]
            fitted.append((fitted_nodes, fitted_splits))
            rows, nodes = _route_to_children(rows, nodes, values, splits)
            has_collided[level, _find_colliding_probes(rows, nodes)] = True
            if tree + 1 >= _MIN_TREES and has_collided[level].mean() >= recall:
                trees_by_depth.setdefault(level, tree + 1)
        if depth in trees_by_depth:
            break
    nodes, splits = map(np.concatenate, zip(*fitted))
    order = np.argsort(nodes)
    final_depth = max(trees_by_depth)
    return Forest(
        trees_by_depth[final_depth],
        final_depth,
        directions,
        direction_splits,
        nodes[order],
        splits[order],
    )
