"""A navigable graph over vectors, in NumPy, for one shard of an index.

Vectors have length one, so that near means a large scalar product. The graph
is grown in batches: a greedy beam search from the start node proposes
neighbours for each new node, and robust pruning keeps a diverse few of them. A
candidate goes if some nearer neighbour is closer to it than the node is, even by
a factor of ``SLACK`` less; longer edges that lead elsewhere thus stay. Every edge is
also offered in reverse, and a node that has too many is pruned again.
"""

from __future__ import annotations

import numpy as np

EDGES = 24
ROOM = 36
SLACK = 1.2
BUILD_BEAM = 48
BATCH = 512


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, width: int, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``width`` nearest nodes met, and their products; -1 and -inf where there are fewer.

    Each step visits the neighbours of the ``at_once`` nearest nodes in the beam
    that were not left yet. A search ends when its beam holds none.
    """
    count = len(queries)
    nodes = np.full((count, width), -1, np.int32)
    near = np.full((count, width), -np.inf, np.float32)
    left = np.zeros((count, width), bool)
    seen = np.zeros((count, len(vectors)), bool)
    nodes[:, 0], near[:, 0], seen[:, start] = start, queries @ vectors[start], True
    active = np.arange(count)
    at_once = min(at_once, width)
    while len(active):
        waiting = np.where(left[active], -np.inf, near[active])
        picks = np.argpartition(-waiting, at_once - 1, axis=1)[:, :at_once]
        real = np.take_along_axis(waiting, picks, 1) > -np.inf
        going = real.any(axis=1)
        active, picks, real = active[going], picks[going], real[going]
        if not len(active):
            break
        rows = np.repeat(active, at_once).reshape(-1, at_once)
        left[rows[real], picks[real]] = True
        found = np.where(real[:, :, None], edges[nodes[rows, picks]], -1).reshape(len(active), -1)
        found.sort(axis=1)
        new = found >= 0
        new[:, 1:] &= found[:, 1:] != found[:, :-1]
        new &= ~seen[active[:, None], found]
        row, column = np.nonzero(new)
        node, query = found[row, column], active[row]
        seen[query, node] = True
        product = np.full(found.shape, -np.inf, np.float32)
        product[row, column] = np.einsum("ij,ij->i", vectors[node], queries[query])
        both = np.concatenate([near[active], product], axis=1)
        best = np.argpartition(-both, width - 1, axis=1)[:, :width]
        near[active] = np.take_along_axis(both, best, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], found], axis=1), best, 1)
        left[active] = np.take_along_axis(np.concatenate([left[active], np.zeros(found.shape, bool)], axis=1), best, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    near = np.take_along_axis(near, order, 1)
    return np.where(near > -np.inf, np.take_along_axis(nodes, order, 1), -1), near


def prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, most: int = EDGES) -> np.ndarray:
    """For each node in ``own`` up to ``most`` diverse neighbours among its ``candidates``; -1 fills up."""
    candidates = np.sort(candidates, axis=1)
    real = (candidates >= 0) & (candidates != own[:, None])
    real[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    points = vectors[candidates]
    away = np.where(real, 2 - 2 * np.einsum("ijk,ik->ij", points, vectors[own]), np.inf)
    order = np.argsort(away, axis=1, kind="stable")
    candidates, away = np.take_along_axis(candidates, order, 1), np.take_along_axis(away, order, 1)
    points = np.take_along_axis(points, order[:, :, None], 1)
    between = 2 - 2 * points @ points.transpose(0, 2, 1)
    alive = away < np.inf
    many, kept = np.arange(len(own)), np.full((len(own), most), -1, np.int32)
    for k in range(most):
        pick = alive.argmax(axis=1)
        some = alive[many, pick]
        if not some.any():
            break
        kept[some, k] = candidates[some, pick[some]]
        alive &= SLACK * between[many, pick] > away
        alive[many, pick] = False
    return kept


def _offer_back(vectors: np.ndarray, edges: np.ndarray, new: np.ndarray) -> None:
    """Give the neighbours of ``new`` nodes an edge back, pruning nodes without room."""
    to, source = edges[new, :EDGES].ravel(), np.repeat(new, EDGES)
    order = np.argsort(to, kind="stable")
    order = order[to[order] >= 0]
    to, source = to[order], source[order]
    while len(to):
        first = np.flatnonzero(np.append(True, to[1:] != to[:-1]))
        turn = np.arange(len(to)) - np.repeat(first, np.diff(np.append(first, len(to))))
        slot = (edges[to] >= 0).sum(axis=1) + turn
        fits = slot < ROOM
        edges[to[fits], slot[fits]] = source[fits]
        to, source = to[~fits], source[~fits]
        full = np.unique(to)
        for k in range(0, len(full), BATCH):
            own = full[k : k + BATCH]
            kept = prune(vectors, own, edges[own])
            edges[own] = -1
            edges[own, :EDGES] = kept


def build(vectors: np.ndarray) -> np.ndarray:
    """Edges of a graph over ``vectors``, rows of ``ROOM`` node numbers filled up with -1; node 0 is the start."""
    edges = np.full((len(vectors), ROOM), -1, np.int32)
    done = 1
    while done < len(vectors):
        new = np.arange(done, min(len(vectors), done + min(done, BATCH)))
        found, _ = beam_search(vectors[:done], edges[:done], 0, vectors[new], BUILD_BEAM)
        edges[new, :EDGES] = prune(vectors, new, found)
        _offer_back(vectors, edges, new)
        done += len(new)
    return edges
