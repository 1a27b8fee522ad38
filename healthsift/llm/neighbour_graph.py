"""A directed graph over vectors, in which greedy searches find nearest neighbours.

Vectors are inserted in batches.  A beam search through the graph so far proposes neighbours for each
new vector.  Pruning keeps the nearest one, drops those that are clearly nearer to it than to the new
vector, and goes on with the next: the edges left point in different directions.  Each edge is also
offered in reverse, and vectors with too many edges are pruned again.

Nearness is the inner product of unit vectors.  All functions work on many vectors at once.
"""

from __future__ import annotations

import numpy as np

# Edges of a vector; how many it may collect before it is pruned again.
DEGREE, MOST_EDGES = 32, 48
# Kept and expanded candidates of a search, for new vectors and for queries.
BUILD_BEAM, SEARCH_BEAM, EXPANDED = 64, 160, 4
# How much nearer than the new vector a kept neighbour must be to drop another one.
RELAXATION = 1.2
BATCH = 512
_FAR = np.float32(-9)


def beam_search(vectors: np.ndarray, edges: np.ndarray, wanted: np.ndarray, entry: int, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and inner products of the nearest vectors found, best first, and the vectors first expanded on the way.

    ``edges`` holds the neighbours of each vector, padded with -1; so are the results.
    """
    n, row = len(wanted), np.arange(len(wanted))[:, None]
    place = np.full((n, beam), -1, np.int32)
    near = np.full((n, beam), _FAR)
    place[:, 0], near[:, 0] = entry, wanted @ vectors[entry]
    open_ = place >= 0
    seen = np.full((n, len(vectors)), -1, np.int16)
    seen[:, entry] = 0
    path = []
    while open_.any():
        chosen = open_ & (np.cumsum(open_, axis=1) <= EXPANDED)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :EXPANDED]
        ahead = np.where(chosen[row, order], place[row, order], -1)
        open_ &= ~chosen
        if len(path) < 8:
            path.append(ahead)
        found = np.where(ahead[:, :, None] >= 0, edges[ahead], -1).reshape(n, -1)
        # A vector that several edges lead to counts once.
        new = (found >= 0) & (seen[row, found] < 0)
        at, column = np.nonzero(new)
        seen[at, found[at, column]] = column
        once = seen[at, found[at, column]] == column
        at, column = at[once], column[once]
        nearness = np.full(found.shape, _FAR)
        nearness[at, column] = np.einsum("ij,ij->i", vectors[found[at, column]], wanted[at])
        every = np.concatenate([near, nearness], axis=1)
        best = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        best = best[row, np.argsort(-every[row, best], axis=1, kind="stable")]
        near = every[row, best]
        place = np.where(near > _FAR, np.concatenate([place, found], axis=1)[row, best], -1)
        open_ = np.concatenate([open_, nearness > _FAR], axis=1)[row, best]
    return place, near, np.concatenate(path, axis=1)


def pruned(vectors: np.ndarray, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most DEGREE diverse neighbours for each of the vectors ``of``, from candidates padded with -1."""
    row = np.arange(len(of))[:, None]
    beside = vectors[candidates]
    # Squared distances of unit vectors, up to a factor of 2.
    apart = 1 - np.einsum("ijk,ik->ij", beside, vectors[of])
    apart[(candidates < 0) | (candidates == of[:, None])] = np.inf
    order = np.argsort(apart, axis=1, kind="stable")
    candidates, apart, beside = candidates[row, order], apart[row, order], beside[row, order]
    between = RELAXATION ** 2 * (1 - beside @ beside.transpose(0, 2, 1))
    left = np.isfinite(apart)
    out = np.full((len(of), DEGREE), -1, np.int32)
    for k in range(DEGREE):
        next_ = np.argmax(left, axis=1)
        some = left[row[:, 0], next_]
        if not some.any():
            break
        out[some, k] = candidates[some, next_[some]]
        left &= between[row[:, 0], next_] > apart
        left[row[:, 0], next_] = False
    return out


def _offer_reverse(vectors: np.ndarray, edges: np.ndarray, degree: np.ndarray, new: np.ndarray) -> None:
    """Add the reverse of the edges of the vectors ``new``; the nearest ones first, should there be very many."""
    source = np.repeat(new, DEGREE)
    target = edges[new, :DEGREE].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-np.einsum("ij,ij->i", vectors[source], vectors[target]), target))
    source, target = source[order], target[order]
    begin = np.flatnonzero(np.r_[True, target[1:] != target[:-1]][:len(target)])
    count = np.diff(np.r_[begin, len(target)])
    number, to = np.arange(len(target)) - np.repeat(begin, count), target[begin]
    fits = np.repeat(degree[to] + count <= MOST_EDGES, count)
    edges[target[fits], degree[target[fits]] + number[fits]] = source[fits]
    degree[to[degree[to] + count <= MOST_EDGES]] += count[degree[to] + count <= MOST_EDGES]
    over = np.unique(target[~fits])
    for part in np.array_split(over, -(-len(over) // BATCH)) if len(over) else []:
        offered = np.full((len(part), MOST_EDGES), -1, np.int32)
        mine = ~fits & (number < MOST_EDGES) & np.isin(target, part)
        offered[np.searchsorted(part, target[mine]), number[mine]] = source[mine]
        kept = pruned(vectors, part, np.concatenate([edges[part], offered], axis=1))
        edges[part], edges[part, :DEGREE], degree[part] = -1, kept, (kept >= 0).sum(axis=1)


def _reached(edges: np.ndarray, entry: int) -> np.ndarray:
    reached = np.zeros(len(edges), bool)
    ahead = np.array([entry])
    while len(ahead):
        reached[ahead] = True
        ahead = np.unique(edges[ahead])
        ahead = ahead[(ahead >= 0) & ~reached[ahead]]
    return reached


def _connected(vectors: np.ndarray, edges: np.ndarray, entry: int) -> np.ndarray:
    """Give vectors that no path leads to an edge from the nearest one that a search can find."""
    while len(lost := np.flatnonzero(~_reached(edges, entry))):
        lost = lost[:BATCH]
        near = beam_search(vectors, edges, vectors[lost], entry, BUILD_BEAM)[0][:, 0]
        near, one = np.unique(near, return_index=True)
        if (edges[near, -1] >= 0).any():
            edges = np.pad(edges, ((0, 0), (0, 1)), constant_values=-1)
        edges[near, (edges[near] >= 0).sum(axis=1)] = lost[one]
    return edges


def build(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of each vector, padded with -1, and the vector that searches start from."""
    n = len(vectors)
    edges, degree = np.full((n, MOST_EDGES), -1, np.int32), np.zeros(n, np.int64)
    # Insertion starts from the vector nearest to the middle of all.
    order = np.random.default_rng(n).permutation(n)
    entry = int(np.argmax(vectors @ vectors.mean(axis=0)))
    order = np.r_[entry, order[order != entry]]
    done = 1
    while done < n:
        new = order[done:done + min(done, BATCH)]
        place, _, path = beam_search(vectors, edges, vectors[new], entry, BUILD_BEAM)
        # Vectors of one batch can become neighbours of each other while the graph is small.
        beside = np.tile(new, (len(new), 1)) if done < BATCH else np.zeros((len(new), 0), np.int32)
        kept = pruned(vectors, new, np.concatenate([place, path, beside], axis=1))
        edges[new, :DEGREE], degree[new] = kept, (kept >= 0).sum(axis=1)
        _offer_reverse(vectors, edges, degree, new)
        done += len(new)
    return _connected(vectors, edges, entry), entry
