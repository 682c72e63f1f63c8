"""Clusters of similar size, and a graph over their centres for finding the nearest ones in memory."""

from __future__ import annotations

import numpy as np

DEGREE = 16
NEIGHBOURS = 20


def balanced_centres(points: np.ndarray, lists: int, rng: np.random.Generator) -> np.ndarray:
    """The centres of so many clusters, made by halving the largest one at the median between two means."""
    parts = [np.arange(len(points))]
    while len(parts) < lists:
        own = parts.pop(max(range(len(parts)), key=lambda i: len(parts[i])))
        if len(own) < 2:
            parts.append(own)
            break
        means = points[rng.choice(own, 2, replace=False)]
        for _ in range(4):
            along = points[own] @ (means[1] - means[0])
            halves = np.array_split(own[np.argsort(along, kind="stable")], 2)
            means = np.stack([points[half].mean(0) for half in halves])
        parts += halves
    return np.stack([points[part].mean(0) for part in parts])


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (points * points).sum(1)[:, None] + (centres * centres).sum(1) - 2 * points @ centres.T
    return np.sqrt(np.maximum(squares, 0))


class CentreGraph:
    """Each centre is linked with its nearest ones and a few others; a search walks along the links."""

    def __init__(self, centres: np.ndarray, rng: np.random.Generator):
        self.centres = centres
        near = np.concatenate([np.argsort(_distances(centres[i : i + 512], centres), 1)[:, 1 : DEGREE + 1] for i in range(0, len(centres), 512)])
        far = rng.integers(0, len(centres), (len(centres), DEGREE // 4))
        to = np.concatenate((near, far), 1)
        pairs = np.stack((np.repeat(np.arange(len(centres)), to.shape[1]), to.ravel()), 1)
        # Links lead both ways, or nothing would lead to a centre that is near to no other.
        pairs = np.unique(np.concatenate((pairs, pairs[:, ::-1])), axis=0)
        self.links, self.begins = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(centres) + 1))
        self.entries = rng.choice(len(centres), min(len(centres), DEGREE), replace=False)

    def within(self, points: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances to the centres that the search has met (else infinite), and which are within the ratio of the nearest."""
        met = np.full((len(points), len(self.centres)), np.inf)
        met[:, self.entries] = _distances(points, self.centres[self.entries])
        left = np.zeros(met.shape, bool)
        while True:
            nearest = met.min(1, keepdims=True)
            inside = met <= nearest * ratio
            row, centre = np.nonzero(inside & ~left)
            if not len(row):
                return met, inside
            left[row, centre] = True
            degree = self.begins[centre + 1] - self.begins[centre]
            at = np.arange(degree.sum()) - np.repeat(np.cumsum(degree) - degree, degree) + np.repeat(self.begins[centre], degree)
            new = np.zeros(met.shape, bool)
            new[np.repeat(row, degree), self.links[at]] = True
            row, centre = np.nonzero(new & np.isinf(met))
            for start in range(0, len(row), 65_536):
                r, c = row[start : start + 65_536], centre[start : start + 65_536]
                met[r, c] = np.sqrt(((points[r] - self.centres[c]) ** 2).sum(1))


class Index:
    """Centres, their graph, and the ratio of distances up to which lists have to be read.

    Vectors are scaled by the largest length and get one more part that brings them
    to length 1. For vectors of length 1 the nearest has the largest inner product.
    The ratio is fitted so that lists within it hold the share ``recall`` of the
    true neighbours inside the sample; in the whole table neighbours are closer.
    """

    def __init__(self, sample: np.ndarray, longest: float, lists: int, recall: float, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.longest = longest
        points = self.stored(sample)
        self.graph = CentreGraph(balanced_centres(points, lists, rng), rng)
        asked = rng.choice(len(sample), min(len(sample), 256), replace=False)
        homes = np.concatenate([_distances(points[i : i + 4096], self.graph.centres).argmin(1) for i in range(0, len(points), 4096)])
        far = _distances(self.asked(sample[asked]), self.graph.centres)
        near = np.argsort(-(sample[asked] @ sample.T), 1)[:, : NEIGHBOURS + 1]
        ratios = np.take_along_axis(far, homes[near], 1) / np.maximum(far.min(1, keepdims=True), 1e-12)
        self.ratio = max(1.0, float(np.quantile(ratios, recall)))

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.concatenate((scaled, np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(1, keepdims=True)))), 1)

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        lengths = np.sqrt((vectors * vectors).sum(1, keepdims=True))
        return np.concatenate((vectors / lengths, np.zeros((len(vectors), 1))), 1)
