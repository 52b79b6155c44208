"""A linear-chain conditional random field over sequences of feature sets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np


def _log_sum(terms: Iterable[np.ndarray]) -> np.ndarray:
    return reduce(np.logaddexp, terms)


class ChainModel:
    """Weights per feature and label, and per pair of neighbouring labels."""

    def __init__(self, features: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.features, self.weights, self.moves = features, weights, moves

    @classmethod
    def train(cls, examples: Sequence[tuple[Sequence[Iterable[str]], Sequence[int]]], labels: int = 2,
              steps: int = 150, rate: float = 0.1, penalty: float = 1e-3) -> ChainModel:
        """Fit by gradient steps on the mean log-likelihood of the ``examples`` (features and labels per item)."""
        features: dict[str, int] = {}
        length, count = max(len(given) for _, given in examples), len(examples)
        cell, feature = [], []
        # Arrays are laid out by place in the sequence, label, example.
        right = np.zeros((length, labels, count))
        for i, (items, given) in enumerate(examples):
            right[np.arange(len(given)), given, i] = 1
            for t, item in enumerate(items):
                for name in item:
                    cell.append(t * count + i)
                    feature.append(features.setdefault(name, len(features)))
        cell, feature = np.array(cell), np.array(feature)
        real, options = right.any(axis=1), range(labels)
        right_moves = np.einsum("tan,tbn->ab", right[:-1], right[1:])
        weights, moves = np.zeros((labels, len(features))), np.zeros((labels, labels))
        means = [np.zeros_like(weights), np.zeros_like(moves)]
        squares = [np.zeros_like(weights), np.zeros_like(moves)]
        for step in range(1, steps + 1):
            scores = np.stack([np.bincount(cell, w[feature], length * count).reshape(length, count) for w in weights], axis=1)
            ahead, back = scores.copy(), np.zeros_like(scores)
            for t in range(1, length):
                for b in options:
                    reached = scores[t, b] + _log_sum(ahead[t - 1, a] + moves[a, b] for a in options)
                    ahead[t, b] = np.where(real[t], reached, ahead[t - 1, b])
            for t in range(length - 1, 0, -1):
                for a in options:
                    left = _log_sum(moves[a, b] + scores[t, b] + back[t, b] for b in options)
                    back[t - 1, a] = np.where(real[t], left, back[t, a])
            total = _log_sum(ahead[-1])
            missing = right - np.exp(ahead + back - total) * real[:, None]
            pairs = [[(np.exp(ahead[:-1, a] + moves[a, b] + scores[1:, b] + back[1:, b] - total) * real[1:]).sum() for b in options]
                     for a in options]
            slopes = [np.stack([np.bincount(feature, missing[:, k].ravel()[cell], len(features)) for k in options]),
                      right_moves - np.array(pairs)]
            for values, slope, mean, square in zip((weights, moves), slopes, means, squares):
                slope = slope / count - penalty * values
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                values += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return cls(features, weights.T, moves)

    def scores(self, item: Iterable[str]) -> list[float]:
        """What the features of one item say for each label; unknown features say nothing."""
        known = [self.features[name] for name in item if name in self.features]
        return self.weights[known].sum(axis=0).tolist()

    def decode(self, scores: Sequence[Sequence[float]]) -> list[int]:
        """The likeliest labels of a sequence, by Viterbi's algorithm, from :meth:`scores` of its items."""
        if not scores:
            return []
        moves, best, came_from = self.moves.tolist(), list(scores[0]), []
        options = range(len(best))
        for own in scores[1:]:
            previous = [max(options, key=lambda a: best[a] + moves[a][b]) for b in options]
            best = [best[a] + moves[a][b] + own[b] for b, a in enumerate(previous)]
            came_from.append(previous)
        path = [max(options, key=best.__getitem__)]
        for previous in reversed(came_from):
            path.append(previous[path[-1]])
        return path[::-1]
