"""Gradient-boosted trees for yes-or-no questions over small whole-number features.

A tree is grown from sums by feature and value, so its rows may be spread over many tasks:
``grow`` asks for the sums and never sees a row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

BINS = 16

Test = tuple[int, int]  # a feature and its greatest value on the left side


@dataclass
class BoostedTrees:
    """Trees of two levels; each holds three (feature, threshold) tests and four leaf values."""

    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def chance(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.start)
        for feature, threshold, leaves in self.trees:
            score += leaves[_leaf(x, feature, threshold)]
        return 1 / (1 + np.exp(-score))


def _leaf(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    right = (x[:, feature[0]] > threshold[0]).astype(int)
    return 2 * right + (x[np.arange(len(x)), feature[1 + right]] > threshold[1 + right])


def value_sums(x: np.ndarray, y: np.ndarray, n: np.ndarray, model: BoostedTrees, test: Test | None) -> np.ndarray:
    """Slopes and weights of the loss, summed by side of ``test``, feature and value.

    Row i of ``x``, with answer ``y[i]``, stands for ``n[i]`` equal ones.  Without a test
    all rows are on the left side.
    """
    chance = model.chance(x)
    right = np.zeros(len(x), int) if test is None else (x[:, test[0]] > test[1]).astype(int)
    sums = np.zeros((2, 2, x.shape[1], BINS))
    for k, values in enumerate((n * (y - chance), n * chance * (1 - chance))):
        for f in range(x.shape[1]):
            sums[:, k, f] = np.bincount(right * BINS + x[:, f], values, 2 * BINS).reshape(2, BINS)
    return sums


def _split(slope: np.ndarray, weight: np.ndarray) -> Test:
    """The test that lowers the loss most."""
    best = (0.0, 0, BINS)
    for f in range(len(slope)):
        g, h = np.cumsum(slope[f]), np.cumsum(weight[f])
        gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
        at = int(gain.argmax())
        best = max(best, (float(gain[at]), f, at))
    return best[1], best[2]


def grow(
    sums: Callable[[BoostedTrees, Test | None], np.ndarray], mean: float, rounds: int = 40, rate: float = 0.3
) -> BoostedTrees:
    """Trees for rows known by their mean answer and by ``sums``, which are the ``value_sums`` of all."""
    mean = float(np.clip(mean, 1e-3, 1 - 1e-3))
    model = BoostedTrees(float(np.log(mean / (1 - mean))))
    for _ in range(rounds):
        top = _split(*sums(model, None)[0])
        sides = sums(model, top)
        tests = [_split(*side) for side in sides]
        leaves = [
            rate * slope[f, part].sum() / (weight[f, part].sum() + 1)
            for (slope, weight), (f, at) in zip(sides, tests)
            for part in (slice(at + 1), slice(at + 1, None))
        ]
        feature, threshold = (np.array(v) for v in zip(top, *tests))
        model.trees.append((feature, threshold, np.array(leaves)))
    return model


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3) -> BoostedTrees:
    """Fit to features ``x`` (whole numbers below ``BINS``) and answers ``y`` (0 or 1)."""
    n = np.ones(len(y))
    return grow(lambda model, test: value_sums(x, y, n, model, test), y.mean(), rounds, rate)
