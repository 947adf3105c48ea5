"""Hashed byte n-grams and linear support vector machines fitted by dual coordinate descent."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Row = tuple[np.ndarray, np.ndarray]  # positions and values of a sparse vector


def hashed_grams(data: bytes, lengths: Sequence[int], bits: int) -> np.ndarray:
    """A bucket below ``2 ** bits`` for every n-gram of bytes, in text order, n from ``lengths`` (up to 4)."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    out = []
    for n in lengths:
        if len(codes) < n:
            continue
        gram = np.full(len(codes) - n + 1, n, np.uint32)
        for i in range(n):
            gram = (gram << np.uint32(8) | gram >> np.uint32(24)) ^ codes[i:len(codes) - n + 1 + i]
        gram ^= np.uint32(n * 0x51ED27)
        out.append((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def fit_hinge(rows: Sequence[Row], positive: np.ndarray, size: int, cost: float = 1.0, rounds: int = 15) -> np.ndarray:
    """Weights of a support vector machine with hinge loss; both classes count alike in total.

    Dual coordinate descent: each step solves one row's multiplier exactly with the
    others fixed. ``rows`` should have unit length.
    """
    weights, alphas = np.zeros(size), np.zeros(len(rows))
    share = np.array([max(1, np.sum(~positive)), max(1, np.sum(positive))]) * 2 / max(1, len(rows))
    most = cost / share[positive.astype(int)]
    order = np.random.default_rng(7)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            square = values @ values
            if not square:
                continue
            sign = 1.0 if positive[i] else -1.0
            new = min(max(alphas[i] - (sign * (weights[at] @ values) - 1) / square, 0.0), most[i])
            if new != alphas[i]:
                weights[at] += (new - alphas[i]) * sign * values
                moved = max(moved, abs(new - alphas[i]))
                alphas[i] = new
        if moved < 1e-3:
            break
    return weights


def fit_logistic(values: np.ndarray, positive: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Coefficients, the last one constant, of a logistic model of few features, by Newton's method."""
    x = np.column_stack([values, np.ones(len(values))])
    coefficients = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30)))
        slope = x.T @ (p - positive) + ridge * coefficients
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(bend, slope)
        coefficients -= step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients


def probability(margin: float) -> float:
    """The logistic function, safe for any margin."""
    return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))
