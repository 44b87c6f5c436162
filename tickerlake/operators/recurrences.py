"""Per-ticker recurrences that no window frame can express.

An exponential average reads its own previous output, so it is evaluated
with one ``applyInPandas`` pass per ticker. A ticker's group holds at most
one row per session of the span (about 252 a year), so every group is small
and bounded; the work spreads across tickers. Inside a group the loop
evaluates ``value * a + previous * b`` in session order, exactly as written.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def seeded_ema(values: np.ndarray, n: int, a: float, b: float, seed: float | None = None) -> np.ndarray:
    """EMA seeded at position ``n`` (1-based) with ``seed`` (default: the mean
    of the first ``n`` values), then ``value * a + previous * b``.

    NaN (a missing value) propagates: once the average is NaN it stays NaN.
    Returns an array aligned with ``values``; positions before ``n`` are NaN.
    """
    out = np.full(len(values), np.nan)
    if len(values) < n:
        return out
    prev = sequential_sum(values[:n]) / n if seed is None else seed
    out[n - 1] = prev
    for k in range(n, len(values)):
        prev = values[k] * a + prev * b
        out[k] = prev
    return out


def sequential_sum(values: np.ndarray) -> float:
    """Left-to-right float sum (numpy's pairwise order would differ in the last bits)."""
    total = 0.0
    for v in values.tolist():
        total += v
    return total


def exact_seed(cents: np.ndarray, n: int) -> float:
    """Mean of the first ``n`` prices given as integer cents, divided once."""
    head = cents[:n]
    if len(head) < n or np.isnan(head).any():
        return float("nan")
    return float(np.sum(head)) / (100.0 * n)


def to_nullable(values: np.ndarray) -> pd.Series:
    """NaN to missing, so Spark receives NULL."""
    series = pd.Series(values, dtype="float64")
    return series.where(~np.isnan(values), None)
