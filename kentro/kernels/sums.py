"""Exact, order-independent summation of doubles.

Terms are split into parts with few enough significant bits to be summed exactly (Rump, Ogita and
Oishi, "Accurate Floating-Point Summation", 2008). The total is rounded only once, at the end.
"""

from __future__ import annotations

import math

import numpy as np


def split_exact_parts(terms: np.ndarray) -> list[np.ndarray]:
    """Split ``terms`` into arrays that add up to it, such that any sum within an array is exact.

    Integers of typical magnitude need one part; decimal fractions need two or three.
    """
    bits, parts = 53 - len(terms).bit_length(), []
    residual = np.where(np.isfinite(terms), terms, 0.0)
    while not parts or residual.any():
        exponent = math.frexp(np.abs(residual).max(initial=0))[1] - bits
        parts.append(np.ldexp(np.trunc(np.ldexp(residual, -exponent)), exponent))
        residual = residual - parts[-1]
    parts[0] = np.where(np.isfinite(terms), parts[0], terms)
    return parts


def rounded_sum(parts: np.ndarray) -> np.ndarray:
    """Return the exact sums along the first axis, rounded to the nearest double."""
    sums = parts.sum(axis=0)
    if len(parts) > 2:
        inexact = (np.count_nonzero(parts, axis=0) > 2) & np.isfinite(
            np.abs(parts).sum(axis=0)
        )
        sums[inexact] = list(map(math.fsum, parts[:, inexact].T.tolist()))
    return sums
