"""Special functions for the gamma-distribution fit, run inside Python workers.

Shipped to executors by value, so no installed copy of the package is needed there.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def digamma(x: float) -> float:
    """The digamma function (recurrence up to 6, then its asymptotic series)."""
    acc = 0.0
    while x < 6.0:
        acc -= 1.0 / x
        x += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    return acc + math.log(x) - 0.5 * inv - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (
        1 / 240 - inv2 * (1 / 132)))))


def trigamma(x: float) -> float:
    """The trigamma function (recurrence up to 6, then its asymptotic series)."""
    acc = 0.0
    while x < 6.0:
        acc += 1.0 / (x * x)
        x += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    return acc + inv + 0.5 * inv2 + inv * inv2 * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 / 30)))


def gamma_shape(s: float) -> float:
    """Solve ``ln k - digamma(k) = s`` for ``s > 0`` by Newton's method from the closed-form start."""
    k = (3.0 - s + math.sqrt((s - 3.0) ** 2 + 24.0 * s)) / (12.0 * s)
    for _ in range(100):
        f = math.log(k) - digamma(k) - s
        nk = k - f / (1.0 / k - trigamma(k))
        if nk <= 0:
            nk = k / 2.0
        if abs(nk - k) <= 1e-14 * max(1.0, k):
            return nk
        k = nk
    return k


def gamma_shape_series(s: pd.Series) -> pd.Series:
    """Vectorised :func:`gamma_shape` for a pandas UDF."""
    return s.map(gamma_shape)
