"""Numeric column expressions: exact report rounding and test statistics.

Two rounding rules are used by the reports:

* ratios and means of integers are rounded half up exactly, in integer
  arithmetic, so 25 / 31 gives 80.6 and 23 / 80 gives 28.8;
* means of doubles are rounded half to even on their exact binary value, as
  Python's `round(x, 2)` does, so a mean of 86.625 gives 86.62 while 1.015
  (stored just below) gives 1.01.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _exact_div(a: Column, b: Column) -> Column:
    """Integer floor division of non-negative longs, exact below 2**53."""
    return (a - F.pmod(a, b)) / b


def pct_half_up(num: Column, den: Column, decimals: int = 1) -> Column:
    """100 x num / den rounded half up to `decimals` places, exactly; null if den is 0."""
    scale = 10**decimals
    a = num.cast("long") * (200 * scale) + den.cast("long")
    b = den.cast("long") * 2
    return F.when(den != 0, _exact_div(a, b) / scale)


def mean_half_up(total: Column, n: Column, decimals: int = 2) -> Column:
    """total / n (both integers) rounded half up to `decimals` places, exactly."""
    scale = 10**decimals
    a = total.cast("long") * (2 * scale) + n.cast("long")
    b = n.cast("long") * 2
    return F.when(n != 0, _exact_div(a, b) / scale)


def round_half_even(x: Column, decimals: int = 2) -> Column:
    """Round a double half to even on its exact binary value.

    x * 10**d is formed as an unevaluated sum hi + lo (Dekker's exact
    product); only when hi is exactly a half-way point does lo decide.
    """
    scale = float(10**decimals)
    hi = x * scale
    t = x * 134217729.0  # 2**27 + 1, Dekker's splitter
    xh = t - (t - x)
    xl = x - xh
    lo = (xh * scale - hi) + xl * scale
    fl = F.floor(hi)
    tie = (hi - fl) == 0.5
    k = (
        F.when(tie & (lo > 0), fl + 1)
        .when(tie & (lo < 0), fl)
        .otherwise(F.rint(hi))
    )
    return k / scale


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_incomplete_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
        + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with `df` degrees of freedom."""
    if t is None or df is None or not math.isfinite(t) or df <= 0:
        return float("nan")
    return regularized_incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def _p_values(t: pd.Series, df: pd.Series) -> pd.Series:
    out = np.full(len(t), np.nan)
    for i, (tv, dv) in enumerate(zip(t, df)):
        if pd.notna(tv) and pd.notna(dv):
            out[i] = t_two_sided_p(float(tv), float(dv))
    return pd.Series(out)


def t_test_p_value(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t as an Arrow-batched pandas UDF; NaN
    where t is null, so callers guard it with `when(t.isNotNull(), ...)`."""
    return pandas_udf(_p_values, DoubleType())(t, df)


def _ship_by_value() -> None:
    """Pickle this module's code into the task, so executors compute the
    p-value without the package being installed on them."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
