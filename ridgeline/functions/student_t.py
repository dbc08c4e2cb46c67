"""Student-t tail probabilities without SciPy.

The two-sided p-value of a t statistic with ``df`` degrees of freedom is the
regularised incomplete beta function ``I_x(df/2, 1/2)`` at
``x = df / (df + t^2)``. It is evaluated with the continued fraction of
Abramowitz and Stegun 26.5.8 (modified Lentz method), which stays accurate for
``df`` in the hundreds of thousands and underflows cleanly to 0 for huge |t|.

The Spark entry point is a vectorised pandas UDF; it only ever runs over
aggregated rows (one per test), never over raw data.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_TINY = 1e-300
_EPS = 1e-15
_MAX_TERMS = 5000


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_TERMS + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_incomplete_beta(a: float, b: float, x: float) -> float:
    """``I_x(a, b)`` for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def two_sided_p(t: float, df: float) -> float | None:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    x = df / (df + t * t)
    return min(1.0, max(0.0, regularized_incomplete_beta(df / 2.0, 0.5, x)))


def one_sided_p(t: float, df: float, alternative: str) -> float | None:
    """P(T <= t) for 'less', P(T >= t) for 'greater'."""
    p2 = two_sided_p(t, df)
    if p2 is None:
        return None
    lower = p2 / 2.0 if t < 0 else 1.0 - p2 / 2.0
    return lower if alternative == "less" else 1.0 - lower


@F.pandas_udf(DoubleType())
def _two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [two_sided_p(tv, dv) if pd.notna(tv) and pd.notna(dv) else None
           for tv, dv in zip(t, df)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def _less_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [one_sided_p(tv, dv, "less") if pd.notna(tv) and pd.notna(dv) else None
           for tv, dv in zip(t, df)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def _greater_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [one_sided_p(tv, dv, "greater") if pd.notna(tv) and pd.notna(dv) else None
           for tv, dv in zip(t, df)]
    return pd.Series(out, dtype="float64")


def student_t_p_value(t: Column, df: Column, alternative: str = "two-sided") -> Column:
    """Column of t-test p-values: 'two-sided', 'less' or 'greater'."""
    udfs = {"two-sided": _two_sided_p_udf, "less": _less_p_udf, "greater": _greater_p_udf}
    if alternative not in udfs:
        raise ValueError(f"alternative must be one of {sorted(udfs)}")
    return udfs[alternative](t, df)


__all__ = ["regularized_incomplete_beta", "two_sided_p", "one_sided_p",
           "student_t_p_value"]
