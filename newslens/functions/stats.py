"""Student-t tail probabilities, for the significance of correlations.

Spark SQL has no t distribution, so the two-sided p-value is computed by a
small vectorised helper applied to the one-row result of a correlation: the
regularised incomplete beta function, evaluated by its continued fraction.
"""

from __future__ import annotations

import math
import sys
from itertools import count

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these helpers to Python workers by value, so executors need no
# installed copy of this package to evaluate the p-value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_TINY = 1e-300
#: From so many degrees of freedom on, a normal approximation is exact to double precision.
_MANY = 1e6


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in count(1):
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
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided(t: float | None, dof: float | None) -> float | None:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or dof <= 0 or math.isnan(t) or math.isnan(dof):
        return None
    if math.isinf(t):
        return 0.0
    if dof > _MANY:
        # Wallace's transformation; the beta function would lose digits here
        z = (8 * dof + 1) / (8 * dof + 3) * math.sqrt(dof * math.log1p(t * t / dof))
        return math.erfc(z / math.sqrt(2))
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def _t_two_sided_batch(t: pd.Series, dof: pd.Series) -> pd.Series:
    values = [
        t_two_sided(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
        for a, b in zip(t, dof)
    ]
    return pd.Series(values, dtype="float64")


def t_p_value(t: Column, dof: Column) -> Column:
    """Two-sided Student-t p-value as a column (NULL when ``t`` is NULL)."""
    udf = F.pandas_udf(_t_two_sided_batch, T.DoubleType())
    return F.when(t.isNotNull() & (dof > 0), udf(t, dof.cast("double")))
