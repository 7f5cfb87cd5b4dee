"""Statistical helpers for the few scalar steps Spark SQL has no function
for. They run on already-aggregated rows (one row per fitted line or
correlation), never on base rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


# Points and weights for integrals from 0 to infinity: with x = exp(pi/2 sinh s)
# the integrand dies off at both ends so fast that evenly spaced s suffice.
_S = np.arange(-5.5, 5.5, 1 / 64)
_X = np.exp(np.pi / 2 * np.sinh(_S))
_WEIGHT = _X * np.cosh(_S)


def _area_beyond(t: float, dof: float) -> float:
    """Area under Student's density beyond ``t``, up to a constant factor."""
    return float(np.sum(np.exp(-(dof + 1) / 2 * np.log1p((t + _X) ** 2 / dof)) * _WEIGHT))


def t_two_sided_p(t: float | None, dof: float | None) -> float | None:
    """Two-sided tail probability of Student's t with ``dof`` degrees of
    freedom: the share of the density's area that lies beyond ``t``."""
    if t is None or dof is None or dof <= 0 or (isinstance(t, float) and math.isnan(t)):
        return None
    if math.isinf(t):
        return 0.0
    return _area_beyond(abs(t), dof) / _area_beyond(0.0, dof)


@pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([
        t_two_sided_p(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
        for a, b in zip(t, dof)
    ], dtype="float64")


def t_test_p_value(t: Column, dof: Column) -> Column:
    """Column form of :func:`t_two_sided_p` (an Arrow-batched pandas UDF)."""
    return _t_p_udf(t.cast("double"), dof.cast("double"))


def pearson_r(x: str, y: str) -> Column:
    """Pearson correlation that is null (not an error) when either side is
    constant or fewer than two pairs exist. Rounding never takes it beyond
    -1 and 1."""
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def ls_slope(x: str, y: str) -> Column:
    """Least-squares slope of ``y`` on ``x``; null for constant ``x`` or
    fewer than two points."""
    return F.try_divide(F.covar_samp(x, y), F.var_samp(x))
