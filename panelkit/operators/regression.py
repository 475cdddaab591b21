"""Ordinary least squares over a DataFrame of any size.

One aggregation pass does all the work on the executors: it gives the row
count, the means and the covariances of the regressors and the response.  Only
those (k + 1)^2 numbers reach the Spark driver, where the k x k normal equations
are solved on the regressors' own scales, so their units do not matter.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_DDL = "term string, coefficient double, std_error double, t_value double, n bigint, r2 double"

# A regressor is a combination of earlier ones if it takes their correlation matrix beyond this condition number.
MAX_CONDITION = 1e12
# Variation below this share of a regressor's mean is rounding.
ROUNDING = 1e-12


def least_squares(df: DataFrame, response: str, regressors: list[str]) -> DataFrame:
    """Fit ``response ~ 1 + regressors`` over the rows where all of them are present and finite.

    Returns one row per term (``intercept`` first): coefficient, its standard
    error and t value, the number of rows used and R^2.  A regressor without
    variation in the rows, or one that is an exact combination of earlier ones,
    gets NULL statistics and the others are fitted without it.
    """
    cols = [response, *regressors]
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    finite = reduce(lambda a, b: a & b, [~F.isnan(c) & (F.abs(F.col(c)) < float("inf")) for c in cols])
    rows = values.filter(finite)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    first = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[F.covar_pop(cols[i], cols[j]).alias(f"_s{i}_{j}") for i, j in pairs],
    ).first()
    n = int(first["_n"])
    means = np.array([first[f"_m{i}"] or 0.0 for i in range(len(cols))])
    cross = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        cross[i, j] = cross[j, i] = n * (first[f"_s{i}_{j}"] or 0.0)
    fit = solve_centred(cross, n, means)
    out = [("intercept", *fit[0], n, fit["r2"])]
    out += [(name, *fit.get(i, (None, None, None)), n, fit["r2"]) for i, name in enumerate(regressors, start=1)]
    return df.sparkSession.createDataFrame(out, RESULT_DDL)


def solve_centred(cross: np.ndarray, n: int, means: np.ndarray) -> dict:
    """Solve the normal equations from centred sums (index 0 the response, 1.. the regressors).

    Returns ``{index: (coefficient, std_error, t_value)}`` for the intercept (0)
    and each fitted regressor, and ``"r2"``.
    """
    keep: list[int] = []
    scale = np.sqrt(np.where(np.diag(cross) > 0, np.diag(cross), 1.0))
    related = cross / np.outer(scale, scale)
    for i in range(1, cross.shape[0]):
        trial = keep + [i]
        varies = cross[i, i] > n * (ROUNDING * means[i]) ** 2
        if varies and np.linalg.cond(related[np.ix_(trial, trial)]) < MAX_CONDITION:
            keep = trial
    dof = n - len(keep) - 1
    if dof <= 0:
        return {0: (None, None, None), "r2": None}
    syy = cross[0, 0]
    inv = np.linalg.inv(related[np.ix_(keep, keep)]) / np.outer(scale[keep], scale[keep]) if keep else np.zeros((0, 0))
    beta = inv @ cross[keep, 0] if keep else np.zeros(0)
    ssr = max(syy - float(beta @ cross[keep, 0]), 0.0) if keep else syy
    sigma2 = ssr / dof
    mx = means[keep] if keep else np.zeros(0)

    def stat(b: float, var: float) -> tuple:
        se = math.sqrt(max(float(var), 0.0))
        return (float(b), se, float(b) / se if se > 0 else None)

    out: dict = {"r2": float(1.0 - ssr / syy) if syy > 0 else None}
    for pos, i in enumerate(keep):
        out[i] = stat(float(beta[pos]), sigma2 * inv[pos, pos])
    out[0] = stat(float(means[0] - beta @ mx), sigma2 / n + sigma2 * float(mx @ inv @ mx))
    return out
