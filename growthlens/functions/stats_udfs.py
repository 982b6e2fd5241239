"""Arrow-batched pandas UDFs over the distribution functions.

They run only on aggregated rows (one per experiment or uploaded file), after Spark has
reduced the assignments to sufficient statistics, so the Python boundary carries a few
rows whatever the size of the input.  NaN results come back as NULL.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

import growthlens
from growthlens.functions import distributions as D

# Ship the package's code with the UDFs, so Python workers need not have it installed.
cloudpickle.register_pickle_by_value(growthlens)


@F.pandas_udf(T.DoubleType())
def _chi2_sf_1df(x: pd.Series) -> pd.Series:
    return pd.Series(D.chi2_sf_1df(x.to_numpy(dtype=float, na_value=float("nan"))))


@F.pandas_udf(T.DoubleType())
def _t_two_sided_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(D.t_two_sided_p(t.to_numpy(dtype=float, na_value=float("nan")),
                                     dof.to_numpy(dtype=float, na_value=float("nan"))))


@F.pandas_udf(T.DoubleType())
def _t_ppf(p: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(D.t_ppf(p.to_numpy(dtype=float, na_value=float("nan")),
                             dof.to_numpy(dtype=float, na_value=float("nan"))))


@F.pandas_udf(T.DoubleType())
def _norm_ppf(p: pd.Series) -> pd.Series:
    return pd.Series(D.norm_ppf(p.to_numpy(dtype=float, na_value=float("nan"))))


@F.pandas_udf(T.DoubleType())
def _ttest_power(effect: pd.Series, n1: pd.Series, n2: pd.Series, alpha: pd.Series) -> pd.Series:
    nan = float("nan")
    return pd.Series(D.ttest_power(effect.to_numpy(dtype=float, na_value=nan), n1.to_numpy(dtype=float, na_value=nan),
                                   n2.to_numpy(dtype=float, na_value=nan), alpha.to_numpy(dtype=float, na_value=nan)))


@F.pandas_udf(T.DoubleType())
def _ttest_mde(n1: pd.Series, n2: pd.Series, alpha: pd.Series) -> pd.Series:
    nan = float("nan")
    return pd.Series(D.ttest_mde(n1.to_numpy(dtype=float, na_value=nan), n2.to_numpy(dtype=float, na_value=nan),
                                 alpha.to_numpy(dtype=float, na_value=nan)))


def _null_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def chi2_sf_1df(x) -> Column:
    return _null_nan(_chi2_sf_1df(x))


def t_two_sided_p(t, dof) -> Column:
    return _null_nan(_t_two_sided_p(t, dof))


def t_ppf(p, dof) -> Column:
    return _null_nan(_t_ppf(p, dof))


def norm_ppf(p) -> Column:
    return _null_nan(_norm_ppf(p))


def ttest_power(effect, n1, n2, alpha) -> Column:
    return _null_nan(_ttest_power(effect, n1, n2, alpha))


def ttest_mde(n1, n2, alpha) -> Column:
    return _null_nan(_ttest_mde(n1, n2, alpha))
