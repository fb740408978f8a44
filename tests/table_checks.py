"""Shared test helpers: the folder of test tables, and comparison with DuckDB results."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import Row


def data_dir(scale: str = "sf0.01") -> str:
    """The folder of test tables; TEST_DATA_DIR holds one per scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _canon(v):
    """Nested values (arrays of structs) as comparable text."""
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, (list, np.ndarray)):
        return "[" + ", ".join(_canon(x) for x in v) + "]"
    if isinstance(v, (tuple, Row)):
        return "(" + ", ".join(_canon(x) for x in v) + ")"
    if isinstance(v, dict):
        return "(" + ", ".join(_canon(x) for x in v.values()) + ")"
    if isinstance(v, float):
        return "null" if math.isnan(v) else repr(float(v))
    return "null" if v is None else repr(v)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object and any(isinstance(v, (list, tuple, np.ndarray, dict, Row)) for v in df[c]):
            df[c] = df[c].map(_canon)
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same multiset of rows; floats compared with a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    for c in a.columns:
        av, ev = a[c].tolist(), e[c].tolist()
        for i, (x, y) in enumerate(zip(av, ev)):
            if isinstance(x, float) or isinstance(y, float):
                if pd.isna(x) or pd.isna(y):
                    assert pd.isna(x) and pd.isna(y), (c, i, x, y)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)


def assert_matches_sql(df, duck, sql: str, rel: float = 1e-9) -> None:
    actual = df.toPandas()
    expected = duck.sql(sql).df()
    frames_equal(actual, expected, rel)


def final_plan(df) -> str:
    """The plan by which Spark ran ``df`` in the end, as text."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
