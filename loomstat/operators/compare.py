"""Compare two results of the same kind."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_values(old: DataFrame, new: DataFrame, keys: Sequence[str], value: str, tolerance: float = 0.0) -> DataFrame:
    """Keys that only one result has, or whose values differ by more than ``tolerance``: (*keys, old_<value>, new_<value>).

    The value of a result without the key is null.  Each result has one row per
    key, and no key is null.  Swapping the results only swaps the two value columns.
    """
    names = [f"old_{value}", f"new_{value}"]
    sides = [df.select(*keys, F.col(value).alias(name)) for df, name in zip((old, new), names)]
    before, after = F.col(names[0]), F.col(names[1])
    far = F.coalesce(F.abs(before - after) > F.lit(tolerance), F.lit(True))
    return sides[0].join(sides[1], list(keys), "full").where(~before.eqNullSafe(after) & far)
