"""Join helpers for keys that may be NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` treating NULL as an ordinary key value.

    The right side's copies of the keys are dropped, so the result has one
    column per key, as with ``left.join(right, keys)``.
    """
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"__rk{i}")
    cond = [F.col(k).eqNullSafe(F.col(f"__rk{i}")) for i, k in enumerate(keys)]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__rk{i}" for i in range(len(keys))])
