"""Exact, interpolated quantiles that stay distributed for very large groups.

``F.percentile`` keeps every distinct value of a group in one task's memory.
A single moderator, channel or team can hold a third of all tickets, so that
does not scale. Here only counts are sorted and joined, never the rows:

1. Count the rows of each (group, value). The count combines map-side and is
   spread by value as well as by group, so a hot group fills no single task.
2. Add the counts up per bucket of ``2 ** bucket_bits`` values. A running sum
   over a group's buckets tells which of them hold the wanted ranks.
3. Join the counts to those buckets (two per quantile at most) and find the
   values at the wanted ranks with a running sum inside each bucket.

Several series over the same value, such as all waits and the waits in working
hours, are counted side by side in the same pass. Values are whole numbers
(microseconds here, so a default bucket spans 17 seconds); a quantile
interpolates linearly at zero-based rank ``p * (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.operators.joins import join_null_safe

BUCKET_BITS = 24


def _position(n: Column, p: float) -> Column:
    """Zero-based, possibly fractional rank of quantile ``p`` among ``n`` values."""
    return (n - 1).cast("double") * F.lit(float(p))


def series_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    series: Mapping[str, tuple[Column | None, Mapping[str, float]]],
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Per group of ``keys``: for every series ``s``, given as an optional row
    condition and its named probabilities, ``s_n`` (non-NULL values) and one
    double ``s_<name>`` per probability, NULL when the series has no values.

    Groups without any value in any series are absent. Keys may be NULL; NULL
    keys form groups of their own.
    """
    counts = (
        df.withColumn("_v", F.col(value).cast("bigint"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(*[F.count_if(F.lit(True) if cond is None else cond).alias(s) for s, (cond, _) in series.items()])
    )
    return counted_quantiles(counts, keys, "_v", {s: probs for s, (_, probs) in series.items()}, bucket_bits)


def counted_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    series: Mapping[str, Mapping[str, float]],
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """As ``series_quantiles``, from rows counted before: ``counts`` has each whole
    ``value`` of a group once, and a column per series with how often it occurs."""
    keys = list(keys)
    counts = counts.where(F.col(value).isNotNull()).select(
        *keys,
        F.col(value).alias("_v"),
        F.shiftright(value, bucket_bits).alias("_b"),
        *[F.col(s).alias(f"{s}_c") for s in series],
    )

    group = Window.partitionBy(*keys)
    so_far = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = counts.groupBy(*keys, "_b").agg(*[F.sum(f"{s}_c").alias(f"{s}_c") for s in series]).select(
        *keys,
        "_b",
        *[F.sum(f"{s}_c").over(group).alias(f"{s}_n") for s in series],
        *[F.sum(f"{s}_c").over(so_far).alias(f"{s}_end") for s in series],
        *[(F.sum(f"{s}_c").over(so_far) - F.col(f"{s}_c")).alias(f"{s}_start") for s in series],
    )

    def holds(s: str, rank: Column) -> Column:
        return (rank >= F.col(f"{s}_start")) & (rank < F.col(f"{s}_end"))

    wanted = [
        holds(s, edge(_position(F.col(f"{s}_n"), p)))
        for s, probs in series.items()
        for p in probs.values()
        for edge in (F.floor, F.ceil)
    ]
    chosen = buckets.where(reduce(Column.__or__, wanted)).drop(*[f"{s}_end" for s in series])

    inside = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = join_null_safe(counts, chosen, [*keys, "_b"])
    for s in series:
        values = values.withColumn(f"{s}_end", F.col(f"{s}_start") + F.sum(f"{s}_c").over(inside))
    values = values.withColumns({f"{s}_start": F.col(f"{s}_end") - F.col(f"{s}_c") for s in series})

    found, results = [], []
    for s, probs in series.items():
        found.append(F.max(f"{s}_n").alias(f"{s}_n"))
        results.append(F.col(f"{s}_n"))
        for name, p in probs.items():
            position = _position(F.col(f"{s}_n"), p)
            below, above = f"{s}_{name}_below", f"{s}_{name}_above"
            found.append(F.max(F.when(holds(s, F.floor(position)), F.col("_v"))).alias(below))
            found.append(F.max(F.when(holds(s, F.ceil(position)), F.col("_v"))).alias(above))
            share = position - F.floor(position)
            results.append((F.col(below) + share * (F.col(above) - F.col(below))).alias(f"{s}_{name}"))
    return values.groupBy(*keys).agg(*found).select(*keys, *results)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float], bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-NULL values) and one column per entry
    of ``probs`` holding the interpolated quantile, as a double. Groups without
    any non-NULL value are absent; NULL keys form groups of their own."""
    found = series_quantiles(df, keys, value, {"all": (None, probs)}, bucket_bits)
    return found.select(*keys, F.col("all_n").alias("n"), *[F.col(f"all_{name}").alias(name) for name in probs])


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    return exact_quantiles(df, keys, value, {name: 0.5})
