"""Reusable DataFrame operators that Spark has no single built-in for."""

from deskmetrics.operators.joins import join_null_safe
from deskmetrics.operators.quantiles import exact_median, exact_quantiles

__all__ = ["exact_median", "exact_quantiles", "join_null_safe"]
