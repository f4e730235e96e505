"""A short stand-in for whole records in comparisons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_digest(*columns: str) -> Column:
    """32 bytes that are equal for two rows if and only if all ``columns`` are,
    NULLs being equal: the SHA-256 of their texts, each led by its length."""

    def text(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(reduce(lambda a, b: F.concat(a, b), map(text, columns)), 256))
