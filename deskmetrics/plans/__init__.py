"""The desk's analyses, as functions from DataFrames to DataFrames.

Reference SQL for a query, where its result can be stated in SQL, lives beside
the code as ``<query>.sql`` (DuckDB dialect, over tables registered under their
own names) and is loaded with ``reference_sql``. A file may embed another as a
subquery with the token ``@other_name@``.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_INCLUDE = re.compile(r"@([a-z_0-9]+)@")


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql(name: str) -> str:
    """The SQL text stating what query ``name`` returns, with embedded
    queries expanded."""

    def expand(text: str, seen: tuple[str, ...]) -> str:
        def sub(m: re.Match) -> str:
            inner = m.group(1)
            if inner in seen:
                raise ValueError(f"reference SQL includes itself: {' -> '.join(seen + (inner,))}")
            body = "\n".join(l for l in _read(inner).splitlines() if not l.lstrip().startswith("--"))
            return expand(body, seen + (inner,))

        return _INCLUDE.sub(sub, text)

    return expand(_read(name), (name,))


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
