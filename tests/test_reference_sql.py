"""Every job that has reference SQL returns exactly what that SQL returns,
on a regular table set and on the one with nulls, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from deskmetrics import jobs
from deskmetrics.plans import reference_sql, reference_sql_names
from tests.helpers import assert_same_rows, duck_connection, duck_result, spark_result

NAMES = [n for n in reference_sql_names() if hasattr(jobs, n)]
# Reports whose rows come sorted on their first column, NULLs last.
SORTED_ON_FIRST = {"daily_volume", "hourly_profile", "hourly_profile_full"}
SLOT_ORDER = {"07-14": 1, "15-22": 2, "23-06": 3, None: 4}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, table_set):
    tables = os.path.join(data_root, table_set)
    expected = duck_result(duck_connection(tables), reference_sql(name))
    actual = spark_result(getattr(jobs, name)(spark, tables))
    assert_same_rows(actual, expected)
    firsts = [r[0] for r in actual[1]]
    if name in SORTED_ON_FIRST:
        keys = [(v is None, v) for v in firsts]
        assert keys == sorted(keys, key=lambda k: (k[0], k[1] if k[1] is not None else 0))
    if name.startswith("shift_load_forecast"):
        ranks = [SLOT_ORDER[v] for v in firsts]
        assert ranks == sorted(ranks)
