"""The written reports: each equals the report run by itself, and readers always
get the run that was committed last."""

from __future__ import annotations

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from deskmetrics import jobs
from deskmetrics.plans import bundle, counts
from deskmetrics.sources.tables import read_excluded_moderators, read_tickets
from deskmetrics.storage import OwnFolders, create_once
from tests.helpers import assert_same_rows, spark_result


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def written(spark, odd):
    """Two runs: first over half of the tickets, then over all of them."""
    out = tempfile.mkdtemp(prefix="deskmetrics-bundle-")
    tickets, excluded = read_tickets(spark, odd), read_excluded_moderators(spark, odd)
    bundle.write_report_bundle(tickets.where("id_request % 2 = 0"), excluded, out)
    manifest = bundle.write_report_bundle(tickets, excluded, out)
    return out, manifest


@pytest.mark.parametrize("name", bundle.REPORTS)
def test_each_written_report_equals_its_job(spark, odd, written, name):
    got = bundle.read_report(spark, written[0], name)
    assert_same_rows(spark_result(got), spark_result(getattr(jobs, name)(spark, odd)))


def test_the_manifest_is_that_of_the_last_commit(spark, written):
    out, manifest = written
    assert_same_rows(spark_result(bundle.current_manifest(spark, out)), spark_result(manifest), ordered=True)
    assert [r["number"] for r in bundle.commits(spark, out).orderBy("number").collect()] == [1, 2]
    first, second = (r["path"] for r in bundle.commits(spark, out).orderBy("number").collect())
    assert bundle.superseded_runs(spark, out, keep=1) == [first]
    assert bundle.superseded_runs(spark, out) == []
    assert os.path.isdir(first) and os.path.isdir(second)


def test_one_of_many_writers_gets_a_number(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="deskmetrics-commit-"), "commits", "1.json")
    with ThreadPoolExecutor(16) as pool:
        won = list(pool.map(lambda i: create_once(spark, path, str(i)), range(64)))
    assert won.count(True) == 1
    with open(path, encoding="utf-8") as file:
        assert file.read() == str(won.index(True))


def test_a_writer_removes_only_its_own_older_folders(spark):
    root = tempfile.mkdtemp(prefix="deskmetrics-own-")
    paths = [os.path.join(root, name) for name in ("other", "a", "b", "c")]
    for path in paths:
        os.makedirs(os.path.join(path, "data"))
    own = OwnFolders(spark, keep=2)
    for path in [*paths[1:], paths[3]]:
        own.add(path)
    assert [os.path.isdir(p) for p in paths] == [True, False, True, True]


def test_counts_of_two_halves_add_up(spark, odd):
    tickets = read_tickets(spark, odd)
    whole = counts.count_tickets(tickets).tables()
    halves = [counts.count_tickets(tickets.where(f"pmod(id_request, 2) = {k}")).tables() for k in (0, 1)]
    added = counts.added_up(counts.DeskCounts(**{n: halves[0][n].union(halves[1][n]) for n in whole}))
    for name, table in added.tables().items():
        assert_same_rows(spark_result(table), spark_result(whole[name]))
