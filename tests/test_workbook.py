"""Workbook cell parsing: header mapping by name, both date systems, text
times, ids stored as text, junk cells and the second sheet."""

from __future__ import annotations

from datetime import datetime

from deskmetrics.sources.tables import SHEET_CELL_SCHEMA
from deskmetrics.sources.workbook import skip_leading_rows, workbook_rows


def cells_of(spark, file_name, rows, date1904=False, sheet=0):
    """rows: {row_num: {col_ref: (cell_type, value)}}."""
    out = []
    for r, cols in rows.items():
        for c, (t, v) in cols.items():
            out.append((file_name, "Sheet1", sheet, r, c, t, v, date1904))
    return out


def test_headers_by_name_dates_and_quarantine(spark):
    header = {"A": ("s", " Moderator "), "B": ("s", "ID_REQUEST"), "C": ("s", "start_time"), "D": ("s", "team"), "E": ("s", "коментар")}
    a = cells_of(spark, "a.xlsx", {
        1: header,
        2: {"A": ("n", "117"), "B": ("s", " 42"), "C": ("n", "44155.5"), "D": ("inlineStr", "retail")},
        3: {"A": ("n", "118"), "B": ("n", "43"), "C": ("s", "27.11.2020 12:52"), "D": ("s", "Retail")},
        4: {"A": ("n", "119"), "B": ("n", "44"), "C": ("s", "н/д")},
        5: {"A": ("n", "120"), "C": ("n", "44155.25")},
        6: {"E": ("s", "a comment only")},
        8: {"A": ("n", "121.5"), "B": ("n", "45")},
        9: {"B": ("n", "46"), "C": ("e", "#VALUE!")},
    })
    b = cells_of(spark, "b.xlsx", {1: {"A": ("s", "start_time"), "B": ("s", "id_request")},
                                    2: {"A": ("n", "0.5"), "B": ("n", "42")}}, date1904=True)
    notes = cells_of(spark, "a.xlsx", {1: {"A": ("s", "id_request")}, 2: {"A": ("n", "999")}}, sheet=1)
    df = spark.createDataFrame(a + b + notes, SHEET_CELL_SCHEMA)
    good, bad = workbook_rows(df)
    got = {(r["source_file"], r["row_num"]): r for r in good.collect()}
    assert set(got) == {("a.xlsx", 2), ("a.xlsx", 3), ("b.xlsx", 2)}
    assert (got[("a.xlsx", 2)]["id_request"], got[("a.xlsx", 2)]["moderator"]) == (42, 117)
    assert got[("a.xlsx", 2)]["start_time"] == datetime(2020, 11, 20, 12, 0)
    assert got[("a.xlsx", 3)]["start_time"] == datetime(2020, 11, 27, 12, 52)
    assert got[("a.xlsx", 3)]["team"] == "Retail"
    assert got[("b.xlsx", 2)]["start_time"] == datetime(1904, 1, 1, 12, 0)
    assert got[("a.xlsx", 2)]["request_time"] is None
    reasons = {r["row_num"]: r["reason"] for r in bad.collect()}
    assert reasons == {4: "start_time", 5: "missing id_request", 8: "moderator", 9: "start_time"}


def test_serial_dates_round_to_the_millisecond(spark):
    down = repr(44155 + 1234.4 / 86_400_000)
    up = repr(44155 + 1234.6 / 86_400_000)
    rows = cells_of(spark, "c.xlsx", {1: {"A": ("s", "id_request"), "B": ("s", "finish_time")},
                                      2: {"A": ("n", "1"), "B": ("n", down)},
                                      3: {"A": ("n", "2"), "B": ("n", up)}})
    good, _ = workbook_rows(spark.createDataFrame(rows, SHEET_CELL_SCHEMA))
    got = {r["id_request"]: r["finish_time"] for r in good.collect()}
    assert got == {1: datetime(2020, 11, 20, 0, 0, 1, 234000), 2: datetime(2020, 11, 20, 0, 0, 1, 235000)}


def test_skip_leading_rows_per_file(spark):
    rows = [("f1", r, r, None, None, None, None, None) for r in range(2, 10)]
    rows += [("f2", r, r, None, None, None, None, None) for r in (3, 7, 11)]
    df = spark.createDataFrame(rows, "source_file string, row_num int, id_request bigint, moderator bigint, team string, "
                               "request_time timestamp_ntz, start_time timestamp_ntz, finish_time timestamp_ntz")
    kept = sorted((r["source_file"], r["row_num"]) for r in skip_leading_rows(df, 5).collect())
    assert kept == [("f1", 7), ("f1", 8), ("f1", 9)]
