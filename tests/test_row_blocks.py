"""Cells gathered by blocks of rows. All files and cells are made up for the test."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from statement_marts.operators.tokens import flatten_cells, identical_workbooks

CELLS = "file_id long, sheet string, row int, col int, kind string, text string"


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cells_are_not_shuffled_to_find_their_sheets(spark, no_broadcast):
    cells = spark.createDataFrame([(f, s, r, 0, "s", f"{s}{r}") for f in (1, 2) for s in "AB" for r in (0, 1, 5)], CELLS)
    sheets = spark.createDataFrame([(1, "B", "one.xlsx"), (3, "A", "three.xlsx")], "file_id long, sheet string, file_name string")
    found = flatten_cells(cells, rows_per_block=2, sheets=sheets)
    assert sorted((r.file_id, r.file_name, r.sheet, r.pos, r.token) for r in found.collect()) == [
        (1, "one.xlsx", "B", 0, "B0"), (1, "one.xlsx", "B", 1, "B1"), (1, "one.xlsx", "B", 2, "B5")]
    by_sheet = r"hashpartitioning\(file_id#\d+L, sheet#\d+, \d+\)[^\n]*\n(?:[^\n]*(?:Project|Filter)[^\n]*\n)*[^\n]*Scan[^\n]*text#"
    assert not re.search(by_sheet, executed(found))


def test_workbooks_are_compared_by_blocks_of_rows(spark, no_broadcast):
    def book(file_id: int, last: str | None, rows: tuple[int, ...] = (0, 1, 9000)) -> list[tuple]:
        return [(file_id, "A", r, 0, "s", "x") for r in rows] + [(file_id, "A", 9001, 0, "s", last)]

    cells = spark.createDataFrame(
        book(1, None) + book(2, None) + book(2, None)  # every cell of file 2 comes twice
        + book(3, "") + book(4, "y") + book(5, "y") + book(6, "y", (0, 2, 9000)), CELLS)
    files = spark.createDataFrame([(i, f"{i}.xlsx", dt.datetime(2025, 1, 10 - i)) for i in range(1, 8)], "file_id long, file_name string, received_at timestamp_ntz")
    found = identical_workbooks(files, cells)
    assert sorted((r.file_id, r.original, r.is_original) for r in found.collect()) == [
        (1, 2, False), (2, 2, True), (4, 5, False), (5, 5, True)]
    assert not re.search(r"hashpartitioning\([^\n]*(row|text)#", executed(found))
