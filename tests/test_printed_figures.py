"""Figures read from their own line and date column, and restatements
between reports. All names and amounts are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from statement_marts.operators.printed import printed_amount, printed_figures, restated_comparatives
from statement_marts.plans import extraction as X
from statement_marts.plans.inbox_jobs import run_restated_comparatives
from statement_marts.sources.tables import REPORT_FILES_SCHEMA, RULE_ENTRIES_SCHEMA, SHEET_CELLS_SCHEMA

SHEET = "Assets"
RULES = {SHEET: {"rows to extract": ["Total", "Loans to customers"], "standardization": {"Total": "TA"}}}


def test_printed_amounts(spark):
    cases = {
        "1,200": 1200.0, "1 200": 1200.0, "1\u00a0200.5": 1200.5, "(5)": -5.0, "-5": -5.0, "- 5": -5.0, "-": 0.0, "0": 0.0,
        "-(5)": None, "(-5)": None, "(5": None, "+5": None, "n/a": None, "": None, "1.2.3": None, "--": None, "\u0665": None,
    }
    rows = spark.createDataFrame([(t, v) for t, v in cases.items()], "text string, expected double")
    assert {r.text: r.got for r in rows.select("text", printed_amount("text").alias("got")).collect()} == cases


def report(file_id: int, name: str, dates: tuple[str, str], lines: list[dict[int, str]], entity: str = "") -> tuple:
    """A report file and its cells; dates stand in columns 2 and 3."""
    file = (file_id, 1, f"/data/inbox/batch=1/{entity}{name}", name, dt.datetime(2025, 4, 20), 1, [SHEET])
    grid = [{0: "Balance sheet", 2: dates[0], 3: dates[1]}, *lines]
    return file, [(file_id, SHEET, r, c, text) for r, line in enumerate(grid) for c, text in line.items()]


def figures(spark, reports):
    files = spark.createDataFrame([f for f, _ in reports], REPORT_FILES_SCHEMA)
    rows = [dict(file_id=i, sheet=s, row=r, col=c, text=t) for _, cells in reports for i, s, r, c, t in cells]
    cells = spark.createDataFrame([tuple(row.get(n, "s") for n in SHEET_CELLS_SCHEMA.names) for row in rows + rows[:4]], SHEET_CELLS_SCHEMA)
    names = sorted({f[3] for f, _ in reports})
    rules = spark.createDataFrame([(i, n[:3], n, json.dumps(RULES)) for i, n in enumerate(names)], RULE_ENTRIES_SCHEMA)
    ex = X.extract(files, cells, rules)
    return files, printed_figures(ex.candidates, ex.placed, ex.headers)


NEW, OLD = ("31/03/2025", "31/12/2024"), ("31/12/2024", "31/12/2023")


def test_figures_come_from_the_line_and_date_column(spark):
    _, found = figures(spark, [report(1, "NordQ12025.xlsx", NEW, [
        {0: "Total"},  # no figures on this line: the next one counts
        {0: "Total", 1: "12", 2: "1,000", 3: "(900)"},  # column 1 refers to a note
        {0: "Loans to"}, {0: "customers", 1: "4", 3: "7"},  # wrapped label without a current figure
    ])])
    assert {(r.indicator, r.is_current, str(r.date), r.value) for r in found.collect()} == {
        ("TA", True, "2025-03-31", 1000.0), ("TA", False, "2024-12-31", -900.0), ("Loans to customers", False, "2024-12-31", 7.0)}


def test_restated_comparatives(spark):
    def total(a, b):
        return [{0: "Total", 2: a, 3: b}]

    files, found = figures(spark, [
        report(1, "NordQ42024.xlsx", OLD, total("900", "800")),
        report(2, "NordQ12025.xlsx", NEW, total("1000", "950")),  # restated
        report(3, "NordQ42024.xlsx", OLD, total("9 50", "800")),  # delivered again, same value in other print
        report(4, "SudQ42024.xlsx", OLD, total("1", "2"), "entity=a/"),
        report(5, "SudQ12025.xlsx", NEW, total("3", "4"), "entity=b/"),  # another entity
    ])
    rows = [tuple(r) for r in restated_comparatives(found, files).collect()]
    assert rows == [("Nord", SHEET, "TA", dt.date(2024, 12, 31), 1, 2, 900.0, 950.0)]


def test_cells_are_read_once_to_compare_figures(spark, small):
    read = run_restated_comparatives(spark, small).inputFiles()
    assert read and not [path for path in read if "sheet_cells" in path]
