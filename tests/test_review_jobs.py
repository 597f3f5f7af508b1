"""Lineage, scorecard, changes between deliveries and draft rules. All names
and amounts are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from compare import assert_same, rows_of, spark_rows
from statement_marts import reference_sql
from statement_marts.operators.resubmissions import resubmission_changes
from statement_marts.operators.scorecard import bank_scorecard
from statement_marts.plans import inbox_jobs, review_jobs
from statement_marts.sources.tables import REPORT_FILES_SCHEMA, RULE_ENTRIES_SCHEMA, SHEET_CELLS_SCHEMA


def write_tables(spark, folder, files: list[tuple], cells: list[tuple], rules: dict[str, dict]) -> str:
    """files are (file_id, file_name, entity, day of arrival), cells (file_id,
    sheet, row, col, text), rules a specification for each report name."""
    sheets = {f: sorted({c[1] for c in cells if c[0] == f}) for f, *_ in files}
    listed = [(f, 1, f"/in/batch=1/{entity and f'entity={entity}/'}{name}", name, dt.datetime(2025, 5, day), 9, sheets[f]) for f, name, entity, day in files]
    spark.createDataFrame(listed, REPORT_FILES_SCHEMA).write.parquet(f"{folder}/report_files.parquet")
    spark.createDataFrame([(f, s, r, c, "s", t) for f, s, r, c, t in cells], SHEET_CELLS_SCHEMA).write.parquet(f"{folder}/sheet_cells.parquet")
    entries = [(i, name[:3], name, json.dumps(spec)) for i, (name, spec) in enumerate(rules.items())]
    spark.createDataFrame(entries, RULE_ENTRIES_SCHEMA).write.parquet(f"{folder}/rule_entries.parquet")
    return str(folder)


def grid(file_id: int, sheet: str, *lines: str) -> list[tuple]:
    """Cells of a sheet; '|' parts a line's columns and a blank one is absent."""
    return [(file_id, sheet, r, c, text) for r, line in enumerate(lines) for c, text in enumerate(line.split("|")) if text]


SPEC = {"Assets": {"rows to extract": ["Total", "Loans"], "standardization": {"Total": "TotalAssets", "Loans": "CustomersLoans"}}}


def test_each_fact_names_its_cell(spark, tmp_path):
    cells = grid(1, "Assets", "ASSETS||2025-03-31|2024-12-31", "Loans|4|(70)|60", "Total||1,000")
    folder = write_tables(spark, tmp_path, [(1, "NorQ12025.xlsx", "", 1)], cells, {"NorQ12025.xlsx": SPEC})
    rows = review_jobs.run_fact_lineage(spark, folder).orderBy("seq", "slot").collect()
    found = [(r.IndicatorName, str(r.Date), r.IndicatorValue, r.text, r.label_row, r.value_row, r.value_col, r.misplaced, r.lost) for r in rows]
    assert found == [
        ("CustomersLoans", "2025-03-31", 4.0, "4", 1, 1, 1, True, False),  # a note reference
        ("CustomersLoans", "2024-12-31", 0.0, "(70)", 1, 1, 2, True, True),  # the other date's amount
        ("TotalAssets", "2025-03-31", 0.0, "1,000", 2, 2, 2, False, True),
        ("TotalAssets", "2024-12-31", 0.0, "0", 2, None, None, True, False),  # no amount is left
    ]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_lineage_has_the_facts_of_a_load(spark, folder, request):
    path = request.getfixturevalue(folder)
    traced = review_jobs.run_fact_lineage(spark, path).selectExpr("IndicatorName", "Date", "IndicatorValue", "sheet AS Type")
    loaded = inbox_jobs.run_reports_to_staging(spark, path).select("IndicatorName", "Date", "IndicatorValue", "Type")
    assert spark_rows(traced) == spark_rows(loaded)


def figures(spark, *rows: tuple):
    """Printed figures: file, sheet, indicator, whether current, date, value."""
    dated = [(f, s, i, c, dt.date.fromisoformat(d), float(v)) for f, s, i, c, d, v in rows]
    return spark.createDataFrame(dated, "file_id long, sheet string, indicator string, is_current boolean, date date, value double")


def test_scorecard_counts_each_figure_once(spark):
    def files(*rows: tuple):
        listed = [(i, 1, f"/in/batch=1/{entity and f'entity={entity}/'}{name}", name, dt.datetime(2025, 5, day), 9, []) for i, name, entity, day in rows]
        return spark.createDataFrame(listed, REPORT_FILES_SCHEMA)

    rows = [
        (1, "Assets", "TotalAssets", True, "2024-12-31", 500), (1, "Assets", "CustomersLoans", True, "2024-12-31", 90),
        (2, "Assets", "TotalAssets", True, "2025-03-31", 600), (2, "Assets", "TotalAssets", False, "2024-12-31", 480),  # restated
        (3, "Assets", "TotalAssets", True, "2025-03-31", 40),  # another entity adds to the bank's sum
        (2, "IncomeStatement", "NetIncome", True, "2025-03-31", 16), (2, "IncomeStatement", "OperatingExpenses", True, "2025-03-31", -5),
        (2, "CONSOLIDATED Assets", "Footnote", True, "2025-03-31", 1),
        (9, "Assets", "TotalAssets", True, "2025-03-31", 10**6),  # not named after a quarter
    ]
    delivered = [(1, "NorQ42024.xlsx", "", 1), (2, "NorQ12025.xlsx", "", 2), (3, "NorQ12025.xlsx", "b", 1), (9, "Nor.xlsx", "", 9)]
    card = {(str(r.Date), r.Account): r for r in bank_scorecard(figures(spark, *rows), files(*delivered)).collect()}
    assert sorted(card) == [("2024-12-31", "Normal"), ("2025-03-31", "Consolidated"), ("2025-03-31", "Normal")]
    old, new, note = (card[k] for k in [("2024-12-31", "Normal"), ("2025-03-31", "Normal"), ("2025-03-31", "Consolidated")])
    assert (old.TotalAssets, old.LoansToDeposits, old.NetResults, old.ROA) == (480.0, None, None, None)
    assert (new.TotalAssets, new.NetResults, new.OperatingExpenses, new.ROA, new.PNB, new.CosttoIncome) == (640.0, 16.0, 5.0, 0.025, None, None)
    assert (new.TotalAssetsGrowthQoQ, new.TotalAssetsGrowthYoY, new.NetResultsGrowthQoQ) == (round(160 / 480, 4), None, None)
    assert set(note[3:]) == {None}

    again = [*rows, *[(12, *r[1:]) for r in rows if r[0] == 2]]  # file 2 arrives once more
    assert spark_rows(bank_scorecard(figures(spark, *again), files(*delivered, (12, "NorQ12025.xlsx", "", 8)))) == spark_rows(
        bank_scorecard(figures(spark, *rows), files(*delivered)))


def test_changes_between_deliveries(spark, tmp_path):
    files = [(1, "NorQ12025.xlsx", "", 1), (5, "NorQ12025.xlsx", "", 2), (3, "NorQ12025.xlsx", "", 3), (4, "NorQ12025.xlsx", "b", 2), (6, "Nor.pdf", "", 1), (7, "Nor.pdf", "", 2)]
    first = grid(1, "Assets", "A|1|2", "B|3")
    cells = [*first, *first, *grid(5, "Assets", "A|1|20", "B| ", "C"), *grid(3, "Assets", "A|1|20", "B| ", "C"), (3, "Assets", 5, 5, None), *grid(7, "x", "1")]
    folder = write_tables(spark, tmp_path, files, cells, {})
    changes = review_jobs.run_resubmission_changes(spark, folder)
    assert spark_rows(changes) == rows_of([
        (5, 1, "Assets", 0, 2, "changed", "2", "20"), (5, 1, "Assets", 1, 1, "changed", "3", " "), (5, 1, "Assets", 2, 0, "added", None, "C")])
    assert_same(changes, folder, reference_sql.statement("resubmission_changes"))


def test_changes_match_the_statement_on_odd_rows(spark, odd):
    assert_same(review_jobs.run_resubmission_changes(spark, odd), odd, reference_sql.statement("resubmission_changes"))


def test_drafts_come_from_the_entry_before(spark, tmp_path):
    old = {"Assets": {"rows to extract": ["Everything"]}}
    files = [(1, "NorQ42024.xlsx", "", 1), (2, "NorQ22025.xlsx", "", 2), (3, "NorQ22025.xlsx", "b", 2), (4, "NewQ12025.xlsx", "", 3), (5, "~$NorQ22025.xlsx", "", 3), (6, "NorQ32024.xlsx", "", 3)]
    cells = [*grid(2, "Assets", "ASSETS|2025-06-30|2024-12-31", "- TOTAL|1|2"), *grid(3, "Other", "x")]
    rules = {"NorQ42024.xlsx": old, "NorQ12025.xlsx": SPEC, "NorQ32025.xlsx": old, "Nor XQ12025.xlsx": old}
    folder = write_tables(spark, tmp_path, files, cells, rules)
    drafts = {tuple(r) for r in review_jobs.run_draft_rule_entries(spark, folder).collect()}
    template = ("NorQ22025.xlsx", "NorQ12025.xlsx", "Assets")
    assert drafts == {
        (2, *template, "Total", "TotalAssets", True), (2, *template, "Loans", "CustomersLoans", False),
        (3, *template, "Total", "TotalAssets", False), (3, *template, "Loans", "CustomersLoans", False)}


def test_no_deliveries(spark):
    files, cells = spark.createDataFrame([], REPORT_FILES_SCHEMA), spark.createDataFrame([], SHEET_CELLS_SCHEMA)
    assert resubmission_changes(files, cells).collect() == []
    assert bank_scorecard(figures(spark, (1, "Assets", "TotalAssets", True, "2025-03-31", 1)).limit(0), files).collect() == []
