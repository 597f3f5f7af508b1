"""Statement lines, sources of mart amounts and trailing years. All names and
amounts are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from statement_marts.operators import metrics
from statement_marts.operators.trailing_years import trailing_year_returns
from statement_marts.plans import inbox_jobs, review_jobs
from test_review_jobs import SPEC, grid, write_tables


def test_sheets_without_dates_have_no_lines(spark, tmp_path):
    cells = [*grid(1, "Assets", "ASSETS|Note|2025-03-31|2024-12-31", "Cash|3|1|2"), *grid(1, "Liabilities", "LIABILITIES|2025-03-31|soon", "Debt|1|2")]
    folder = write_tables(spark, tmp_path, [(1, "Nor.xlsx", "", 1)], cells, {})
    assert review_jobs.run_statement_lines(spark, folder).count() == 0


def test_lines_carry_their_labels(spark, tmp_path):
    lines = ["ASSETS||2025-03-31|2024-12-31", "Cash||1,000|(5)", "Loans and", "advances|4|70", "||9|-", "Heading", "", "Other||x|1.5", "Total||6||7"]
    folder = write_tables(spark, tmp_path, [(1, "Nor.xlsx", "", 1)], [*grid(1, "Assets", *lines), (1, "Assets", 1, 0, "Cash"), *grid(3, "Lost", *lines)], {})
    found = [(r.row, r.is_current, r.label, r.label_above, str(r.date), r.value) for r in review_jobs.run_statement_lines(spark, folder).collect()]
    assert sorted(found) == [
        (1, False, "Cash", None, "2024-12-31", -5.0), (1, True, "Cash", None, "2025-03-31", 1000.0),
        (3, True, "advances", "Loans and", "2025-03-31", 70.0),
        (4, False, None, None, "2024-12-31", 0.0), (4, True, None, None, "2025-03-31", 9.0),
        (7, False, "Other", None, "2024-12-31", 1.5), (8, True, "Total", None, "2025-03-31", 6.0)]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_lines_hold_every_printed_figure(spark, folder, request):
    path = request.getfixturevalue(folder)
    lines = review_jobs.run_statement_lines(spark, path)
    assert lines.count() == lines.select("file_id", "sheet", "row", "is_current").distinct().count()
    same = ["file_id", "sheet", "is_current", "date", "value"]
    printed = inbox_jobs.run_printed_figures(spark, path)
    assert printed.count() > 0 and printed.join(lines, same, "left_anti").count() == 0


def test_amounts_by_source(spark, tmp_path):
    old = grid(1, "Assets", "ASSETS|2024-12-31|2024-09-30", "Total|50|40")
    new = grid(2, "Assets", "ASSETS|2025-03-31|2024-12-31", "Total|60|51", "Loans|(7)|8")
    files = [(1, "NorQ42024.xlsx", "", 1), (2, "NorQ12025.xlsx", "", 2), (3, "NorQ12025.xlsx", "b", 3)]
    shifted = grid(3, "Assets", "ASSETS|2025-03-31|2024-12-31", "Total||5", "Loans|6|")
    folder = write_tables(spark, tmp_path, files, [*old, *new, *shifted], {"NorQ42024.xlsx": SPEC, "NorQ12025.xlsx": SPEC})
    found = {(r.IndicatorName, str(r.Date)): tuple(r)[4:] for r in review_jobs.run_mart_amount_sources(spark, folder).collect()}
    assert found == {  # staged, counted, repeated, misplaced, lost
        ("TotalAssets", "2024-09-30"): (40.0, 40.0, 0.0, 0.0, 0),
        ("TotalAssets", "2024-12-31"): (107.0, 51.0, 50.0, 6.0, 0),
        ("TotalAssets", "2025-03-31"): (65.0, 60.0, 0.0, 5.0, 0),
        ("CustomersLoans", "2025-03-31"): (0.0, 0.0, 0.0, 0.0, 1),
        ("CustomersLoans", "2024-12-31"): (8.0, 8.0, 0.0, 0.0, 0)}


def test_sources_add_up_to_the_metrics(spark, small):
    sources = review_jobs.run_mart_amount_sources(spark, small)
    assert sources.where("abs(staged - counted - repeated - misplaced) > 1e-9 * abs(staged)").count() == 0
    staged = sources.where("IndicatorName = 'TotalAssets'").select("Bank", "Date", "Account", "staged")
    loaded = metrics.intermediate_metrics(inbox_jobs.run_reports_to_staging(spark, small).where("IndicatorName = 'TotalAssets'"))
    assert spark_rows(staged) == spark_rows(loaded.select("Bank", "Date", "Account", "TotalAssets"))


def test_trailing_years(spark):
    def row(date: str, total: float | None, bank: str = "Nor"):
        return bank, dt.date.fromisoformat(date), "Normal", total and float(total), total and float(total), 10.0, 100.0, 50.0

    rows = [row("2023-12-31", 40), row("2023-03-31", 8), row("2024-03-31", 12), row("2024-06-30", 25), row("2024-12-31", None), row("2025-03-31", 9), row("2023-11-30", 1), row("2024-03-31", 3, "Sud")]
    card = spark.createDataFrame(rows, "Bank string, Date date, Account string, PNB double, NetResults double, OperatingExpenses double, TotalAssets double, Equity double")
    found = {(r.Bank, str(r.Date)): (r.PNBQuarter, r.PNBYear, r.ROAYear, r.ROEYear) for r in trailing_year_returns(card).collect()}
    assert found == {
        ("Nor", "2023-03-31"): (8.0, None, None, None), ("Nor", "2023-11-30"): (None, 1.0, 0.01, 0.02), ("Nor", "2023-12-31"): (None, 40.0, 0.4, 0.8),
        ("Nor", "2024-03-31"): (12.0, 44.0, 0.44, 0.88), ("Nor", "2024-06-30"): (13.0, None, None, None), ("Nor", "2024-12-31"): (None, None, None, None),
        ("Nor", "2025-03-31"): (9.0, None, None, None), ("Sud", "2024-03-31"): (3.0, None, None, None)}
    assert trailing_year_returns(card.where(F.lit(False))).count() == 0


def test_fourth_quarters_keep_their_ratios(spark, small):
    card = review_jobs.run_bank_scorecard(spark, small).where("quarter(Date) = 4").select("Bank", "Date", "Account", "ROA", "ROE", "CosttoIncome")
    years = review_jobs.run_trailing_year_returns(spark, small).where("quarter(Date) = 4").select("Bank", "Date", "Account", "ROAYear", "ROEYear", "CosttoIncomeYear")
    assert spark_rows(card) == spark_rows(years)
