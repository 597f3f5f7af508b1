"""Every metric of a bank in one row, from figures as printed.

Reports restate each other: a date stands in several of them, and a workbook
may be delivered again. Each figure counts once here, as last delivered, so a
repeated delivery changes nothing, and a metric without figures stays NULL
instead of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statement_marts.functions.ratios import safe_ratio
from statement_marts.functions.text import entity_folder, report_name_parts
from statement_marts.operators.growth import with_calendar_growth
from statement_marts.operators.metrics import METRIC_SUMS

KEY = ["Bank", "Date", "Account"]
SCORECARD_COLUMNS = [
    *KEY, "PNB", "NetResults", "OperatingExpenses", "NetMargin", "CosttoIncome", "TotalAssets", "TotalLiabilities", "Equity",
    "ROA", "ROE", "Leverage", "EquityRatio", "LoansToDeposits", "PNBGrowthYoY", "PNBGrowthQoQ", "NetResultsGrowthYoY",
    "NetResultsGrowthQoQ", "TotalAssetsGrowthYoY", "TotalAssetsGrowthQoQ",
]


def counted_figures(figures: DataFrame, report_files: DataFrame) -> DataFrame:
    """One figure per bank, entity, sheet, indicator and date: that of the file
    received last, and in that file the current one before the comparative.
    figures are printed_figures; files not named after a quarter don't count."""
    name = report_name_parts("file_name")
    files = report_files.where(name["matches"]).select(
        "file_id", "received_at", name["bank"].alias("Bank"), entity_folder("path").alias("entity"))
    newest = F.struct("received_at", "file_id", "is_current")
    return figures.join(files, "file_id").groupBy("Bank", "entity", "sheet", "indicator", F.col("date").alias("Date")).agg(
        F.max_by("value", newest).alias("value"))


def bank_scorecard(figures: DataFrame, report_files: DataFrame) -> DataFrame:
    """Amounts, ratios and calendar growth per bank, date and account type.

    Loans to deposits takes customers only. A sheet is consolidated if its name
    says so in any letter case.
    """
    def total(*indicators: str) -> F.Column:
        return F.sum(F.when(F.col("indicator").isin(*indicators), F.col("value")))

    amounts = {name: F.abs(total(*indicators)) if absolute else total(*indicators) for name, indicators, absolute in METRIC_SUMS}
    amounts |= {"Loans": total("CustomersLoans"), "Deposits": total("CustomersCredit")}
    account = F.when(F.lower("sheet").contains("consolidated"), "Consolidated").otherwise("Normal")
    sums = counted_figures(figures, report_files).groupBy("Bank", "Date", account.alias("Account")).agg(
        *[column.alias(name) for name, column in amounts.items()])
    ratios = {
        "NetMargin": ("NetResults", "PNB"), "CosttoIncome": ("OperatingExpenses", "PNB"), "ROA": ("NetResults", "TotalAssets"),
        "ROE": ("NetResults", "Equity"), "Leverage": ("TotalAssets", "Equity"), "EquityRatio": ("Equity", "TotalAssets"),
        "LoansToDeposits": ("Loans", "Deposits"),
    }
    dated = sums.withColumns({"Year": F.year("Date"), "Quarter": F.quarter("Date")})
    grown = with_calendar_growth(dated, ["PNB", "NetResults", "TotalAssets"])
    return grown.withColumns({name: safe_ratio(*parts) for name, parts in ratios.items()}).select(*SCORECARD_COLUMNS)
