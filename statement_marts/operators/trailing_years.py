"""Single quarters and trailing years from income reported as running totals.

Banks report income since 1 January, so a first quarter's return looks four
times lower than a fourth quarter's. Twelve months of income compare between
any two quarters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statement_marts.functions.ratios import safe_ratio

INCOME = ["PNB", "NetResults", "OperatingExpenses"]


def trailing_year_returns(scorecard: DataFrame) -> DataFrame:
    """Income of the quarter and of the last four quarters, and the returns on
    the latter, per row of a bank scorecard.

    Earlier totals come from the same bank and account type, exactly one to four
    calendar quarters before (the latest date of such a quarter). Without them
    the result is NULL: gaps are not bridged.
    """
    quarters = Window.partitionBy("Bank", "Account").orderBy(F.year("Date") * 4 + F.quarter("Date"))
    n = F.quarter("Date")

    def earlier(x: str, k: int) -> Column:
        return F.max_by(x, "Date").over(quarters.rangeBetween(-k, -k))

    amounts = {}
    for x in INCOME:
        last_december = F.when(n == 1, earlier(x, 1)).when(n == 2, earlier(x, 2)).when(n == 3, earlier(x, 3))
        amounts[f"{x}Quarter"] = F.when(n == 1, F.col(x)).otherwise(F.col(x) - earlier(x, 1))
        amounts[f"{x}Year"] = F.when(n == 4, F.col(x)).otherwise(F.col(x) + last_december - earlier(x, 4))
    returns = {
        "ROAYear": safe_ratio("NetResultsYear", "TotalAssets"), "ROEYear": safe_ratio("NetResultsYear", "Equity"),
        "CosttoIncomeYear": safe_ratio("OperatingExpensesYear", "PNBYear"),
    }
    return scorecard.withColumns(amounts).withColumns(returns).select("Bank", "Date", "Account", *amounts, *returns)
