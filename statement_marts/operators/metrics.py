"""Quarterly metrics per bank, statement date and account type.

Staged facts are long: one row per (indicator, date, bank, sheet). The
metrics are wide: one row per (Bank, Date, Account) with eight conditional
sums, computed in a single grouping (a partial aggregate before the shuffle
and a final one after it, so a bank holding many rows never lands whole in
one task).

The query is kept as one Spark SQL text so that the same definition serves
both as a DataFrame transformation and as a temporary view over a stored
table, which is evaluated afresh at each read and so sees later appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Metric name -> (indicator names summed into it, absolute value of the sum).
# A metric is 0, never NULL, when its group has no matching row.
METRIC_SUMS: list[tuple[str, tuple[str, ...], bool]] = [
    ("PNB", ("NetBankingIncome",), False),
    ("NetResults", ("NetIncome",), False),
    ("OperatingExpenses", ("OperatingExpenses",), True),
    ("TotalAssets", ("TotalAssets",), False),
    ("TotalLiabilities", ("TotalLiabilities",), False),
    ("Equity", ("PrivateEquity",), False),
    ("Loans", ("InstitutionsLoans", "CustomersLoans"), False),
    ("Deposits", ("InstitutionsCredit", "CustomersCredit"), False),
]

METRIC_NAMES = [name for name, _, _ in METRIC_SUMS]

METRICS_COLUMNS = ["Bank", "Date", "Year", "Quarter", *METRIC_NAMES, "Account"]

# Account type: consolidated statements carry the word in their sheet name.
ACCOUNT_SQL = "CASE WHEN contains(Type, 'Consolidated') THEN 'Consolidated' ELSE 'Normal' END"


def _sum_sql(name: str, indicators: tuple[str, ...], absolute: bool) -> str:
    names = ", ".join(f"'{n}'" for n in indicators)
    total = f"sum(CASE WHEN IndicatorName IN ({names}) THEN IndicatorValue ELSE 0.0D END)"
    return f"{'abs(' + total + ')' if absolute else total} AS {name}"


def metrics_sql(source: str) -> str:
    """Spark SQL computing the metrics from a relation named `source`."""
    sums = ",\n       ".join(_sum_sql(*m) for m in METRIC_SUMS)
    return (
        "SELECT Bank, Date, CAST(year(Date) AS INT) AS Year, "
        "CAST(quarter(Date) AS INT) AS Quarter,\n"
        f"       {sums},\n       Account\n"
        f"FROM (SELECT Bank, Date, IndicatorName, IndicatorValue, {ACCOUNT_SQL} AS Account "
        f"FROM {source})\n"
        "GROUP BY Date, Bank, Account"
    )


def account_type(type_col: str = "Type"):
    """'Consolidated' when the sheet type contains that word (case-sensitive),
    else 'Normal'."""
    return F.when(F.col(type_col).contains("Consolidated"), F.lit("Consolidated")).otherwise(F.lit("Normal"))


def intermediate_metrics(facts: DataFrame) -> DataFrame:
    """Eight metrics per (Bank, Date, Account) from staged facts.

    Every fact row counts, repeats and reloads included; rows with other
    indicator names add nothing but still create their group.
    """
    spark = facts.sparkSession
    return spark.sql(metrics_sql("{facts}"), facts=facts.select(
        "Bank", "Date", "Type", "IndicatorName", "IndicatorValue"))


def create_metrics_view(spark: SparkSession, view_name: str, staging_table: str) -> None:
    """Define the metrics as a temporary view over a catalog table.

    The view is stored as SQL text and resolved at each read, so rows
    appended to the table after this call are reflected.
    """
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {view_name} AS\n{metrics_sql(staging_table)}")


def customer_loans_to_deposits(facts: DataFrame) -> DataFrame:
    """Customer loans over customer deposits, interbank items left out."""
    from statement_marts.functions.ratios import safe_ratio

    def only(name):
        return F.sum(F.when(F.col("IndicatorName") == name, F.col("IndicatorValue")).otherwise(0.0))

    return (
        facts.withColumn("Account", account_type())
        .groupBy("Bank", "Date", "Account")
        .agg(only("CustomersLoans").alias("CustomerLoans"),
             only("CustomersCredit").alias("CustomerDeposits"))
        .withColumn("CustomerLoansToDeposits", safe_ratio("CustomerLoans", "CustomerDeposits"))
    )
