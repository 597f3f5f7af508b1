"""Calendar growth: the same quarter a year earlier and the previous quarter.

Rows are compared within one bank and one account type only. A quarter is
numbered q = Year * 4 + Quarter; the comparison row sits at q - 1 or q - 4.
When that quarter holds several dates the latest one is used, and when it
holds none the growth is NULL: gaps are never bridged.

The look-up is a range frame over q, partitioned by (Bank, Account), on the
aggregated metrics: one row per statement date, so a partition holds a few
rows per quarter however many facts fed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statement_marts.functions.ratios import growth


def with_calendar_growth(metrics: DataFrame, columns: list[str]) -> DataFrame:
    """Add <x>GrowthYoY and <x>GrowthQoQ for every x in columns."""
    q = F.col("Year") * 4 + F.col("Quarter")
    df = metrics.withColumn("_q", q)
    base = Window.partitionBy("Bank", "Account").orderBy("_q")
    out = {}
    for x in columns:
        for label, k in (("YoY", 4), ("QoQ", 1)):
            prev = F.max_by(F.col(x), F.col("Date")).over(base.rangeBetween(-k, -k))
            out[f"{x}Growth{label}"] = growth(F.col(x), prev)
    return df.withColumns(out).drop("_q")


def calendar_growth(metrics: DataFrame) -> DataFrame:
    """True YoY and QoQ growth of net banking income and net income."""
    cols = ["PNB", "NetResults"]
    g = with_calendar_growth(metrics, cols)
    return g.select("Bank", "Date", "Account", "PNBGrowthYoY", "PNBGrowthQoQ",
                    "NetResultsGrowthYoY", "NetResultsGrowthQoQ")


def asset_growth(metrics: DataFrame) -> DataFrame:
    """YoY and QoQ growth of total assets, which neither mart carries."""
    g = with_calendar_growth(metrics, ["TotalAssets"])
    return g.select("Bank", "Date", "Account", "TotalAssets",
                    "TotalAssetsGrowthYoY", "TotalAssetsGrowthQoQ")
