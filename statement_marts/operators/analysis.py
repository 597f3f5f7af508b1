"""Sector and peer analyses over the metrics and the balance sheet mart.

Group statistics (sector totals, means, standard deviations) are computed
with a grouping and joined back on their keys rather than with a window
over the whole group: the grouping aggregates partially before its shuffle,
and the joined side has one row per (Date, Account), so adaptive execution
can broadcast it once it sees how small it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RATIO_COLUMNS = ["ROA", "ROE", "Leverage", "EquityRatio", "LoanstoDeposits"]


def balance_check(metrics: DataFrame) -> DataFrame:
    """Total assets against total liabilities (equity included) per row."""
    gap = F.col("TotalAssets") - F.col("TotalLiabilities")
    return metrics.select(
        "Bank", "Date", "Account", "TotalAssets", "TotalLiabilities",
        gap.alias("gap"), (gap == 0).alias("balanced"),
    )


def sector_totals(metrics: DataFrame) -> DataFrame:
    """Sector sums per (Date, Account), plus one row per Date (Account NULL)
    over both accounts, where a bank present under both counts once."""
    rolled = (
        metrics.rollup("Date", "Account")
        .agg(
            F.count_distinct("Bank").alias("banks"),
            F.sum("TotalAssets").alias("TotalAssets"),
            F.sum("Loans").alias("Loans"),
            F.sum("Deposits").alias("Deposits"),
            F.sum("PNB").alias("PNB"),
            F.sum("NetResults").alias("NetResults"),
            F.grouping("Date").alias("_g"),
        )
    )
    return rolled.where(F.col("_g") == 0).drop("_g")


def market_share(metrics: DataFrame) -> DataFrame:
    """Each bank's share of sector assets and deposits per (Date, Account).
    Not rounded; NULL when the sector total is 0."""
    totals = metrics.groupBy("Date", "Account").agg(
        F.sum("TotalAssets").alias("_assets"), F.sum("Deposits").alias("_deposits"))
    return (
        metrics.join(totals, ["Date", "Account"])
        .select(
            "Bank", "Date", "Account", "TotalAssets",
            F.try_divide("TotalAssets", "_assets").alias("AssetShare"),
            "Deposits",
            F.try_divide("Deposits", "_deposits").alias("DepositShare"),
        )
    )


def top_banks_by_assets(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The k largest banks by total assets per (Date, Account); ties go to
    the smaller bank name. The rank filter lets Spark keep only k rows per
    group on each task before the shuffle."""
    w = Window.partitionBy("Date", "Account").orderBy(F.desc("TotalAssets"), F.asc("Bank"))
    return (
        metrics.select("Date", "Account", "Bank", "TotalAssets",
                       F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("Date", "Account", "rank", "Bank", "TotalAssets")
    )


def peer_ratio_zscores(mart: DataFrame, threshold: float = 3.0) -> DataFrame:
    """z-score of ROE against banks of the same date and account type;
    outlier when |z| exceeds the threshold."""
    rows = mart.where(F.col("ROE").isNotNull()).select("Bank", "Date", "Account", "ROE")
    stats = rows.groupBy("Date", "Account").agg(
        F.avg("ROE").alias("_mean"), F.stddev_pop("ROE").alias("_sd"))
    z = F.when(F.col("_sd") != 0, (F.col("ROE") - F.col("_mean")) / F.col("_sd"))
    return (
        rows.join(stats, ["Date", "Account"])
        .select("Bank", "Date", "Account", "ROE", z.alias("z"))
        .withColumn("outlier", F.coalesce(F.abs("z") > threshold, F.lit(False)))
    )


def latest_bank_ratios(mart: DataFrame) -> DataFrame:
    """Each bank's most recent balance sheet ratios per account type."""
    latest = F.max_by(
        F.struct("Date", "TotalAssets", *RATIO_COLUMNS), F.col("Date"))
    return (
        mart.groupBy("Bank", "Account").agg(latest.alias("r"))
        .select("Bank", "Account", "r.Date", "r.TotalAssets", *[f"r.{c}" for c in RATIO_COLUMNS])
    )


def ratio_percentiles_approx(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p10, p50 and p90 of each ratio per (Date, Account).

    percentile_approx keeps a bounded-size quantile summary per group and
    returns values that occur in the group; with the default accuracy the
    rank error is at most n / 10000. n is exact.
    """
    stacked = mart.select(
        "Date", "Account",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("ratio"), F.col(c).alias("value")) for c in RATIO_COLUMNS
        ])).alias("r"),
    ).select("Date", "Account", "r.ratio", "r.value").where(F.col("value").isNotNull())
    pct = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return (
        stacked.groupBy("Date", "Account", "ratio")
        .agg(F.count("*").alias("n"), pct.alias("p"))
        .select("Date", "Account", "ratio", "n",
                F.col("p")[0].alias("p10"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p90"))
    )
