"""Operators on the inbox listing: discovery, delivery quality and naming.

All of these read one row per delivered file, so they are cheap next to the
cell-level work; groupings aggregate partially before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statement_marts.functions.text import bank_from_file_name, quarter_end, report_name_parts, rule_key


def is_workbook_name(file_name) -> F.Column:
    """Only '.xlsx' names (case-sensitive) are read as workbooks; lock files
    and download copies match too, '.XLSX', '.xls', '.pdf', '.csv' do not."""
    return F.coalesce(F.col(file_name).endswith(".xlsx"), F.lit(False))


def report_discovery(report_files: DataFrame) -> DataFrame:
    """Workbooks in every inbox folder with their rule key and bank name."""
    return (
        report_files.where(is_workbook_name("file_name"))
        .select("file_id", "path", "file_name",
                rule_key("file_name").alias("rule_key"),
                bank_from_file_name("file_name").alias("Bank"))
    )


def _named_reports(report_files: DataFrame, include_lock_files: bool) -> DataFrame:
    parts = report_name_parts("file_name")
    df = report_files.where(parts["matches"])
    if not include_lock_files:
        df = df.where(~F.col("file_name").startswith("~$"))
    return df.withColumns({"bank": parts["bank"], "quarter": parts["quarter"], "year": parts["year"]})


def bank_name_collisions(report_files: DataFrame) -> DataFrame:
    """Where 'text before the first Q' differs from the real bank name.

    parsed is what the loader takes as the bank; full_bank is the name before
    the quarter suffix. shared counts the distinct real banks behind one
    parsed name, so shared > 1 means different banks are merged.
    """
    named = _named_reports(report_files, include_lock_files=False).select(
        F.col("bank").alias("full_bank"), bank_from_file_name("file_name").alias("parsed"))
    pairs = named.groupBy("parsed", "full_bank").agg(F.count("*").alias("files"))
    shared = pairs.groupBy("parsed").agg(F.count("*").alias("shared"))
    return (
        pairs.where(F.col("parsed") != F.col("full_bank"))
        .join(shared, "parsed")
        .select("parsed", "full_bank", "files", "shared")
    )


def late_reports(report_files: DataFrame, max_days: int = 90) -> DataFrame:
    """Workbooks received more than max_days whole days after the end of the
    quarter they report (lock files included)."""
    named = _named_reports(report_files, include_lock_files=True)
    q_end = quarter_end(F.col("year"), F.col("quarter"))
    days = F.datediff(F.to_date("received_at"), q_end)
    return (
        named.select("file_id", "file_name", "bank", "year", "quarter", "received_at",
                     days.cast("int").alias("days_late"))
        .where(F.col("days_late") > max_days)
    )


def missing_reports(report_files: DataFrame) -> DataFrame:
    """Quarters with no delivered workbook between a bank's first and last
    delivered quarter."""
    named = _named_reports(report_files, include_lock_files=False)
    delivered = named.select("bank", (F.col("year") * 4 + F.col("quarter")).alias("q")).distinct()
    span = delivered.groupBy("bank").agg(F.min("q").alias("lo"), F.max("q").alias("hi"))
    expected = span.where(F.col("hi") - F.col("lo") > 1).select(
        "bank", F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("q"))
    gaps = expected.join(delivered, ["bank", "q"], "left_anti")
    return gaps.select(
        "bank",
        F.floor((F.col("q") - 1) / 4).cast("int").alias("year"),
        (((F.col("q") - 1) % 4) + 1).cast("int").alias("quarter"),
    )


def resubmitted_reports(report_files: DataFrame) -> DataFrame:
    """Workbook names delivered more than once, with first and last arrival."""
    return (
        report_files.where(is_workbook_name("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("deliveries"),
             F.min("received_at").alias("first_received"),
             F.max("received_at").alias("last_received"))
        .where(F.col("deliveries") > 1)
    )
