"""Routing: which delivered reports and which of their sheets get extracted.

A report is accepted only when the rule file named by the first three
characters of its file name lists its exact file name. Every sheet of an
accepted report is then 'configured' (its rule has a label list, possibly
empty), 'no label list' (the sheet is in the rule without one) or 'no rule'.
Both decisions are equi-joins on file name and rule key; the rule side has
one row per report, and adaptive execution broadcasts it when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statement_marts.functions.text import rule_key
from statement_marts.operators.reports import is_workbook_name
from statement_marts.sources.rules import sheet_rules

NO_RULE_ENTRY = "no rule entry"


def route_reports(report_files: DataFrame, rule_entries: DataFrame) -> DataFrame:
    """(file_id, file_name, accepted, reason) for every delivered workbook.

    Files sharing a name (re-deliveries, entity folders) are routed each on
    its own; copies and lock files are rejected unless a rule names them.
    """
    listed = (rule_entries.select("file_name", "rule_key").distinct()
              .withColumn("_listed", F.lit(True)))
    reports = (report_files.where(is_workbook_name("file_name"))
               .select("file_id", "file_name", rule_key("file_name").alias("rule_key")))
    routed = reports.join(listed, ["file_name", "rule_key"], "left")
    accepted = F.coalesce(F.col("_listed"), F.lit(False))
    return routed.select(
        "file_id", "file_name", accepted.alias("accepted"),
        F.when(~accepted, F.lit(NO_RULE_ENTRY)).alias("reason"),
    )


def accepted_reports(report_files: DataFrame, rule_entries: DataFrame) -> DataFrame:
    """The delivered workbooks whose rule names them, with their sheet list."""
    routed = route_reports(report_files, rule_entries).where("accepted").select("file_id")
    return report_files.join(routed, "file_id", "left_semi")


def route_sheets(report_files: DataFrame, rule_entries: DataFrame, sheets: DataFrame | None = None) -> DataFrame:
    """(file_id, sheet, status) for every sheet of every accepted report.
    sheets may be given when the rule entries are already parsed."""
    reports = accepted_reports(report_files, rule_entries).select(
        "file_id", "file_name", rule_key("file_name").alias("rule_key"),
        F.explode("sheet_names").alias("sheet"))
    routed = reports.join(sheet_rules(rule_entries, sheets), ["file_name", "rule_key", "sheet"], "left")
    status = (F.when(F.col("has_label_list"), F.lit("configured"))
              .when(F.col("has_label_list").isNotNull(), F.lit("no label list"))
              .otherwise(F.lit("no rule")))
    return routed.select("file_id", "sheet", status.alias("status"), "file_name")


def configured_sheets(report_files: DataFrame, rule_entries: DataFrame) -> DataFrame:
    """(file_id, file_name, sheet) of the sheets that are read further."""
    return (route_sheets(report_files, rule_entries)
            .where(F.col("status") == "configured")
            .select("file_id", "file_name", "sheet"))
