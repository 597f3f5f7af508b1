"""Draft rule entries for reports that no rule names yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statement_marts.functions.text import report_name_parts, rule_key
from statement_marts.operators.routing import route_reports


def unlisted_reports(report_files: DataFrame, rule_entries: DataFrame) -> DataFrame:
    """The workbooks named after a quarter that no rule entry lists."""
    refused = route_reports(report_files, rule_entries).where("NOT accepted").select("file_id")
    named = report_files.where(report_name_parts("file_name")["matches"] & ~F.col("file_name").startswith("~$"))
    return named.join(refused, "file_id", "left_semi")


def draft_rule_entries(reports: DataFrame, rule_entries: DataFrame) -> DataFrame:
    """A rule entry for each report name whose bank has an earlier one.

    The specification is that of the bank's latest entry for a quarter before
    the report's. Returns entry_id, rule_key, file_name, spec_json and template
    (the file name of the entry it was taken from). Reports and entries of a
    bank are laid out by quarter, one row per name, and each report takes the
    last entry before it.
    """
    parts = report_name_parts("file_name")
    by_quarter = [parts["bank"].alias("bank"), (parts["year"] * 4 + parts["quarter"]).alias("q"), "file_name"]
    entries = rule_entries.where(parts["matches"]).select(*by_quarter, F.struct("q", "entry_id", F.col("file_name").alias("template"), "spec_json").alias("entry"))
    wanted = reports.select(*by_quarter).distinct().withColumn("entry", F.lit(None).cast(entries.schema["entry"].dataType))
    earlier = Window.partitionBy("bank").orderBy("q").rangeBetween(Window.unboundedPreceding, -1)
    return (
        entries.withColumn("wanted", F.lit(False)).unionByName(wanted.withColumn("wanted", F.lit(True)))
        .withColumn("entry", F.max("entry").over(earlier)).where("wanted AND entry IS NOT NULL")
        .select(F.xxhash64("file_name").alias("entry_id"), rule_key("file_name").alias("rule_key"), "file_name", "entry.spec_json", "entry.template")
    )


def label_check(reports: DataFrame, drafts: DataFrame, rules: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each label of a report's draft and whether the report still carries it.

    rules are the flattened drafts, candidates the places of their labels in the
    reports' sheets.
    """
    labels = rules.where("winner").select("file_name", "sheet", "label", "label_norm", "indicator")
    seen = candidates.select("file_id", "sheet", "label_norm").distinct().withColumn("seen", F.lit(True))
    return (
        reports.select("file_id", "file_name").join(drafts.select("file_name", "template"), "file_name").join(labels, "file_name")
        .join(seen, ["file_id", "sheet", "label_norm"], "left")
        .select("file_id", "file_name", "template", "sheet", "label", "indicator", F.coalesce("seen", F.lit(False)).alias("found"))
    )
