"""Jobs that help people trust and extend the loads: where facts come from,
what banks changed, how banks compare, and rules for reports without any."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from statement_marts.operators import (
    amount_sources,
    lineage,
    resubmissions,
    rule_drafts,
    scorecard,
    statement_lines,
    tokens,
    trailing_years,
)
from statement_marts.plans import extraction as X
from statement_marts.plans.inbox_jobs import all_printed_figures, plan_extraction
from statement_marts.sources.rules import rule_labels
from statement_marts.sources.sinks import overwrite_table
from statement_marts.sources.tables import RULE_ENTRIES_SCHEMA, new_run_folder, read_table


def run_fact_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact that a load of the inbox appends, with its cell and whether
    the amount was taken from a wrong place or lost."""
    ex = plan_extraction(spark, folder)
    return lineage.fact_lineage(ex.matches, ex.headers)


def run_bank_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Every metric per bank, date and account type from printed figures."""
    return scorecard.bank_scorecard(all_printed_figures(spark, folder), read_table(spark, folder, "report_files"))


def run_trailing_year_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Income and returns over twelve months, comparable between quarters."""
    return trailing_years.trailing_year_returns(run_bank_scorecard(spark, folder))


def run_mart_amount_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each amount behind the marts is counted once, repeated or
    taken from a wrong cell."""
    path = f"{new_run_folder(spark, 'mart_amount_sources')}/lineage"
    overwrite_table(run_fact_lineage(spark, folder), path)
    return amount_sources.mart_amount_sources(spark.read.parquet(path), read_table(spark, folder, "report_files"))


def run_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Labels, dates and amounts of all lines of all delivered statements."""
    delivered = read_table(spark, folder, "report_files").select("file_id")
    path = f"{new_run_folder(spark, 'statement_lines')}/tokens"
    overwrite_table(tokens.flatten_cells(read_table(spark, folder, "sheet_cells").join(delivered, "file_id", "left_semi")), path)
    placed = spark.read.parquet(path)
    return statement_lines.statement_lines(placed, tokens.sheet_headers(placed))


def run_resubmission_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Cell by cell, what changed when a report was delivered again."""
    return resubmissions.resubmission_changes(read_table(spark, folder, "report_files"), read_table(spark, folder, "sheet_cells"))


def write_rule_drafts(spark: SparkSession, reports: DataFrame, rule_entries: DataFrame, path: str) -> DataFrame:
    """Write draft rule entries for reports as JSON lines under path and return
    them as stored, with the columns of rule entries and the template's name."""
    rule_drafts.draft_rule_entries(reports, rule_entries).write.mode("overwrite").json(path)
    return spark.read.schema(StructType([*RULE_ENTRIES_SCHEMA.fields, StructField("template", StringType())])).json(path)


def run_draft_rule_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Draft rules for the reports without any, from their bank's entry before,
    with each label's presence in the report."""
    entries = read_table(spark, folder, "rule_entries")
    reports = rule_drafts.unlisted_reports(read_table(spark, folder, "report_files"), entries)
    drafts = write_rule_drafts(spark, reports, entries, f"{new_run_folder(spark, 'rule_drafts')}/rule_entries")
    cells = read_table(spark, folder, "sheet_cells").join(reports.select("file_id"), "file_id", "left_semi")
    ex = X.extract(reports, cells, drafts.drop("template"))
    return rule_drafts.label_check(reports, drafts, rule_labels(drafts), ex.candidates)
