"""The inbox job as it runs again and again: into the same tables, with a log."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statement_marts.operators.reports import is_workbook_name
from statement_marts.operators.routing import accepted_reports
from statement_marts.plans.fact_jobs import rebuild_marts
from statement_marts.plans.inbox_jobs import cells_of, load_reports, split_cells
from statement_marts.sources import staging
from statement_marts.sources.tables import FACT_COLUMNS, new_run_folder, read_table


@dataclass(frozen=True)
class StatementTables:
    """Names of the tables that outlast a run."""

    staging: str
    balance_sheet: str
    income_statement: str
    runs: str


def run_inbox_job(spark: SparkSession, report_files: DataFrame, cells: DataFrame, rule_entries: DataFrame,
                  tables: StatementTables, year: int) -> None:
    """One run over newly delivered files: append their facts, rebuild both
    marts over everything staged so far and log what the run added.

    report_files holds the new files only; cells and rule_entries may hold more.
    Nothing is kept between runs but the tables. The log gets its row last, so a
    run without one did not finish.
    """
    staging.create_staging_table(spark, tables.staging)
    before = spark.table(tables.staging).count()
    own_cells = cells_of(report_files, cells)
    load_reports(spark, report_files, own_cells, rule_entries, tables.staging, new_run_folder(spark, "inbox_run"))
    spark.catalog.refreshTable(tables.staging)
    staged = spark.table(tables.staging)
    rebuild_marts(staged, tables.balance_sheet, tables.income_statement)
    rows = staged.count()
    entry = (year, report_files.where(is_workbook_name("file_name")).count(), accepted_reports(report_files, rule_entries).count(),
             rows - before, rows, spark.table(tables.balance_sheet).count())
    schema = "year int, reports long, accepted long, facts_added long, staging_rows long, mart_rows long"
    spark.createDataFrame([entry], schema).write.mode("append").saveAsTable(tables.runs)


def run_successive_inbox_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the inbox job for each year of arrivals in turn, into tables that
    first hold the staged facts of earlier years; returns the log of runs."""
    run = uuid.uuid4().hex[:10]
    tables = StatementTables(*[f"{name}_{run}" for name in ("staging", "balance_sheet_mart", "income_statement_mart", "inbox_runs")])
    staging.create_staging_table(spark, tables.staging)
    staging.append_facts(spark, tables.staging, read_table(spark, folder, "staging_facts").select(*FACT_COLUMNS))
    report_files, cells, rule_entries = (read_table(spark, folder, t) for t in ("report_files", "sheet_cells", "rule_entries"))
    received = F.year("received_at")
    years = [r[0] for r in report_files.select(received.alias("year")).distinct().orderBy("year").collect()]
    arrivals = report_files.select("file_id", received.alias("_year"))
    split = split_cells(cells, arrivals, "_year", f"{new_run_folder(spark, 'successive_inbox_runs')}/cells")
    for year in years:
        run_inbox_job(spark, report_files.where(received == year), split.where(F.col("_year") == year).drop("_year"), rule_entries, tables, year)
    if not years:
        return spark.createDataFrame([], "year int, reports long, accepted long, facts_added long, staging_rows long, mart_rows long")
    return spark.table(tables.runs)
