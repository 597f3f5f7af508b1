"""Jobs over the inbox: listing, routing, rules, tokens, extraction, loading.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame. Jobs that store tables write them under a fresh folder
inside the cluster's shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statement_marts.operators import (
    matching,
    printed,
    reports,
    reshape,
    routing,
    rule_checks,
    tokens,
)
from statement_marts.operators.marts import BALANCE_SHEET_COLUMNS, MART_ORDER
from statement_marts.operators.metrics import create_metrics_view
from statement_marts.functions.text import is_amount_token, normalize_label, trim_ws
from statement_marts.plans import extraction as X
from statement_marts.plans.fact_jobs import refresh_marts_from_view
from statement_marts.sources import sinks, staging
from statement_marts.sources.rules import RULE_SCAN_COLUMNS, catalog_labels, rule_labels
from statement_marts.sources.tables import (
    CLEANED_CELLS_SCHEMA,
    FACT_COLUMNS,
    new_run_folder,
    read_table,
    shared_folder,
)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, folder, "report_files"), read_table(spark, folder, "sheet_cells"),
            read_table(spark, folder, "rule_entries"))


# --- listing and routing ----------------------------------------------------

def run_report_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks in all inbox folders with rule key and bank name."""
    return reports.report_discovery(read_table(spark, folder, "report_files"))


def run_route_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Accept a workbook only when its rule file lists its exact name."""
    return routing.route_reports(read_table(spark, folder, "report_files"),
                                 read_table(spark, folder, "rule_entries"))


def run_route_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Extraction status of every sheet of every accepted workbook."""
    return routing.route_sheets(read_table(spark, folder, "report_files"),
                                read_table(spark, folder, "rule_entries")).select("file_id", "sheet", "status")


def run_resubmitted_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook names delivered more than once."""
    return reports.resubmitted_reports(read_table(spark, folder, "report_files"))


def run_late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks received more than 90 days after their quarter ended."""
    return reports.late_reports(read_table(spark, folder, "report_files"))


def run_missing_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Quarters without a workbook between a bank's first and last."""
    return reports.missing_reports(read_table(spark, folder, "report_files"))


def run_bank_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Where the 'before the first Q' bank name cuts or merges banks."""
    return reports.bank_name_collisions(read_table(spark, folder, "report_files"))


# --- rules ------------------------------------------------------------------

def run_rule_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per configured label with its normal form and indicator."""
    return rule_labels(read_table(spark, folder, "rule_entries")).select(*RULE_SCAN_COLUMNS)


def run_rule_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem found in the rule entries."""
    entries = read_table(spark, folder, "rule_entries")
    return rule_checks.rule_validation(entries, rule_labels(entries))


def run_label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How each bank's wording of each indicator changes over quarters."""
    return rule_checks.label_drift(rule_labels(read_table(spark, folder, "rule_entries")))


def run_catalog_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog of known labels, one normalised label per row."""
    return catalog_labels(read_table(spark, folder, "label_catalog"))


# --- tokens -----------------------------------------------------------------

def run_flatten_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet as an ordered stream of trimmed tokens."""
    return tokens.tokens(read_table(spark, folder, "sheet_cells"))


def run_sheet_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Title, the two column dates and a usability status per sheet."""
    return tokens.sheet_headers(tokens.first_tokens(read_table(spark, folder, "sheet_cells")))


def run_normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The matching form of every distinct cell text."""
    return tokens.normalize_labels(read_table(spark, folder, "sheet_cells"))


def run_amount_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct token under the scan and load amount grammars."""
    return tokens.amount_tokens(read_table(spark, folder, "sheet_cells"))


def run_frequent_row_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent row labels per statement type."""
    return tokens.frequent_row_labels(tokens.tokens(read_table(spark, folder, "sheet_cells")))


def run_frequent_row_labels_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 20 most frequent row labels per statement type, in one pass
    with bounded memory per task."""
    return tokens.frequent_row_labels_approx(tokens.tokens(read_table(spark, folder, "sheet_cells")))


def run_identical_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks whose content repeats an earlier delivery exactly."""
    return tokens.identical_workbooks(read_table(spark, folder, "report_files"),
                                      read_table(spark, folder, "sheet_cells"))


def run_header_period_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets whose header date is not the quarter named by the file."""
    headers = tokens.sheet_headers(tokens.first_tokens(read_table(spark, folder, "sheet_cells")))
    return tokens.header_period_mismatch(read_table(spark, folder, "report_files"), headers)


# --- extraction -------------------------------------------------------------

def plan_extraction(spark: SparkSession, folder: str) -> X.Extraction:
    """The extraction of the tables in a folder."""
    return X.extract(*_inputs(spark, folder))


def run_label_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Where configured labels start in routed sheets, before the scan."""
    return plan_extraction(spark, folder).candidates.select(
        "file_id", "sheet", "start", "end", "label_norm", "indicator")


def all_printed_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The printed figures of every routed sheet in a folder of tables. They
    are stored, since they are few and what compares them reads them again."""
    ex = plan_extraction(spark, folder)
    cells = read_table(spark, folder, "sheet_cells").withColumn("token", trim_ws("text"))
    path = f"{new_run_folder(spark, 'printed_figures')}/figures"
    sinks.overwrite_table(printed.printed_figures(ex.candidates, cells, ex.headers), path)
    ex.release()
    return spark.read.parquet(path)


def run_printed_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Each configured line item as its own line and date column print it."""
    return all_printed_figures(spark, folder).drop("statement_date")


def run_restated_comparatives(spark: SparkSession, folder: str) -> DataFrame:
    """Comparative figures that differ from what was first reported."""
    return printed.restated_comparatives(all_printed_figures(spark, folder), read_table(spark, folder, "report_files"))


def run_extract_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Extract configured line items from every routed sheet.

    Besides the extracted rows it stores, under one run folder: the sheet
    headers, the rejects (with reasons), the cleaned sheets of every report
    (replacing that report's earlier output) and the triple counts per
    workbook and sheet. The token stream is gone through once for all of them.
    """
    report_files, cells, rule_entries = _inputs(spark, folder)
    out = new_run_folder(spark, "extract_indicators")
    ex = X.extract(report_files, cells, rule_entries)
    sinks.overwrite_table(ex.headers, f"{out}/headers")
    sinks.overwrite_table(ex.extracted, f"{out}/extracted")
    ex.release()
    headers, extracted = spark.read.parquet(f"{out}/headers"), spark.read.parquet(f"{out}/extracted")
    sinks.overwrite_table(X.quarantine(report_files, cells, ex, headers), f"{out}/rejects")
    cleaned = X.cleaned_rows(ex.routed_sheets, headers, extracted)
    sinks.write_per_report(cleaned, f"{out}/cleaned")
    counts = extracted.groupBy("file_id", "file_name", "sheet").agg(F.count("*").alias("n_matches"))
    sinks.overwrite_table(counts, f"{out}/extraction_counts")
    return extracted.select(*X.EXTRACTED_COLUMNS)


def run_quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every skipped or refused file and sheet, with reason."""
    report_files, cells, rule_entries = _inputs(spark, folder)
    path = f"{new_run_folder(spark, 'quarantine_rejects')}/rejects"
    sinks.overwrite_table(X.quarantine(report_files, cells, X.extract(report_files, cells, rule_entries)), path)
    return spark.read.parquet(path).select("file_id", "file_name", "sheet", "reason")


def run_unmatched_rule_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Configured labels whose line item was not extracted."""
    ex = plan_extraction(spark, folder)
    configured = ex.routed_sheets.where(F.col("status") == "configured").select("file_id", "file_name", "sheet")
    return rule_checks.unmatched_rule_labels(configured, ex.rules, ex.extracted)


def run_extraction_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Expected and found standard indicators per accepted report."""
    ex = plan_extraction(spark, folder)
    configured = ex.routed_sheets.where(F.col("status") == "configured").select("file_id", "file_name", "sheet")
    accepted = ex.routed_reports.where("accepted")
    return rule_checks.extraction_completeness(accepted, configured, ex.rules, ex.extracted)


def run_fuzzy_label_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet labels within edit distance 2 of a configured label."""
    ex = plan_extraction(spark, folder)
    body = ex.tokens.where(F.col("pos") >= matching.FIRST_BODY_POS).withColumns(
        {"norm": normalize_label("token"), "is_amt": is_amount_token("token")})
    return rule_checks.fuzzy_label_matches(body, matching.matchable_labels(ex.rules))


# --- cleaned sheets ---------------------------------------------------------

def run_cleaned_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Store cleaned sheets per report, then store the reports whose names
    start with A to M again: each report's rows are replaced, not added."""
    cleaned = read_table(spark, folder, "cleaned_cells")
    path = f"{new_run_folder(spark, 'cleaned_sink')}/cleaned"
    sinks.write_per_report(cleaned, path)
    sinks.write_per_report(cleaned.where(F.col("file_name").rlike("^[A-M]")), path)
    return sinks.read_per_report(spark, path, CLEANED_CELLS_SCHEMA, ["file_name", "sheet", "row", "text"])


def run_extraction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells, triples and matches per cleaned sheet."""
    return reshape.extraction_counts(read_table(spark, folder, "cleaned_cells"))


def _new_staging(spark: SparkSession, job: str) -> tuple[str, str]:
    name = f"staging_{uuid.uuid4().hex[:10]}"
    path = new_run_folder(spark, job)
    staging.create_staging_table(spark, name, f"{path}/staging")
    return name, path


def run_load_cleaned_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Turn cleaned sheets into typed facts and append them to staging;
    sheets whose dates do not parse are written to rejects."""
    facts, rejected = reshape.cleaned_to_facts(read_table(spark, folder, "cleaned_cells"))
    name, path = _new_staging(spark, "load_cleaned_facts")
    staging.append_facts(spark, name, facts)
    sinks.overwrite_table(rejected, f"{path}/rejects")
    return spark.table(name).select(*FACT_COLUMNS)


# --- loads ------------------------------------------------------------------

def load_reports(spark: SparkSession, report_files: DataFrame, cells: DataFrame, rule_entries: DataFrame,
                 staging_name: str, out: str) -> None:
    """Extract a set of delivered workbooks and append their facts to a
    staging table; rejected files and sheets go to '<out>/rejects'.

    Only the facts go through the token stream; the rejects come from the
    headers, which are kept.
    """
    ex = X.extract(report_files, cells, rule_entries)
    staging.append_facts(spark, staging_name, X.facts_from_extracted(ex.extracted, ex.headers))
    sinks.append_table(X.quarantine(report_files, cells, ex), f"{out}/rejects")
    ex.release()


def run_reports_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole inbox into a new staging table; returns the facts the
    run appended."""
    name, path = _new_staging(spark, "reports_to_staging")
    load_reports(spark, *_inputs(spark, folder), name, path)
    return spark.table(name).select(*FACT_COLUMNS)


def run_reports_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the inbox into a staging table already holding staging_facts,
    then rebuild both marts; returns the balance sheet mart."""
    name, path = _new_staging(spark, "reports_to_marts")
    staging.append_facts(spark, name, read_table(spark, folder, "staging_facts"))
    load_reports(spark, *_inputs(spark, folder), name, path)
    view = f"intermediate_metrics_{name}"
    create_metrics_view(spark, view, name)
    refresh_marts_from_view(spark, view, path)
    return (spark.read.parquet(f"{path}/marts/balance_sheet_mart")
            .select(*BALANCE_SHEET_COLUMNS).orderBy(*MART_ORDER))


# --- restartable load -------------------------------------------------------

LOG_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("load_id", T.StringType()),
])
LANDING_SCHEMA = T.StructType(staging.STAGING_SCHEMA.fields + [T.StructField("load_id", T.StringType())])


class LoadStopped(RuntimeError):
    """Raised to stop a restartable load part-way (used to test restarts)."""


# Up to this many file ids are sent to every task that looks for their cells.
MOST_IDS_SENT = 1_000_000


def _small_enough(files: DataFrame) -> DataFrame:
    return F.broadcast(files) if files.count() <= MOST_IDS_SENT else files


def cells_of(reports: DataFrame, cells: DataFrame) -> DataFrame:
    """The cells of some reports, found without a shuffle if they are few enough."""
    return cells.join(_small_enough(reports.select("file_id")), "file_id", "left_semi")


def split_cells(cells: DataFrame, files: DataFrame, part: str, path: str) -> DataFrame:
    """Store the cells of files (file_id and the column named by part) under path,
    a folder for each part, so that loading part after part reads each cell's text
    for its own part only."""
    cells.join(_small_enough(files.select("file_id", part)), "file_id").write.partitionBy(part).parquet(path)
    schema = T.StructType([*cells.schema.fields, files.schema[part]])
    return cells.sparkSession.read.schema(schema).parquet(path)


def load_reports_once(spark: SparkSession, reports: DataFrame, cells: DataFrame, rule_entries: DataFrame,
                      root: str, load_id: str, stop_before_commit: bool = False) -> None:
    """Load a set of delivered workbooks under one load id, all or nothing.

    Under root: 'landing' holds facts partitioned by load_id and YearMonth,
    'rejects' the refused files and sheets by load_id, 'committed' the log of
    (file_id, load_id). Facts and rejects are written first, replacing any
    rows an earlier attempt left under the same load_id; the log entries are
    written last, in one small write. Rows whose load_id has no log entry
    are never visible, so a stop at any point leaves either all of a load
    or none of it.
    """
    own_cells = cells_of(reports, cells)
    ex = X.extract(reports, own_cells, rule_entries)
    facts = X.facts_from_extracted(ex.extracted, ex.headers)
    (staging.to_staging_rows(facts).withColumn("load_id", F.lit(load_id))
     .sortWithinPartitions("YearMonth", *staging.SORT_KEY)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id", "YearMonth").parquet(f"{root}/landing"))
    (X.quarantine(reports, own_cells, ex).withColumn("load_id", F.lit(load_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(f"{root}/rejects"))
    ex.release()
    if stop_before_commit:
        raise LoadStopped(f"stopped before committing {load_id}")
    accepted = ex.routed_reports.where("accepted")
    (accepted.select("file_id", F.lit(load_id).alias("load_id")).coalesce(1)
     .write.mode("append").parquet(f"{root}/committed"))


def committed_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_id, load_id) of every committed load under root."""
    return _read_or_empty(spark, f"{root}/committed", LOG_SCHEMA).distinct()


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def visible_facts(spark: SparkSession, root: str) -> DataFrame:
    """The committed facts under root: the staging rows a reader sees."""
    loads = committed_files(spark, root).select("load_id").distinct()
    landed = _read_or_empty(spark, f"{root}/landing", LANDING_SCHEMA)
    return landed.join(loads, "load_id", "left_semi").select(*FACT_COLUMNS)


def load_inbox_restartable(spark: SparkSession, report_files: DataFrame, cells: DataFrame,
                           rule_entries: DataFrame, root: str, files_per_chunk: int = 200_000,
                           stop_after_chunks: int | None = None) -> DataFrame:
    """Load the accepted workbooks of an inbox so that a stop at any point
    and a restart give each workbook's facts exactly once.

    Workbooks already in the commit log under root are skipped; the others
    are split into chunks of about files_per_chunk by a hash of their id, their
    cells too, and each chunk is loaded with load_reports_once under a fresh load id.
    stop_after_chunks stops before committing that chunk (for tests).
    Returns the visible facts.
    """
    accepted = routing.accepted_reports(report_files, rule_entries)
    todo = accepted.join(committed_files(spark, root).select("file_id"), "file_id", "left_anti")
    pending = todo.count()
    n_chunks = -(-pending // files_per_chunk)
    plan = f"{root}/plan-{uuid.uuid4().hex[:8]}"
    todo.select("file_id", F.pmod(F.xxhash64("file_id"), F.lit(max(n_chunks, 1))).alias("_chunk")).write.parquet(plan)
    chunks = spark.read.parquet(plan)
    split = split_cells(cells, chunks, "_chunk", f"{plan}-cells") if n_chunks > 1 else None
    for i in range(n_chunks):
        chunk = report_files.join(chunks.where(F.col("_chunk") == i).select("file_id"), "file_id", "left_semi")
        own = cells if split is None else split.where(F.col("_chunk") == i).drop("_chunk")
        load_reports_once(spark, chunk, own, rule_entries, root, uuid.uuid4().hex,
                          stop_before_commit=stop_after_chunks is not None and i >= stop_after_chunks)
    return visible_facts(spark, root)


def run_resume_report_load(spark: SparkSession, folder: str) -> DataFrame:
    """A restartable inbox load; returns the facts it committed."""
    root = new_run_folder(spark, "resume_report_load")
    shared_folder(spark)
    return load_inbox_restartable(spark, *_inputs(spark, folder), root)


def run_label_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a standard indicator for statement-sheet labels that no rule
    lists yet, learnt from the configured rules."""
    from statement_marts.operators import classifier

    labels = tokens.row_labels(tokens.tokens(read_table(spark, folder, "sheet_cells")))
    return classifier.label_suggestions(labels, rule_labels(read_table(spark, folder, "rule_entries")))


def run_indicator_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of accepted reports per bank and quarter delivering each of the
    ten standard indicators."""
    ex = plan_extraction(spark, folder)
    accepted = ex.routed_reports.where("accepted").select("file_id", "file_name")
    return rule_checks.indicator_coverage(accepted, ex.extracted)
