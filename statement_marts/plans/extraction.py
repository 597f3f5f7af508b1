"""Extraction: from delivered workbooks' cells and JSON rules to line items,
cleaned sheets, typed facts and a quarantine of what was skipped.

extract() builds the lazy plan for one set of inputs; the jobs in
inbox_jobs decide what to store. The cells of sheets that are not routed
for extraction are dropped as soon as each sheet's blocks are gathered, so
their cost is one scan and shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statement_marts.functions.text import bank_from_file_name, parse_amount
from statement_marts.operators import matching, routing, tokens
from statement_marts.operators.reports import is_workbook_name
from statement_marts.sources.rules import parse_rule_sheets, rule_labels

EXTRACTED_COLUMNS = ["file_id", "file_name", "sheet", "seq", "indicator", "date1", "date2", "v1", "v2"]
FACT_COLUMNS = ["IndicatorName", "Date", "IndicatorValue", "Bank", "Type"]


@dataclass
class Extraction:
    """The lazy DataFrames of one extraction run."""

    routed_reports: DataFrame   # file_id, file_name, accepted, reason
    routed_sheets: DataFrame    # file_id, sheet, status, file_name
    rules: DataFrame            # rule_scan rows
    tokens: DataFrame           # tokens of configured sheets, with file_name
    headers: DataFrame          # sheet_headers of configured sheets, with the dates' columns
    candidates: DataFrame       # label_candidates
    matches: DataFrame          # accepted matches, with seq
    extracted: DataFrame        # EXTRACTED_COLUMNS
    rule_sheets: DataFrame      # parsed rule entries, one row per (entry, sheet)
    blocks: DataFrame           # row blocks of configured sheets
    placed: DataFrame           # tokens with the row and column of their cells

    def release(self) -> None:
        self.headers.unpersist()
        self.blocks.unpersist()
        self.rule_sheets.unpersist()


def extract(report_files: DataFrame, cells: DataFrame, rule_entries: DataFrame,
            rows_per_block: int = tokens.ROWS_PER_BLOCK) -> Extraction:
    """Plan the extraction of every configured sheet of every accepted report.

    The parsed rule entries, the headers and the list of the sheets' row blocks
    are small; they are kept while the plan is built and used, until release().
    Headers come from the first cells of each sheet, so the whole token stream
    is gone through once, for the labels.
    """
    rule_sheets = parse_rule_sheets(rule_entries).persist(StorageLevel.MEMORY_AND_DISK)
    routed_reports = routing.route_reports(report_files, rule_entries)
    routed_sheets = routing.route_sheets(report_files, rule_entries, rule_sheets)
    configured = routed_sheets.where(F.col("status") == "configured").select("file_id", "sheet", "file_name")
    rules = rule_labels(rule_entries, rule_sheets)
    labels = matching.matchable_labels(rules)
    k = matching.max_label_words(labels)

    configured = configured.distinct()
    blocks = tokens.sheet_blocks(cells, rows_per_block, configured).persist(StorageLevel.MEMORY_AND_DISK)
    placed = tokens.flatten_cells(cells, rows_per_block=rows_per_block, blocks=blocks)
    headers = tokens.sheet_headers(
        tokens.first_tokens(cells).join(configured.select("file_id", "sheet"), ["file_id", "sheet"], "left_semi"), with_columns=True,
    ).persist(StorageLevel.MEMORY_AND_DISK)
    body = matching.with_amount_lookahead(placed.where(F.col("pos") >= matching.FIRST_BODY_POS))
    candidates = matching.label_candidates(body, labels, k, blocks.drop("_off"))
    matches = matching.select_matches(candidates)
    extracted = matches.join(
        headers.select("file_id", "sheet", F.col("date1_text").alias("date1"),
                       F.col("date2_text").alias("date2")),
        ["file_id", "sheet"],
    ).select(*EXTRACTED_COLUMNS)
    return Extraction(routed_reports, routed_sheets, rules, placed.drop("row", "col"), headers, candidates, matches, extracted,
                      rule_sheets, blocks, placed)


def facts_from_extracted(extracted: DataFrame, headers: DataFrame) -> DataFrame:
    """Two facts per extracted line item: (indicator, date1, v1) and
    (indicator, date2, v2), for sheets whose header dates parse.

    Amounts load under the plain number grammar (see parse_amount), so
    '1,200' and '(5)' load as 0 by design. Bank is the
    text before the file name's first capital Q; Type is the sheet name.
    """
    ok = headers.where(F.col("status") == "ok").select("file_id", "sheet", F.col("date1").alias("_d1"),
                                                      F.col("date2").alias("_d2"))
    rows = extracted.join(ok, ["file_id", "sheet"])
    pairs = F.array(
        F.struct(F.col("_d1").alias("Date"), F.col("v1").alias("v")),
        F.struct(F.col("_d2").alias("Date"), F.col("v2").alias("v")),
    )
    return rows.select("indicator", "file_name", "sheet", F.inline(pairs)).select(
        F.col("indicator").alias("IndicatorName"),
        "Date",
        parse_amount("v").alias("IndicatorValue"),
        bank_from_file_name("file_name").alias("Bank"),
        F.col("sheet").alias("Type"),
    )


def cleaned_rows(routed_sheets: DataFrame, headers: DataFrame, extracted: DataFrame) -> DataFrame:
    """The cleaned one-column sheets: 'Results', the two header date texts,
    then (indicator, v1, v2) per accepted match in scan order. Every
    configured sheet gets one; a sheet under three tokens keeps 'Results'
    only. Columns file_id, file_name, sheet, row, text."""
    configured = routed_sheets.where(F.col("status") == "configured").select("file_id", "file_name", "sheet")
    head = configured.join(headers, ["file_id", "sheet"], "left").select(
        "file_id", "file_name", "sheet",
        F.when(F.col("status") != "short",
               F.array(F.lit("Results"), F.col("date1_text"), F.col("date2_text")))
        .otherwise(F.array(F.lit("Results"))).alias("cells"))
    head = head.select("file_id", "file_name", "sheet", F.posexplode("cells").alias("row", "text"))
    body = extracted.select(
        "file_id", "file_name", "sheet", "seq",
        F.posexplode(F.array("indicator", "v1", "v2")).alias("slot", "text"))
    body = body.select("file_id", "file_name", "sheet",
                       (F.lit(3) + F.col("seq") * 3 + F.col("slot")).cast("int").alias("row"), "text")
    return head.withColumn("row", F.col("row").cast("int")).unionByName(body)


def quarantine(report_files: DataFrame, cells: DataFrame, ex: Extraction,
               headers: DataFrame | None = None) -> DataFrame:
    """Every file and sheet the load skips or refuses, with a reason.

    Files: 'not a workbook' (not '.xlsx') and 'no rule entry'. Sheets of
    accepted reports that hold at least one cell: 'no rule' and 'no label
    list' from routing, 'short' and 'bad date' from the header. headers may
    be given when they are already stored.
    """
    not_workbook = report_files.where(~is_workbook_name("file_name")).select(
        "file_id", "file_name", F.lit(None).cast("string").alias("sheet"),
        F.lit("not a workbook").alias("reason"))
    unlisted = ex.routed_reports.where(~F.col("accepted")).select(
        "file_id", "file_name", F.lit(None).cast("string").alias("sheet"), F.col("reason"))
    present = cells.select("file_id", "sheet").distinct()
    skipped = (ex.routed_sheets.where(F.col("status") != "configured")
               .join(present, ["file_id", "sheet"], "left_semi")
               .select("file_id", "file_name", "sheet", F.col("status").alias("reason")))
    headers = ex.headers if headers is None else headers
    bad_header = (headers.where(F.col("status").isin("short", "bad date"))
                  .join(ex.routed_sheets.select("file_id", "sheet", "file_name"), ["file_id", "sheet"])
                  .select("file_id", "file_name", "sheet", F.col("status").alias("reason")))
    return not_workbook.unionByName(unlisted).unionByName(skipped).unionByName(bad_header).distinct()
