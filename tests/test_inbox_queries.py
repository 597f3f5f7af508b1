"""Inbox, rule, token and extraction queries against reference statements
and a brute-force sequential scan."""

from __future__ import annotations

import pytest
from compare import assert_same, spark_rows
from statement_marts import reference_sql
from statement_marts.plans import inbox_jobs as J

SQL_CASES = {
    "report_discovery": J.run_report_discovery,
    "route_reports": J.run_route_reports,
    "resubmitted_reports": J.run_resubmitted_reports,
    "late_reports": J.run_late_reports,
    "missing_reports": J.run_missing_reports,
    "bank_name_collisions": J.run_bank_name_collisions,
    "catalog_labels": J.run_catalog_labels,
    "normalize_labels": J.run_normalize_labels,
    "amount_tokens": J.run_amount_tokens,
    "flatten_cells": J.run_flatten_cells,
    "frequent_row_labels": J.run_frequent_row_labels,
    "identical_workbooks": J.run_identical_workbooks,
    "extraction_counts": J.run_extraction_counts,
    "cleaned_sink": J.run_cleaned_sink,
}


@pytest.mark.parametrize("name", ["normalize_labels", "amount_tokens", "flatten_cells", "route_reports",
                                  "identical_workbooks", "missing_reports"])
def test_odd_rows(spark, odd, name):
    assert_same(SQL_CASES[name](spark, odd), odd, reference_sql.statement(name))


def test_facts_follow_extracted_rows(spark, small):
    extracted = J.run_extract_indicators(spark, small).count()
    facts = J.run_reports_to_staging(spark, small)
    headers = J.run_sheet_headers(spark, small)
    assert facts.count() <= 2 * extracted
    assert headers.where("status = 'ok'").count() > 0


def test_restart_after_stop_loads_each_file_once(spark, small, tmp_path):
    from statement_marts.sources.tables import read_table
    inputs = [read_table(spark, small, n) for n in ("report_files", "sheet_cells", "rule_entries")]
    root = str(tmp_path / "loads")
    with pytest.raises(J.LoadStopped):
        J.load_inbox_restartable(spark, *inputs, root, files_per_chunk=5, stop_after_chunks=2)
    partial = J.visible_facts(spark, root).count()
    done = spark_rows(J.load_inbox_restartable(spark, *inputs, root, files_per_chunk=5))
    once = spark_rows(J.run_reports_to_staging(spark, small))
    assert partial < len(once)
    assert done == once
