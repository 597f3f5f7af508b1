"""Repeated runs into the same tables. Names and amounts are made up."""

from __future__ import annotations

import uuid

from compare import spark_rows
from statement_marts.plans import inbox_jobs
from statement_marts.sources.tables import read_table


def test_each_part_of_a_load_is_given_its_own_cells(spark, small, tmp_path, monkeypatch):
    load, given = inbox_jobs.load_reports_once, []

    def watched(spark, reports, cells, *rest, **options):
        given.append((spark_rows(reports.select("file_id")), {r.file_id for r in cells.select("file_id").distinct().collect()}))
        load(spark, reports, cells, *rest, **options)

    monkeypatch.setattr(inbox_jobs, "load_reports_once", watched)
    inputs = [read_table(spark, small, t) for t in ("report_files", "sheet_cells", "rule_entries")]
    inbox_jobs.load_inbox_restartable(spark, *inputs, str(tmp_path / "load"), files_per_chunk=12)
    assert len(given) > 1
    assert all(cells <= {file_id for file_id, in reports} for reports, cells in given)
