"""Matching labels to tokens. Cells and labels are made up for the test."""

from __future__ import annotations

from statement_marts.operators.matching import label_candidates, with_amount_lookahead
from statement_marts.operators.tokens import flatten_cells


def test_tokens_are_not_shuffled_by_label(spark):
    texts = ["Total", "assets", "7", "5", "Total", "3", "assets", "2"]
    cells = spark.createDataFrame([(1, "f", "A", i, 0, t) for i, t in enumerate(texts)], "file_id long, file_name string, sheet string, row int, col int, text string")
    labels = spark.createDataFrame([("f", "A", "total assets", "TotalAssets"), ("f", "B", "total", "Other")], "file_name string, sheet string, label_norm string, indicator string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = label_candidates(with_amount_lookahead(flatten_cells(cells, ("file_name",), rows_per_block=1)), labels, 2)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = [(r.start, r.end, r.indicator, r.v1, r.v2) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == [(0, 1, "TotalAssets", "7", "5")]
    assert not [line for line in plan.splitlines() if "hashpartitioning(" in line and "norm#" in line.partition("hashpartitioning(")[2]]


def test_each_start_is_spelled_once(spark):
    cells = spark.createDataFrame([(1, "f", "A", i, 0, t) for i, t in enumerate(["", "", "", "Net", "income", "7"])], "file_id long, file_name string, sheet string, row int, col int, text string")
    labels = spark.createDataFrame([("f", "A", "net income", "NetIncome"), ("f", "A", "net income of", "Other")], "file_name string, sheet string, label_norm string, indicator string")
    found = label_candidates(with_amount_lookahead(flatten_cells(cells, ("file_name",))), labels, 3)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("array_join(") == 1
    assert [(r.start, r.end, r.indicator, r.label_row, r.v1, r.v1_row, r.v2_row) for r in found.collect()] == [(3, 4, "NetIncome", 4, "7", 5, None)]
