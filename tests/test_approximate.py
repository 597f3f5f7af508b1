"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from statement_marts.operators import tokens
from statement_marts.plans import inbox_jobs
from statement_marts.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_frequent_labels_within_bound(spark, request, folder):
    path = request.getfixturevalue(folder)
    labels = tokens.row_labels(tokens.tokens(read_table(spark, path, "sheet_cells")))
    exact = {(r.stype, r.label_norm): r.n for r in labels.groupBy("stype", "label_norm").agg(F.count("*").alias("n")).collect()}
    totals = {}
    for (stype, _), n in exact.items():
        totals[stype] = totals.get(stype, 0) + n
    got = inbox_jobs.run_frequent_row_labels_approx(spark, path).collect()
    for r in got:
        assert abs(r.occurrences - exact[(r.stype, r.label_norm)]) <= 0.001 * totals[r.stype]
    for stype, total in totals.items():
        heavy = {k[1] for k, n in exact.items() if k[0] == stype and n >= 0.01 * total}
        returned = {r.label_norm for r in got if r.stype == stype}
        assert len([r for r in got if r.stype == stype]) <= 20
        if len(heavy) <= 20:
            assert heavy <= returned
