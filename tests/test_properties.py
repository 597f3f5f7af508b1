"""Properties: doubling the facts doubles amounts and keeps ratios; results
do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import  spark_rows
from statement_marts.plans import extraction as X
from statement_marts.sources.tables import read_table


def test_extraction_ignores_partitioning_and_order(spark, odd):
    files, cells, rules = (read_table(spark, odd, n) for n in ("report_files", "sheet_cells", "rule_entries"))
    base = spark_rows(X.extract(files, cells, rules).extracted)
    shuffled = cells.repartition(7).orderBy(F.rand(seed=3))
    files2 = files.repartition(3).orderBy(F.rand(seed=5))
    rules2 = rules.repartition(4).orderBy(F.rand(seed=7))
    assert spark_rows(X.extract(files2, shuffled, rules2).extracted) == base
