"""Every line of a statement, whether or not a rule asks for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statement_marts.operators.printed import printed_amount

SHEET_KEY = ["file_id", "sheet"]


def statement_lines(placed: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per printed figure, with the label of its line.

    placed are tokens with their row and col, headers the sheets' dates. A
    figure is a number below the header in one of the two date columns. label
    is the leftmost text before them. label_above is that of the row directly
    above if it is below the header and has no figure: the start of a wrapped
    label, or a heading.

    Rows are grouped one by one and each tells the next its label, so the lines
    of a long sheet spread over many tasks.
    """
    dates = headers.where(F.col("status") == "ok").select(*SHEET_KEY, "date1", "date2")
    header_col = {i: F.max(F.when(F.col("pos") == i, F.col("col"))).alias(f"col{i}") for i in (1, 2)}
    columns = placed.where(F.col("pos").isin(1, 2)).groupBy(*SHEET_KEY).agg(
        *header_col.values(), F.max("row").alias("header_row")).join(dates, SHEET_KEY)

    def figure(i: int) -> F.Column:
        in_column = (F.col("col") == F.col(f"col{i}")) & (F.col("pos") > 2)
        return F.max(F.when(in_column, printed_amount("token"))).alias(f"value{i}")

    is_label = (F.col("token") != "") & (F.col("col") < F.least("col1", "col2"))
    label = F.min(F.when(is_label, F.struct("col", "token")))["token"].alias("label")
    lines = placed.join(columns, SHEET_KEY).groupBy(*SHEET_KEY, "row", "header_row", "date1", "date2").agg(figure(1), figure(2), label)

    heading = (F.col("row") > F.col("header_row")) & F.col("value1").isNull() & F.col("value2").isNull()
    own = F.struct("row", F.struct("label", "value1", "value2", "date1", "date2").alias("own"), F.lit(None).cast("string").alias("above"))
    below = F.struct((F.col("row") + 1).alias("row"), F.lit(None).alias("own"), F.when(heading, F.col("label")).alias("above"))
    told = lines.select(*SHEET_KEY, F.inline(F.array(own, below))).groupBy(*SHEET_KEY, "row").agg(
        F.max("own").alias("own"), F.max("above").alias("label_above"))
    slots = [F.struct(F.lit(i == 1).alias("is_current"), F.col(f"own.date{i}").alias("date"), F.col(f"own.value{i}").alias("value")) for i in (1, 2)]
    return told.select(*SHEET_KEY, "row", F.col("own.label").alias("label"), "label_above", F.inline(F.array(*slots))).where(
        F.col("value").isNotNull()).select(*SHEET_KEY, "row", "is_current", "label", "label_above", "date", "value")
