"""Where loaded facts come from: the cell behind each amount.

The scan takes the next two amounts after a label, wherever they stand, and
the load reads only plain numbers. Both can falsify a fact without a trace in
staging; here each fact names its cell and what went wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statement_marts.functions.text import parse_amount

SHEET_KEY = ["file_id", "sheet"]


def fact_lineage(matches: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per fact that a load of these matches appends.

    matches are the accepted line items with the cells of their amounts,
    headers the sheets' dates with their columns. slot 1
    is the first date and amount, slot 2 the second. label_row is the row where
    the label ends; value_row and value_col are NULL for a '0' that stands for a
    missing amount. misplaced is false only if the amount lies on the label's
    row in the column of its date. lost is true if the fact is 0 although the
    text has another digit.
    """
    dates = headers.where(F.col("status") == "ok").select(*SHEET_KEY, "date1", "date2", "date1_col", "date2_col")

    def slot(i: int) -> F.Column:
        return F.struct(F.lit(i).alias("slot"), F.col(f"date{i}").alias("Date"), F.col(f"v{i}").alias("text"),
                        F.col(f"v{i}_row").alias("value_row"), F.col(f"v{i}_col").alias("value_col"), F.col(f"date{i}_col").alias("date_col"))

    located = matches.join(dates, SHEET_KEY).select(*SHEET_KEY, "seq", "indicator", "label_row", F.inline(F.array(slot(1), slot(2))))
    amount = parse_amount("text")
    right = (F.col("value_row") == F.col("label_row")) & (F.col("value_col") == F.col("date_col"))
    return located.select(
        *SHEET_KEY, "seq", "slot", F.col("indicator").alias("IndicatorName"), "Date", amount.alias("IndicatorValue"), "text",
        "label_row", "value_row", "value_col",
        (~F.coalesce(right, F.lit(False))).alias("misplaced"),
        ((amount == 0) & F.col("text").rlike("[1-9]")).alias("lost"),
    )
