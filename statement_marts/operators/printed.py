"""Line items as printed: read from their own line and date column.

The scan that loads facts takes the next two amounts after a label, which may
be a note reference or belong to the line below. Here a figure counts only
where the label's line meets the column of its date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statement_marts.functions.text import WS_CLASS, entity_folder, report_name_parts

SHEET_KEY = ["file_id", "sheet"]
PRINTED_NUMBER = r"^(-?[0-9]+([.][0-9]+)?|[(][0-9]+([.][0-9]+)?[)])$"


def printed_amount(text: str) -> Column:
    """The number a cell prints, or NULL if it prints none.

    White space and commas separate digits, a '-' or a pair of parentheses
    makes a number negative, and a '-' alone stands for zero.
    """
    squeezed = F.regexp_replace(text, f"({WS_CLASS}|,)+", "")
    number = F.translate(squeezed, "()", "-").cast("double") + F.lit(0.0)
    return F.when(squeezed == "-", F.lit(0.0)).when(squeezed.rlike(PRINTED_NUMBER), number)


def printed_figures(candidates: DataFrame, placed: DataFrame, headers: DataFrame) -> DataFrame:
    """The current and the comparative figure of each indicator in a sheet.

    candidates are the places of labels, placed the tokens with their row and
    col, headers the sheets' dates with their columns. Returns file_id, sheet, indicator,
    is_current, date, value and statement_date (the sheet's first date). If
    an indicator has several lines, the first one with a figure counts.
    """
    def column(i: int) -> Column:
        return F.struct(F.lit(i == 1).alias("is_current"), F.col(f"date{i}").alias("date"), F.col(f"date{i}_col").alias("col"))

    dates = headers.where(F.col("status") == "ok").select(
        *SHEET_KEY, F.col("date1").alias("statement_date"), F.array(column(1), column(2)).alias("_columns"))
    places = candidates.join(dates, SHEET_KEY).select(
        *SHEET_KEY, "indicator", "start", F.col("label_row").alias("row"), "statement_date", F.inline("_columns"))
    # No number starts with a letter, and few labels start with anything else.
    printed = placed.where(F.col("token") < "A").select(*SHEET_KEY, "row", "col", "token")
    figures = (places.join(printed, [*SHEET_KEY, "row", "col"])
               .withColumn("value", printed_amount("token")).where(F.col("value").isNotNull()))
    first = F.min_by(F.struct("date", "value", "statement_date"), "start")
    return (
        figures.groupBy(*SHEET_KEY, "indicator", "is_current").agg(first.alias("f"))
        .select(*SHEET_KEY, "indicator", "is_current", "f.*")
    )


def restated_comparatives(figures: DataFrame, report_files: DataFrame) -> DataFrame:
    """Comparative figures that differ from what an earlier report printed as
    current for the same date.

    Reports belong together by bank and entity folder. Earlier and later go
    by statement date, and each delivery of a report pairs on its own.
    """
    name = report_name_parts("file_name")
    banks = report_files.where(name["matches"]).select(
        "file_id", name["bank"].alias("bank"), entity_folder("path").alias("entity")).distinct()
    named = figures.join(banks, "file_id")
    earlier = named.where("is_current").select(
        "bank", F.col("entity").alias("same_entity"), "sheet", "indicator", "date",
        F.col("file_id").alias("earlier_file_id"), F.col("value").alias("reported"))
    later = named.where("NOT is_current AND statement_date > date").select(
        "bank", "entity", "sheet", "indicator", "date",
        F.col("file_id").alias("later_file_id"), F.col("value").alias("comparative"))
    same = [later[c] == earlier[c] for c in ("bank", "sheet", "indicator", "date")]
    return later.join(earlier, [*same, F.col("entity").eqNullSafe(F.col("same_entity"))]).where("reported != comparative").select(
        later["bank"], later["sheet"], later["indicator"], later["date"],
        "earlier_file_id", "later_file_id", "reported", "comparative")
