"""What a bank changed when it delivered a report again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statement_marts.functions.text import entity_folder
from statement_marts.operators.reports import is_workbook_name

CELL = ["sheet", "row", "col"]


def successive_deliveries(report_files: DataFrame) -> DataFrame:
    """file_id and previous_file_id of each workbook that was delivered before
    under the same name and for the same entity, in order of arrival."""
    arrivals = Window.partitionBy("file_name", "entity").orderBy("received_at", "file_id")
    named = report_files.where(is_workbook_name("file_name")).select("file_id", "file_name", "received_at", entity_folder("path").alias("entity"))
    return named.withColumn("previous_file_id", F.lag("file_id").over(arrivals)).where("previous_file_id IS NOT NULL").select(
        "file_id", "previous_file_id")


def resubmission_changes(report_files: DataFrame, cells: DataFrame) -> DataFrame:
    """Each cell whose text differs from the delivery before: added, removed or
    changed. A cell without text counts as missing.

    Every delivery takes part in up to two comparisons, as the newer and as the
    older one. Its cells are sent to both and meet by position, so the cells are
    read once and a changed report costs no more than an equal one.
    """
    pairs = successive_deliveries(report_files)
    sides = pairs.select(F.col("file_id").alias("side"), "file_id", "previous_file_id", F.lit(True).alias("newer")).unionByName(
        pairs.select(F.col("previous_file_id").alias("side"), "file_id", "previous_file_id", F.lit(False).alias("newer")))
    texts = cells.where("text IS NOT NULL").select(F.col("file_id").alias("side"), *CELL, "text")
    compared = texts.join(sides, "side").groupBy("file_id", "previous_file_id", *CELL).agg(
        F.max(F.when(~F.col("newer"), F.col("text"))).alias("old_text"), F.max(F.when(F.col("newer"), F.col("text"))).alias("new_text"))
    change = F.when(F.col("old_text").isNull(), "added").when(F.col("new_text").isNull(), "removed").otherwise("changed")
    return compared.where("NOT old_text <=> new_text").select(
        "file_id", "previous_file_id", *CELL, change.alias("change"), "old_text", "new_text")
