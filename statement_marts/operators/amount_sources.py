"""What the amounts in the marts are made of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statement_marts.functions.text import STANDARD_INDICATORS, bank_from_file_name, entity_folder
from statement_marts.operators.metrics import account_type

FACT = ["file_id", "sheet", "seq", "slot"]
FIGURE = ["Type", "IndicatorName", "Date", "series", "entity"]


def mart_amount_sources(lineage: DataFrame, report_files: DataFrame) -> DataFrame:
    """Split each indicator's staged sum by the state of its facts.

    lineage are traced facts, read twice. An amount from a wrong cell is
    misplaced, one that became 0 on its way is lost. Of the sound facts that
    state one figure, as repeated deliveries and comparatives do, the newest
    file's is counted and the others are repeated. staged is the sum of counted,
    repeated and misplaced. Facts without a standard indicator are left out.
    """
    files = report_files.select(
        "file_id", "received_at", bank_from_file_name("file_name").alias("Bank"), entity_folder("path").alias("entity"),
        F.regexp_replace("file_name", "(?s)Q[^Q]*$", "").alias("series"))
    state = F.when(F.col("misplaced"), "misplaced").when(F.col("lost"), "lost").otherwise("sound")
    facts = lineage.where(F.col("IndicatorName").isin(*STANDARD_INDICATORS)).select(
        *FACT, "IndicatorName", "Date", "IndicatorValue", F.col("sheet").alias("Type"), state.alias("state")).join(files, "file_id")
    newest = F.struct("received_at", "file_id", -F.col("slot"), -F.col("seq"))
    counted = (facts.where("state = 'sound'").groupBy(*FIGURE).agg(F.max_by(F.struct(*FACT), newest).alias("fact"))
               .select("fact.*", F.lit(True).alias("is_newest")))
    split = facts.join(counted, FACT, "left").withColumn("state", F.when(F.col("state") != "sound", F.col("state")).when(
        F.col("is_newest"), "counted").otherwise("repeated"))

    def total(name: str) -> F.Column:
        return F.sum(F.when(F.col("state") == name, F.col("IndicatorValue")).otherwise(0.0)).alias(name)

    return split.groupBy("Bank", "Date", account_type().alias("Account"), "IndicatorName").agg(
        F.sum("IndicatorValue").alias("staged"), total("counted"), total("repeated"), total("misplaced"),
        F.count_if(F.col("state") == "lost").alias("lost_facts"))
