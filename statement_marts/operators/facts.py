"""Operators on stored facts: repeats, exact deduplication and keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_KEY = ["Bank", "Type", "IndicatorName", "Date"]


def repeated_fact_keys(facts: DataFrame) -> DataFrame:
    """Figures stored more than once under one (Bank, Type, IndicatorName,
    Date), with how many distinct values they carry and the first and last
    value loaded. Comparative dates printed in several reports, double
    loads and restatements all show up here."""
    order_first = F.struct("loaded_at", "IndicatorValue")
    return (
        facts.groupBy(*FACT_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("IndicatorValue").alias("distinct_values"),
            F.min_by("IndicatorValue", order_first).alias("first_value"),
            F.max_by("IndicatorValue", order_first).alias("last_value"),
        )
        .where(F.col("rows") > 1)
    )


def distinct_facts(facts: DataFrame) -> DataFrame:
    """One row per distinct fact, keeping its earliest load time. Different
    values under one key stay separate rows. Idempotent."""
    return (
        facts.groupBy("IndicatorName", "Date", "IndicatorValue", "Bank", "Type")
        .agg(F.min("loaded_at").alias("loaded_at"))
    )


def newest_per_key(facts: DataFrame) -> DataFrame:
    """The newest row of each fact key: greatest loaded_at, then greatest
    value. Associative and idempotent, so merging batches in any order or
    size gives the same table."""
    newest = F.max_by(F.struct("IndicatorValue", "loaded_at"), F.struct("loaded_at", "IndicatorValue"))
    return (
        facts.groupBy(*FACT_KEY).agg(newest.alias("n"))
        .select(*FACT_KEY, "n.IndicatorValue", "n.loaded_at")
    )


def merge_restated(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming facts into a keyed table: new keys are inserted and an
    existing key takes the incoming value only when that row is newer."""
    cols = [*FACT_KEY, "IndicatorValue", "loaded_at"]
    return newest_per_key(current.select(*cols).unionByName(incoming.select(*cols)))
