"""Cleaned sheets: one column holding 'Results', the two header dates, then
(indicator, value 1, value 2) repeated. Reading them back into facts and
counting what they hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statement_marts.functions.dates import with_period_dates
from statement_marts.functions.text import bank_from_file_name, parse_amount

CLEANED_KEY = ["file_name", "sheet"]


def fold_triples(cleaned: DataFrame) -> DataFrame:
    """Every three rows of a cleaned sheet become one (name, v1, v2) row;
    grp 0 is the header. A missing cell is NULL."""
    slot = F.col("row") % 3
    return (
        cleaned.withColumn("grp", (F.col("row") / 3).cast("int"))
        .groupBy(*CLEANED_KEY, "grp")
        .agg(*[F.max(F.when(slot == i, F.col("text"))).alias(n) for i, n in enumerate(("name", "v1", "v2"))])
    )


def cleaned_headers(triples: DataFrame) -> DataFrame:
    """Header dates of each cleaned sheet, parsed with the format inferred
    from the first one; ok is false when either does not parse."""
    head = with_period_dates(triples.where(F.col("grp") == 0).select(
        *CLEANED_KEY, F.col("v1").alias("date1_text"), F.col("v2").alias("date2_text")),
        "date1_text", "date2_text")
    sheets = triples.select(*CLEANED_KEY).distinct()
    return (sheets.join(head, CLEANED_KEY, "left")
            .withColumn("ok", F.col("date1").isNotNull() & F.col("date2").isNotNull()))


def cleaned_to_facts(cleaned: DataFrame, bank: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(facts, rejected sheets) from cleaned sheets.

    bank is the bank's name, by default taken from file_name.

    Each body triple with a name gives (name, date1, amount(v1)) and
    (name, date2, amount(v2)); a sheet whose dates do not parse gives
    nothing and is returned as rejected. Nothing is deduplicated.
    """
    triples = fold_triples(cleaned)
    headers = cleaned_headers(triples)
    ok = headers.where("ok").select(*CLEANED_KEY, "date1", "date2")
    body = triples.where((F.col("grp") > 0) & F.col("name").isNotNull() & (F.col("name") != ""))
    rows = body.join(ok, CLEANED_KEY)
    pairs = F.array(F.struct(F.col("date1").alias("Date"), F.col("v1").alias("v")),
                    F.struct(F.col("date2").alias("Date"), F.col("v2").alias("v")))
    facts = rows.select("name", "file_name", "sheet", F.inline(pairs)).select(
        F.col("name").alias("IndicatorName"), "Date", parse_amount("v").alias("IndicatorValue"),
        (bank_from_file_name("file_name") if bank is None else bank).alias("Bank"), F.col("sheet").alias("Type"))
    rejected = headers.where(~F.col("ok")).select(*CLEANED_KEY, F.lit("bad date").alias("reason"))
    return facts, rejected


def extraction_counts(cleaned: DataFrame) -> DataFrame:
    """Cells, triples (cells div 3, which counts the header group as a
    triple) and matches (triples - 1) per cleaned sheet."""
    triples = (F.col("cells") / 3).cast("bigint")
    return (cleaned.groupBy(*CLEANED_KEY).agg(F.count("*").alias("cells"))
            .withColumn("triples", triples)
            .withColumn("matches", F.greatest(F.col("triples") - 1, F.lit(0)).cast("bigint")))
