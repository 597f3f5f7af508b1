"""Line-first quality rules.

Every line of a document is judged on its own by punctuation, navigation
and boilerplate rules. Lines that fail are removed, and a document that
loses too much of its text with them is rejected. Measures over the whole
text (length, repetition) reject the rest of the junk. Everything is a
column expression over one row, so the work needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statement_marts.functions.columns import let
from statement_marts.llm.text import documents, has_word, rows_where, split_words

SYMBOLS = "#*$%&|<>"

# Notices that pages repeat around their content.
BOILERPLATE = (
    "(?i)all rights reserved|cookie (policy|settings)|accept (all )?cookies|terms of (use|service)|privacy policy"
    "|enable javascript|sign (in|up) (to|for)|log in to|subscribe to our|click here|back to top|skip to content"
)


def line_passes(line: Column, boilerplate_chars: int = 200) -> Column:
    """The three line rules.

    Punctuation: at most one doubled mark ('!!') or run of symbols in 25
    characters. Navigation: at most two separators ('|', '»', '·').
    Boilerplate: no stock notice in a line of up to boilerplate_chars
    characters (longer lines are running text that may mention one).
    """
    noisy = F.regexp_count(line, F.lit("[!?]{2,}|[#*$%&<>]+"))
    separators = F.regexp_count(line, F.lit("[|»·]"))
    stock = (F.length(line) <= boilerplate_chars) & line.rlike(BOILERPLATE)
    return (noisy * 25 <= F.length(line)) & (separators < 3) & ~stock


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Windows sorted by hash stand beside their repeats. The places of these,
    sorted again, cover up to three words each.
    """
    windows = let(words, lambda w: F.when(F.size(w) > 2, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("gram"), i.alias("at"))))))
    places = let(windows, lambda g: F.sort_array(F.transform(
        F.filter(g, lambda x, k: x["gram"].eqNullSafe(F.get(g, k - 1)["gram"]) | x["gram"].eqNullSafe(F.get(g, k + 1)["gram"])),
        lambda x: x["at"])))
    covered = let(places, lambda p: F.zip_with(
        p, F.slice(p, 2, F.greatest(F.size(p), F.lit(1))), lambda at, following: F.least(F.lit(3), F.coalesce(following - at, F.lit(3)))))
    return F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0))


def judge_documents(docs: DataFrame, min_kept_share: float = 0.5) -> DataFrame:
    """Judge every row of docs, which needs a text column.

    Returns the input row as the struct 'row' with its measures:
    n_words and word_chars (words between white space and the characters in
    them), n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words inside three-word windows that occur twice or
    more), base_failed (under 50 words, or more than half of them repeated),
    clean_text (the lines that pass) and kept.

    A null text counts as empty and is rejected. Repeated rows are judged
    alike, each on its own. Further columns of docs, whatever their names,
    stay inside 'row'.
    """
    texts = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("body"))
    split = texts.select(
        "row", "body", split_words(F.col("body")).alias("words"), F.filter(F.split("body", "\n"), has_word).alias("lines"))
    counted = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length("body").alias("n_chars"),
        F.array_join(F.filter("lines", lambda line: line_passes(line)), "\n").alias("clean_text"),
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.length("clean_text") >= min_kept_share * F.col("n_chars"))).alias("kept"),
        "clean_text",
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents worth keeping, without their failing lines.

    Same columns as docs; text is the cleaned text and n_chars, where there
    is such a column, its length.
    """
    row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType))
    return rows_where(judge_documents(docs), F.col("kept"), row)


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(documents(spark, folder)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.length("clean_text").cast("long").alias("clean_chars"),
    )
