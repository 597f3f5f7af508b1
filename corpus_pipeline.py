"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where docs is what the stage before
it kept and folder holds the input tables, and returns a DataFrame. All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statement_marts.llm import decontamination, line_templates, packing, quality, simhash
from statement_marts.llm.storage import stored
from statement_marts.llm.text import documents


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Failing lines go, and documents that lose too much with them."""
    return quality.clean_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that recur across documents stay in the first document only."""
    return line_templates.without_recurring_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.one_of_each(docs, shingle_words=3, max_bits=2)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of benchmark items are cut out."""
    return decontamination.without_benchmark_passages(docs, decontamination.benchmark(spark, folder))


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What is left becomes sequences of 4096 token ids."""
    return packing.pack(docs, packing.word_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents of a folder, keeping each result as
    a table; returns the pieces of the packed sequences."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
