"""Word and line helpers shared by the text operators, as column functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space: blank, tab, line feed, vertical tab, form feed, return.
SPACE = " \t\n\x0b\x0c\r"
TEXT_BYTES = 6 << 20  # of texts that a task works on together


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def split_words(text: Column) -> Column:
    """Words between ASCII white space; an empty array for a blank text."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))


def has_word(line: Column) -> Column:
    """Whether a line holds anything but white space."""
    return F.btrim(line, F.lit(SPACE)) != ""


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.when(text.rlike("[^\\x00-\\x7F]"), F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.lower(text))


def rows_where(df: DataFrame, condition: Column, row: Column) -> DataFrame:
    """The fields of the struct row as columns, for rows of df that meet the
    condition.

    Unlike where(), this isn't pushed below the columns it reads, which would
    compute expensive ones twice.
    """
    return df.select(F.explode(F.when(condition, F.array(row))).alias("row")).select("row.*")


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about TEXT_BYTES of text, whole rows each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, done + TEXT_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end
