"""Fixed schemas and readers for the input tables, and the shared work folder.

Every input is read with an explicit schema, so a scan never infers types
and a changed file cannot silently change a column's type. Reading through
these functions keeps filters and column pruning visible to Catalyst: the
Parquet scans show PushedFilters and a pruned ReadSchema.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("sheet_names", T.ArrayType(T.StringType())),
])

SHEET_CELLS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
])

RULE_ENTRIES_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("rule_key", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("spec_json", T.StringType()),
])

LABEL_CATALOG_SCHEMA = T.StructType([
    T.StructField("sheet", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
])

CLEANED_CELLS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

# The five columns of a fact as the loader produces it.
FACT_SCHEMA = T.StructType([
    T.StructField("IndicatorName", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("IndicatorValue", T.DoubleType()),
    T.StructField("Bank", T.StringType()),
    T.StructField("Type", T.StringType()),
])

STAGING_FACTS_SCHEMA = T.StructType(
    FACT_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampNTZType())]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

SCHEMAS = {
    "report_files": REPORT_FILES_SCHEMA,
    "sheet_cells": SHEET_CELLS_SCHEMA,
    "rule_entries": RULE_ENTRIES_SCHEMA,
    "label_catalog": LABEL_CATALOG_SCHEMA,
    "cleaned_cells": CLEANED_CELLS_SCHEMA,
    "staging_facts": STAGING_FACTS_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table, '<folder>/<name>.parquet', with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    It is the folder named by spark.checkpoint.dir (or set with
    SparkContext.setCheckpointDir). On a cluster a job must not fall back to
    a machine-local folder, so this raises when none is configured; only a
    local-mode session, where the local disk is the shared disk, gets a
    fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="statement-marts-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder "
            "(for example on HDFS or an object store) for job output"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_folder(spark)}/statement_marts/{job}-{uuid.uuid4().hex[:12]}"
