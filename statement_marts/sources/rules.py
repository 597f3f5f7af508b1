"""Extraction rules: per report, per sheet, the labels to look for and the
standard indicator name each label maps to.

A rule entry holds one report's JSON object:

    {"<sheet>": {"rows to extract": ["<label>", ...],
                 "standardization": {"<label>": "<indicator>", ...}}, ...}

The JSON is parsed on the executors with from_json and a fixed schema; no
rule is ever collected to the driver. When a key repeats inside one object
the last occurrence wins, as when the object is loaded as a dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statement_marts.functions.columns import let
from statement_marts.functions.text import normalize_label

ROWS_KEY = "rows to extract"
RULE_SCHEMA = (
    "map<string, struct<`rows to extract`: array<string>, standardization: map<string, string>>>"
)


def read_rule_files(spark: SparkSession, folder: str) -> DataFrame:
    """The entries of all '<rule key>.json' files under folder, each an
    object from report file names to their rules: rule_key, file_name,
    spec_json and entry_id (rule key and file name)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").option("recursiveFileLookup", "true").load(folder)
    reports = F.from_json(F.decode("content", "UTF-8"), "map<string, string>")
    return files.select(
        F.regexp_extract("path", r"([^/]*)\.json$", 1).alias("rule_key"), F.explode(reports).alias("file_name", "spec_json"),
    ).withColumn("entry_id", F.concat_ws("/", "rule_key", "file_name"))


def _last_per_key(entries: F.Column) -> F.Column:
    """Keep only the last entry of each key in an array of map entries."""
    n = F.size(entries)
    return F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, n - i - 1), lambda x: x["key"] == e["key"]),
    )


def spread(entries: DataFrame) -> DataFrame:
    """Spread rule entries over all task slots before parsing when they come
    in fewer input partitions (a single Parquet row group is one task); the
    shuffle moves only the small rule table."""
    slots = entries.sparkSession.sparkContext.defaultParallelism
    if entries.rdd.getNumPartitions() < slots:
        return entries.repartition(slots)
    return entries


def parse_rule_sheets(rule_entries: DataFrame) -> DataFrame:
    """One row per (entry, sheet): the sheet's label list (NULL when the
    sheet has no 'rows to extract' key) and its standardization entries.

    Entries whose JSON is not an object of objects give no row; `valid`
    on parse_rule_entries tells them apart.
    """
    rule_entries = spread(rule_entries)
    parsed = F.from_json("spec_json", RULE_SCHEMA)
    sheets = let(F.map_entries(parsed), _last_per_key)
    return (
        rule_entries.select("entry_id", "rule_key", "file_name",
                            F.posexplode(sheets).alias("sheet_pos", "s"))
        .select("entry_id", "rule_key", "file_name", "sheet_pos",
                F.col("s.key").alias("sheet"),
                F.col(f"s.value.`{ROWS_KEY}`").alias("labels"),
                F.coalesce(F.map_entries(F.col("s.value.standardization")),
                           F.array().cast("array<struct<key:string,value:string>>")).alias("std"))
    )


def parse_rule_entries(rule_entries: DataFrame) -> DataFrame:
    """Each entry with valid = its JSON parses as an object of objects."""
    parsed = F.from_json("spec_json", RULE_SCHEMA)
    objects = ~F.exists(F.map_values(parsed), lambda v: v.isNull())
    return rule_entries.withColumn("valid", F.coalesce(objects, F.lit(False)))


def standard_name(std_entries: F.Column, label: F.Column) -> F.Column:
    """The indicator a label maps to: the last standardization entry whose
    key equals the label exactly, else the label itself."""
    hits = F.filter(std_entries, lambda e: e["key"] == label)
    return F.coalesce(F.try_element_at(hits, F.lit(-1))["value"], label)


def rule_labels(rule_entries: DataFrame, sheets: DataFrame | None = None) -> DataFrame:
    """Flatten rules to one row per listed label (rule_scan).

    A sheet without a label list gives one row with has_label_list false; an
    empty list gives one row with has_label_list true; both have NULL
    ordinal, label, label_norm, indicator and winner. winner marks, among
    labels of the same file and sheet with the same normalised form, the
    one listed last: it is the one the matcher uses. sheets may be given
    when the entries are already parsed (parse_rule_sheets).
    """
    sheets = parse_rule_sheets(rule_entries) if sheets is None else sheets
    rows = sheets.select(
        "entry_id", "rule_key", "file_name", "sheet", "std",
        F.col("labels").isNotNull().alias("has_label_list"),
        F.posexplode_outer("labels").alias("ordinal", "label"),
    )
    rows = rows.withColumns({
        "label_norm": F.when(F.col("ordinal").isNotNull(), normalize_label("label")),
        "indicator": F.when(F.col("ordinal").isNotNull(), standard_name(F.col("std"), F.col("label"))),
    })
    w = Window.partitionBy("file_name", "sheet", "label_norm")
    winner = F.when(F.col("ordinal").isNotNull(), F.col("ordinal") == F.max("ordinal").over(w))
    return rows.select(
        "rule_key", "file_name", "sheet", "has_label_list", "ordinal", "label",
        "label_norm", "indicator", winner.alias("winner"), "entry_id", "std",
    )


RULE_SCAN_COLUMNS = ["rule_key", "file_name", "sheet", "has_label_list", "ordinal", "label",
                     "label_norm", "indicator", "winner"]


def sheet_rules(rule_entries: DataFrame, sheets: DataFrame | None = None) -> DataFrame:
    """One row per (file_name, rule_key, sheet) named by a rule, with
    has_label_list true when a label list is configured for it."""
    return (
        (parse_rule_sheets(rule_entries) if sheets is None else sheets)
        .groupBy("file_name", "rule_key", "sheet")
        .agg(F.max(F.col("labels").isNotNull()).alias("has_label_list"))
    )


def catalog_labels(label_catalog: DataFrame) -> DataFrame:
    """The catalog of known English and French labels, one normalised label
    per row, for rule authors. The catalog carries no indicator names."""
    return (
        label_catalog.select("sheet", F.posexplode("labels").alias("ordinal", "label"))
        .withColumn("label_norm", normalize_label("label"))
    )
