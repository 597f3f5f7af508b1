"""Workbooks ingested continuously as they land in the inbox.

The inbox listing (one row per delivered file, the report_files schema)
arrives as Parquet files; each micro-batch extracts and loads the accepted
workbooks it lists, exactly as the batch load does, under a load id made
from the batch id. Facts and rejects of a batch replace anything an earlier
attempt of the same batch wrote, and the batch is committed to the load log
last, so re-running a batch after a failure changes nothing and a restart
from the checkpoint neither loses nor repeats a file. Late arrivals load
like any other: nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from statement_marts.plans.inbox_jobs import load_reports_once
from statement_marts.sources.tables import REPORT_FILES_SCHEMA


def start_report_ingest(spark: SparkSession, inbox_listing: str, cells: DataFrame, rule_entries: DataFrame,
                        root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start ingesting the listing files under inbox_listing into root (see
    plans.inbox_jobs.load_reports_once for the layout under root)."""
    reader = spark.readStream.schema(REPORT_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    listing = reader.parquet(inbox_listing)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_reports_once(batch.sparkSession, batch, cells, rule_entries, root, f"batch-{batch_id:012d}")

    writer = listing.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
