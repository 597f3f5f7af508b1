"""Quarterly metrics kept current while staged facts arrive as a stream.

Facts land as Parquet files in a folder; a Structured Streaming aggregation
keeps the eight sums per (Bank, Date, Account) in its state store, so every
arriving fact updates its group whatever its date: late facts are never
dropped (there is no watermark, and the state is keyed by bank and date,
which stays bounded by the number of statements). Each micro-batch appends
the groups it changed, tagged with its batch id, to a change table; the
current metrics are the latest version of each group. Re-running a batch
after a failure rewrites the same rows, and the checkpoint makes a restart
resume after the last committed batch, so no fact is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statement_marts.operators.metrics import METRICS_COLUMNS, intermediate_metrics
from statement_marts.sources.tables import STAGING_FACTS_SCHEMA

KEY = ["Bank", "Date", "Account"]


def start_metrics_stream(spark: SparkSession, landing: str, changes: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from the fact files under landing."""
    reader = spark.readStream.schema(STAGING_FACTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    facts = reader.parquet(landing)
    metrics = intermediate_metrics(facts)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(changes))

    writer = (metrics.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_changes))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_metrics(spark: SparkSession, changes: str) -> DataFrame:
    """The latest version of every group written by the stream."""
    latest = Window.partitionBy(*KEY).orderBy(F.desc("batch_id"))
    rows = spark.read.parquet(changes)
    return (rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .select(*METRICS_COLUMNS))
