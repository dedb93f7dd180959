"""Landing ingest: bus records of the event topics into labelled landing batches.

Each micro-batch lands every record of the subscribed topics -- repeated
deliveries and undecodable values included, as raw UTF-8 text -- under the
label ``yyyy-MM-dd_HH-mm_batch`` of the micro-batch's time.  Spark's file sink
commits a batch's files in its log before the checkpoint records the source
offsets as done, so a crash between the two replays the batch without
duplicating it for readers, and a restart resumes after the last landed
record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.functions.labels import batch_label
from cartflow.sources.landing import read_landing


def landing_rows(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, data, batch_id`` for bus records.

    In a streaming query ``current_timestamp()`` is fixed per micro-batch, so
    all rows of one micro-batch share one label.
    """
    return records.select(
        "topic",
        "partition",
        "offset",
        F.col("value").cast("string").alias("data"),
        batch_label(F.current_timestamp()).alias("batch_id"),
    )


def start_ingest(records: DataFrame, landing: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start landing a stream of bus records as JSON Lines partitioned by batch label.

    With ``available_now`` the query lands everything available (in
    micro-batches bounded by the source's per-trigger limit) and stops;
    otherwise it runs every ``processing_time``.
    """
    writer = (
        landing_rows(records)
        .writeStream.format("json")
        .partitionBy("batch_id")
        .option("path", landing)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _landed_since(spark: SparkSession, landing: str, label: str) -> int:
    """Records in the landing batches from ``label`` on; only their partitions are read."""
    try:
        return read_landing(spark, landing).filter(F.col("batch_id") >= label).count()
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing) and "UNABLE_TO_INFER" not in str(missing):
            raise
        return 0


def _counted(records: DataFrame, landing: str, run: Callable[[], None]) -> int:
    """Call ``run`` and return how many records it landed."""
    spark = records.sparkSession
    label = spark.range(1).select(batch_label(F.current_timestamp())).first()[0]
    before = _landed_since(spark, landing, label)
    run()
    return _landed_since(spark, landing, label) - before


def ingest_available(records: DataFrame, landing: str, checkpoint: str) -> int:
    """Land everything available now, wait for it, and return the number of records landed."""
    return _counted(records, landing, lambda: start_ingest(records, landing, checkpoint).awaitTermination())


def ingest_for(records: DataFrame, landing: str, checkpoint: str, seconds: float,
               processing_time: str = "5 seconds") -> int:
    """Land records for ``seconds`` of wall-clock time, then stop; returns the number landed.

    The query runs on a processing-time trigger and is stopped after the
    window; a micro-batch in flight either commits or is replayed by the next
    run from the checkpoint, so nothing is lost or landed twice.
    """

    def run() -> None:
        query = start_ingest(records, landing, checkpoint, available_now=False, processing_time=processing_time)
        try:
            query.awaitTermination(seconds)
        finally:
            query.stop()

    return _counted(records, landing, run)
