"""Incremental landing-to-gold: each new landing file becomes gold facts and dimensions.

The file stream's checkpoint records which files are done, so a restart reads
only new files.  Each micro-batch runs the batch transform on its files and
writes with dynamic partition overwrite keyed by batch id: a replayed
micro-batch overwrites its own partitions and changes no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.plans.landing import transform_landing, transform_records
from cartflow.sources.landing import read_landing


def write_micro_batch(out: str, landing: str | None = None):
    """The ``foreachBatch`` function that transforms one micro-batch into gold tables below ``out``.

    Records of one batch label may arrive over several micro-batches.  Each of these
    transforms every record landed under its labels in ``landing`` so far, because a
    label's partition is replaced as a whole.
    """

    def run(batch: DataFrame, epoch_id: int) -> None:
        if landing is None:
            transform_landing(batch, out)
            return
        # One label per minute of ingest: a micro-batch holds few.
        labels = [row["batch_id"] for row in batch.select("batch_id").distinct().collect()]
        if labels:
            transform_records(read_landing(batch.sparkSession, landing).filter(F.col("batch_id").isin(labels)), out)

    return run


def start_gold(files: DataFrame, out: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None, landing: str | None = None) -> StreamingQuery:
    """Start turning a stream of landing files (``path, content``) into gold tables below ``out``.

    With ``landing``, the stream holds the bus records landed in that folder
    (``batch_id, topic, data``, as written by the streaming ingest) instead of array
    files.
    """
    writer = files.writeStream.foreachBatch(write_micro_batch(out, landing)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
