"""Live sales per hour of the transactions' own time, with late messages set aside.

A transaction is late when it reached the bus more than a given time after its own
time.  That is judged for each record by itself, so whatever arrived before makes no
difference, as it would with a watermark.  Each micro-batch writes its sums and its late
records under its own number; a micro-batch that is repeated after a failure replaces
what it wrote before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.functions.json_codec import iso_time
from cartflow.operators.decode import decode_payloads, record_text
from cartflow.schemas import TRANSACTION_TOPIC, TRANSACTION

SALES = "hour timestamp, currency string, transactions long, sales decimal(28,2), epoch long"
LATE = "topic string, partition int, offset long, event_time timestamp, broker_time timestamp, currency string, total decimal(18,2), epoch long"
DAY_SECONDS = 24 * 3600


def timed_transactions(records: DataFrame, limit_seconds: int = DAY_SECONDS) -> DataFrame:
    """Transactions with a time, total and currency, and whether each is ``late``."""
    fields = [TRANSACTION[name] for name in ("timestamp", "currency", "total")]
    texts = record_text(records.filter(F.col("topic") == TRANSACTION_TOPIC)).withColumnRenamed("timestamp", "broker_time")
    found = decode_payloads(texts, "data", type(TRANSACTION)(fields), ("topic", "partition", "offset", "broker_time"))
    found = found.withColumn("event_time", iso_time(F.col("timestamp"))).drop("timestamp").dropna(subset=["event_time", "currency", "total"])
    late = F.unix_micros("broker_time") - F.unix_micros("event_time") > limit_seconds * 1_000_000
    return found.withColumn("late", F.coalesce(late, F.lit(False)))


def start_hourly_sales(records: DataFrame, out: str, checkpoint: str, limit_seconds: int = DAY_SECONDS,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start summing a stream of bus records below ``out``, which belongs to ``checkpoint``."""
    def write(batch: DataFrame, epoch: int) -> None:
        found = timed_transactions(batch, limit_seconds).persist()
        hour = F.window("event_time", "1 hour")["start"]
        sums = found.filter(~F.col("late")).groupBy(hour.alias("hour"), "currency").agg(
            F.count("*").alias("transactions"), F.sum("total").alias("sales"))
        try:
            for rows, name in ((sums, "sales"), (found.filter("late").drop("late"), "late")):
                rows.write.mode("overwrite").parquet(f"{out}/{name}/epoch={epoch}")
        finally:
            found.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], schema)


def read_hourly_sales(spark: SparkSession, out: str) -> DataFrame:
    """``hour, currency, transactions, sales`` over all that has been summed so far."""
    return _read(spark, f"{out}/sales", SALES).groupBy("hour", "currency").agg(
        F.sum("transactions").alias("transactions"), F.sum("sales").cast("decimal(28,2)").alias("sales"))


def read_late(spark: SparkSession, out: str) -> DataFrame:
    """The late transactions set aside, with their place on the bus."""
    return _read(spark, f"{out}/late", LATE).drop("epoch")
