"""Running all-time aggregates over the landing stream, instead of recomputing history on refresh.

Clean transaction lines and clean user events are derived from each new
landing file exactly as in the batch transform, then aggregated with
Structured Streaming state (checkpointed, RocksDB-backed when the session
selects it).  Each trigger's output is written by ``foreachBatch`` into its own
``epoch=<n>`` partition with dynamic overwrite, so a replayed trigger rewrites
only itself; readers take, per key, the value of the latest epoch.

``complete`` mode emits every key on every trigger; ``update`` mode emits only
keys that changed, which keeps the output proportional to new data when the
key space (users) is large.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartflow.functions.money import DASHBOARD_NEGATED
from cartflow.operators import envelopes, kpis, metrics
from cartflow.plans.landing import facts_from_envelopes
from cartflow.schemas import MONEY


def clean_frames(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean transaction lines and clean user events of a (streaming) frame of landing files."""
    return facts_from_envelopes(envelopes.explode_envelopes(files))


def running_total_sales(lines: DataFrame) -> DataFrame:
    """One row ``total_sales``: the line-grain sum of ``total`` (null until a clean line arrives)."""
    return lines.agg(F.sum("total").alias("total_sales"))


def running_revenue_by_product(lines: DataFrame) -> DataFrame:
    """``product_name, revenue``: signed line revenue, refunds negated."""
    return metrics.revenue_by_product(lines, DASHBOARD_NEGATED)


def running_spend_by_user(lines: DataFrame) -> DataFrame:
    """``user_id, spend``: line-grain sum of ``total`` per user."""
    return metrics.spend_by_user(lines)


def running_purchases_by_country(lines: DataFrame) -> DataFrame:
    """``country, purchases``: clean lines per billing country."""
    return metrics.purchases_by_country(lines)


def running_events_by(events: DataFrame, column: str, name: str) -> DataFrame:
    """``column, name``: clean events per value of ``column``."""
    return metrics.count_by(events, column, name)


def kpi_totals(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Per-key running totals behind the seven KPIs, as ``kind, key, amount, n`` rows.

    Each clean line contributes to the overall total, its user's spend, its
    product's and its country's line counts; each clean event to its browser,
    user and event type.  One keyed aggregation then keeps all of them.
    """
    zero = F.lit(None).cast(MONEY)

    def facet(kind: str, key: Column, amount: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), key.cast("string").alias("key"), amount.cast(MONEY).alias("amount"))

    line_facets = lines.select(
        F.explode(
            F.array(
                facet("total", F.lit(""), F.col("total")),
                facet("spend", F.col("user_id"), F.col("total")),
                facet("product", F.col("product_name"), zero),
                facet("country", F.col("country"), zero),
            )
        ).alias("f")
    )
    event_facets = events.select(
        F.explode(
            F.array(
                facet("browser", F.col("browser"), zero),
                facet("user", F.col("user_id"), zero),
                facet("event_type", F.col("event_type"), zero),
            )
        ).alias("f")
    )
    facets = line_facets.unionByName(event_facets).select("f.*")
    return facets.groupBy("kind", "key").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))


def chart_totals(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Running totals behind the three ranking charts, as ``kind, key, revenue, n`` rows."""
    revenue = metrics.with_signed_revenue(lines, DASHBOARD_NEGATED).select(
        F.lit("product").alias("kind"), F.col("product_name").alias("key"), F.col("revenue").cast("decimal(28,2)").alias("revenue"))
    types = events.select(F.lit("event_type").alias("kind"), F.col("event_type").alias("key"), F.lit(None).cast("decimal(28,2)").alias("revenue"))
    return revenue.unionByName(types).groupBy("kind", "key").agg(F.sum("revenue").alias("revenue"), F.count("*").alias("n"))


CHART_TOTALS = T.StructType([T.StructField("kind", T.StringType()), T.StructField("key", T.StringType()),
                             T.StructField("revenue", T.DecimalType(38, 2)), T.StructField("n", T.LongType())])


def charts_from_totals(totals: DataFrame) -> DataFrame:
    """The three charts, ``chart, rank, subject, revenue, count``, from ``chart_totals``."""
    revenue = totals.filter("kind = 'product'").select(F.col("key").alias("product_name"), "revenue")
    types = totals.filter("kind = 'event_type'").select(F.col("key").alias("event_type"), F.col("n").alias("count"))
    return kpis.charts(revenue, types).toDF("chart", "rank", "subject", "revenue", "count")


# Schema of the running totals kept by :func:`kpi_totals`.
KPI_TOTALS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("amount", T.DecimalType(28, 2)),
        T.StructField("n", T.LongType()),
    ]
)


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """The seven KPI rows from ``kind, key, amount, n`` totals (ties: smallest key)."""
    kind, amount, n, key = F.col("kind"), F.col("amount"), F.col("n"), F.col("key")

    def largest(k: str, measure: Column) -> Column:
        return F.min(F.when(kind == k, F.struct((-measure).alias("m"), key.alias("k"), measure.alias("v"))))

    w = totals.agg(
        F.max(F.when(kind == "total", amount)).alias("total"),
        largest("spend", amount).alias("spender"),
        F.min(F.when(kind == "product", F.struct(key.alias("k"), n.alias("v")))).alias("first_product"),
        largest("country", n).alias("country"),
        largest("browser", n).alias("browser"),
        largest("user", n).alias("user"),
        largest("event_type", n).alias("event_type"),
    )
    row = kpis.kpi_row
    rows = F.array(
        row("total_sales", F.lit(None), F.col("total"), None),
        row("top_spender", F.col("spender.k"), F.col("spender.v"), None),
        row("most_bought_product", F.col("first_product.k"), None, F.col("first_product.v")),
        row("top_country", F.col("country.k"), None, F.col("country.v")),
        row("most_used_browser", F.col("browser.k"), None, F.col("browser.v")),
        row("most_active_user", F.col("user.k"), None, F.col("user.v")),
        row("top_event_type", F.col("event_type.k"), None, F.col("event_type.v")),
    )
    return w.select(F.inline(rows)).filter(F.col("amount").isNotNull() | F.col("count").isNotNull())


def _epoch_writer(out: str):
    def run(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn("epoch", F.lit(epoch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(out)
        )

    return run


def start_running(aggregate: DataFrame, out: str, checkpoint: str, mode: str = "update",
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining ``aggregate`` (a streaming aggregation); each trigger's output lands in ``out``.

    ``out`` belongs to ``checkpoint``: epoch numbers restart with a new
    checkpoint, so a new checkpoint needs a new output folder.
    """
    writer = (
        aggregate.writeStream.outputMode(mode)
        .foreachBatch(_epoch_writer(out))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _stored(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame | None:
    stored_schema = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    try:
        stored = spark.read.schema(stored_schema).parquet(out)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None
    snapshot = latest_snapshot(spark, out)
    if snapshot is None:
        return stored
    path, covered = snapshot
    # Epochs up to the snapshot are pruned by partition; the snapshot stands in for them.
    since = stored.filter(F.col("epoch") > F.lit(covered))
    return since.unionByName(spark.read.schema(stored_schema).parquet(path))


def read_running(spark: SparkSession, out: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current value per key of a running aggregate written by :func:`start_running`.

    Returns the columns of ``schema`` (keys and values); empty when nothing
    has been written yet.  After :func:`snapshot_running`, only the latest
    snapshot and the epochs after it are read.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    stored = _stored(spark, out, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


SNAPSHOT_LOG = "_snapshot_log"
SNAPSHOTS = "_snapshots"


def latest_snapshot(spark: SparkSession, out: str) -> tuple[str, int] | None:
    """``(path, last epoch covered)`` of the newest snapshot below ``out``, if any."""
    try:
        log = spark.read.schema("path string, covered long, committed_at timestamp").json(f"{out}/{SNAPSHOT_LOG}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None
    row = log.orderBy(F.col("covered").desc(), F.col("committed_at").desc()).first()
    return None if row is None else (row["path"], int(row["covered"]))


def snapshot_running(spark: SparkSession, out: str, schema: T.StructType, keys: Sequence[str]) -> str | None:
    """Fold the epochs written so far into one snapshot of each key's latest value.

    The snapshot is written in full before an entry naming it is appended to
    the snapshot log, so readers switch to it in one step; the query may keep
    writing newer epochs meanwhile.  Older epoch folders are left in place
    (readers no longer scan them) for a retention policy to remove.
    """
    stored = _stored(spark, out, schema)
    if stored is None:
        return None
    covered = stored.agg(F.max("epoch")).first()[0]
    if covered is None:
        return None
    values = [f.name for f in schema.fields if f.name not in keys]
    upto = stored.filter(F.col("epoch") <= F.lit(covered))
    latest = upto.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    rows = latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], F.lit(covered).cast("long").alias("epoch"))
    path = f"{out}/{SNAPSHOTS}/s-{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(path)
    entry = spark.createDataFrame([(path, int(covered))], "path string, covered long").withColumn(
        "committed_at", F.current_timestamp()
    )
    entry.coalesce(1).write.mode("append").json(f"{out}/{SNAPSHOT_LOG}")
    return path
