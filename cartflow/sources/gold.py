"""The gold store: transaction-line and user-event facts plus six dimensions, stored per batch.

Layout written by cartflow: ``<root>/<fact>/batch_id=<id>/part-*.parquet`` for
the two facts and ``<root>/dimensions/dimension=<name>/batch_id=<id>/`` for the
six dimensions.
Writes use dynamic partition overwrite, so rerunning a batch replaces its
own partition and adds no rows, while other batches stay untouched.

Facts stored by earlier transform runs with one directory per batch carry their batch
directory in a ``batch_dir`` column (``gold/<ingest dir>/<label>_transformed``)
and hold money as inferred doubles; :func:`stored_transaction_lines` turns
them into the typed fact.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.functions.labels import gold_batch_id
from cartflow.functions.money import to_money
from cartflow.schemas import (
    FACT_TRANSACTION_COLUMNS,
    FACT_USER_EVENT_COLUMNS,
    MONEY,
    STORED_TRANSACTION_LINE,
    STORED_USER_EVENT,
)

FACT_TRANSACTIONS = "fact_transactions"
FACT_USER_EVENTS = "fact_user_events"
DIMENSION_COLUMNS = {
    "users": "user_id",
    "products": "product_name",
    "country": "country",
    "currency": "currency",
    "payment_method": "payment_method",
    "browser": "browser",
}


def stored_transaction_lines(stored: DataFrame) -> DataFrame:
    """Typed fact from stored lines: money as ``decimal(18,2)``, ``batch_id`` from ``batch_dir``."""
    return stored.select(
        gold_batch_id(F.col("batch_dir")).alias("batch_id"),
        *[
            to_money(F.col(c)).alias(c) if c in ("unit_price", "total") else F.col(c)
            for c in FACT_TRANSACTION_COLUMNS
        ],
    )


def stored_user_events(stored: DataFrame) -> DataFrame:
    """User-event fact from stored rows, ``batch_id`` from ``batch_dir``."""
    return stored.select(gold_batch_id(F.col("batch_dir")).alias("batch_id"), *FACT_USER_EVENT_COLUMNS)


def read_stored_batches(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """Facts stored one directory per batch (``<root>/<table>/<label>_transformed/part-*.parquet``).

    This is the layout of per-batch appends.  Every Parquet file
    below the table counts, and ``batch_dir`` is rebuilt from the file's
    directory as ``gold/<path below root>``, so :func:`stored_transaction_lines`
    and :func:`stored_user_events` apply unchanged.  ``schema`` lists the stored
    columns (money as double); a missing table reads as empty.
    """
    path = table_dir(root, table)
    full = T.StructType(list(schema.fields) + [T.StructField("batch_dir", T.StringType())])
    try:
        df = (
            spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(path)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], full)
    marker = path.rstrip("/").split(":", 1)[-1] + "/"
    below = F.substring_index(F.col("_metadata.file_path"), marker, -1)
    batch_dir = F.concat(F.lit("gold/"), F.regexp_replace(below, r"/[^/]*$", ""))
    return df.withColumn("batch_dir", batch_dir)


def read_gold_store(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Transaction lines and user events of any gold store below ``root``, ``batch_id`` first.

    Every Parquet file at any depth below ``fact_transactions`` and
    ``fact_user_events`` counts: partitions written by :func:`write_batches`, with
    exact money, and folders of other runs, with money as doubles, also side by
    side.  A missing or empty fact has no rows.
    """
    own = F.col("batch_dir").startswith("gold/batch_id=")
    exact = T.StructType([f for f in _fact_schema().fields if f.name != "batch_id"])
    doubles = T.StructType([f for f in STORED_TRANSACTION_LINE.fields if f.name != "batch_dir"])
    plain = T.StructType([f for f in STORED_USER_EVENT.fields if f.name != "batch_dir"])
    # The filters on the folder pick the files, so each is read with the types that it was written with.
    lines = [stored_transaction_lines(read_stored_batches(spark, root, FACT_TRANSACTIONS, schema).filter(which))
             for schema, which in ((exact, own), (doubles, ~own))]
    events = stored_user_events(read_stored_batches(spark, root, FACT_USER_EVENTS, plain))
    # Partition folders escape their batch, and file paths are escaped once more.
    name = _unescaped(_unescaped(F.regexp_replace("batch_id", "^batch_id=", "")))
    batch = F.when(F.col("batch_id").startswith("batch_id="), name).otherwise(F.col("batch_id"))
    return lines[0].unionByName(lines[1]).withColumn("batch_id", batch), events.withColumn("batch_id", batch)


def _unescaped(path: Column) -> Column:
    """``path`` without percent signs for characters; a plus sign in it is one."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def table_dir(root: str, table: str) -> str:
    """The folder of one gold table below ``root``."""
    return f"{root.rstrip('/')}/{table}"


def clear_batches(df: DataFrame, root: str, table: str, expected: DataFrame) -> None:
    """Empty the stored partitions that ``expected`` (partition values) names and ``df`` has no rows for.

    Dynamic overwriting replaces only partitions that receive a row.  A batch that an
    earlier run stored and that now has none is replaced by an empty file instead, so
    the store never holds rows that stand for nothing.
    """
    spark, keys = df.sparkSession, expected.columns
    schema = T.StructType([f for f in df.schema.fields if f.name not in keys])
    types = [T.StructField(k, T.StringType()) for k in keys]
    stored = read_batches(spark, root, table, T.StructType([*schema.fields, *types]))
    if stored.isEmpty():  # never written, or nothing left to clear
        return
    folder = _unescaped(F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", ""))
    gone = expected.join(df.select(*keys).distinct(), keys, "left_anti")
    for row in stored.select(*keys, folder.alias("folder")).distinct().join(gone, keys, "left_semi").select("folder").collect():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(row["folder"])


def write_batches(df: DataFrame, root: str, table: str, partition: str = "batch_id",
                  batches: DataFrame | None = None) -> None:
    """Write ``df`` partitioned by ``partition``, replacing only its partitions and those of ``batches``.

    A ``rebalance`` on the partition key first gathers each batch's rows into
    few tasks, so a batch becomes one or a few files instead of one file per
    upstream task; adaptive execution splits a batch that is too large for
    one task and merges small ones.
    """
    if batches is not None:
        clear_batches(df, root, table, batches)
    (
        df.hint("rebalance", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(table_dir(root, table))
    )


DIMENSIONS_TABLE = "dimensions"


def write_dimensions(values: DataFrame, root: str, partition: str = "batch_id", batches: DataFrame | None = None) -> None:
    """Write the six dimension tables from ``(partition, dimension, value)`` rows in one job.

    The six tables are the ``dimension=<name>`` partitions of one
    ``dimensions`` table (``dim_users`` is ``dimensions/dimension=users``), each
    partitioned by batch; a rerun of a batch replaces that batch's partitions.
    """
    rows = values.select("dimension", partition, "value")
    if batches is not None:
        names = F.explode(F.array(*[F.lit(d) for d in DIMENSION_COLUMNS])).alias("dimension")
        clear_batches(rows, root, DIMENSIONS_TABLE, batches.select(names, partition))
    (
        rows.hint("rebalance", "dimension", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dimension", partition)
        .parquet(table_dir(root, DIMENSIONS_TABLE))
    )


def read_dimension(spark: SparkSession, root: str, dimension: str, partition: str = "batch_id") -> DataFrame:
    """One stored dimension table: ``<partition>, <column>`` (for example ``batch_id, user_id``)."""
    stored = read_batches(spark, root, DIMENSIONS_TABLE, f"value string, dimension string, {partition} string")
    return stored.filter(F.col("dimension") == dimension).select(partition, F.col("value").alias(DIMENSION_COLUMNS[dimension]))


def read_dimensions(spark: SparkSession, root: str, partition: str = "batch_id") -> DataFrame:
    """All stored dimension rows as ``<partition>, dimension, value``."""
    stored = read_batches(spark, root, DIMENSIONS_TABLE, f"value string, dimension string, {partition} string")
    return stored.select(partition, "dimension", "value")


def read_batches(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """Read a table written by :func:`write_batches` (the partition column comes last).

    A table that was never written (say, no batch held that topic) reads as
    an empty DataFrame of ``schema``.
    """
    path = table_dir(root, table)
    try:
        return spark.read.option("basePath", path).schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def read_fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction-line facts of every stored batch, ``batch_id`` first."""
    df = read_batches(spark, root, FACT_TRANSACTIONS, _fact_schema())
    return df.select("batch_id", *FACT_TRANSACTION_COLUMNS)


def read_fact_user_events(spark: SparkSession, root: str) -> DataFrame:
    """User-event facts of every stored batch, ``batch_id`` first."""
    df = read_batches(spark, root, FACT_USER_EVENTS, _event_schema())
    return df.select("batch_id", *FACT_USER_EVENT_COLUMNS)


def _fact_schema():
    types = {"quantity": T.LongType(), "unit_price": MONEY, "total": MONEY}
    return T.StructType(
        [T.StructField(c, types.get(c, T.StringType())) for c in FACT_TRANSACTION_COLUMNS]
        + [T.StructField("batch_id", T.StringType())]
    )


def _event_schema():
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in FACT_USER_EVENT_COLUMNS] + [T.StructField("batch_id", T.StringType())]
    )
