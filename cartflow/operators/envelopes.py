"""Landing-zone files: JSON arrays of ``{Topic, Data}`` envelopes.

A file's text is parsed once into a variant.  Content that is not a valid
JSON array is *malformed* (a truncated file is not mistaken for an empty
one), ``[]`` is *empty*, and one oddly shaped element never drops its
neighbours: each element's ``Data`` is carried on as JSON text and decoded
with the payload schema afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions.json_codec import is_one_value
from cartflow.functions.labels import label_minute, landing_batch_id
from cartflow.operators.decode import decode_payloads, parse_once
from cartflow.schemas import TRANSACTION, TRANSACTION_TOPIC, USER_EVENT, USER_EVENT_TOPIC

MALFORMED, EMPTY, OK = "malformed", "empty", "ok"


def elements(content: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; null when not a valid JSON array.

    The text is parsed inside a wrapper, so that anything after the array makes it
    invalid.  One variant holds at most 128 MiB; a larger file is parsed element by
    element instead.
    """
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), content, F.lit(",1]"))), "$", "array<variant>")
    small = F.when(F.size(whole) == 2, F.try_variant_get(F.element_at(whole, 1), "$", "array<variant>"))
    wrapped = F.concat(F.lit('{"v":'), content, F.lit(',"end":1}'))
    large = F.from_json(wrapped, "v array<variant>, end int", {"mode": "PERMISSIVE"})
    large = F.when(F.ltrim(content, F.lit(" \t\n\r")).startswith("[") & (large["end"] == 1), large["v"])
    return F.when(is_one_value(content), F.coalesce(small, large))


def file_state(items: Column) -> Column:
    """``malformed`` (not a JSON array), ``empty`` (``[]``) or ``ok``."""
    return F.when(items.isNull(), F.lit(MALFORMED)).when(F.size(items) == 0, F.lit(EMPTY)).otherwise(F.lit(OK))


def with_batch_id(files: DataFrame) -> DataFrame:
    """``files`` plus the ``batch_id`` named by each file's path."""
    return files.withColumn("batch_id", landing_batch_id(F.col("path")))


def parse_files(files: DataFrame) -> DataFrame:
    """Per landing file (``path``, ``content``, ...): its batch id, element array and state.

    An object that repeats a key is valid; its last value counts.  Spark rejects such
    objects unless the session says otherwise, so this sets that session option.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = parse_once(with_batch_id(files), "_items", elements(F.col("content")))
    return parsed.withColumn("state", file_state(F.col("_items")))


def _text_or_null(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def explode_envelopes(files: DataFrame, keep: Sequence[str] = ("batch_id",)) -> DataFrame:
    """One row per array element of every valid landing file.

    ``topic`` is the element's ``Topic`` text (null if missing or not text);
    ``data`` is its ``Data`` value as JSON text (null if missing or JSON null).
    """
    return explode_parsed(parse_files(files), keep)


def explode_parsed(parsed: DataFrame, keep: Sequence[str] = ("batch_id",)) -> DataFrame:
    """:func:`explode_envelopes` of files already passed through :func:`parse_files`."""
    exploded = parsed.select(*keep, F.posexplode("_items").alias("position", "_e"))
    data = F.try_variant_get(F.col("_e"), "$.Data", "variant")
    return exploded.select(
        *keep,
        "position",
        _text_or_null(F.try_variant_get(F.col("_e"), "$.Topic", "variant")).alias("topic"),
        F.when(~F.is_variant_null(data), F.to_json(data)).alias("data"),
    )


def index_files(files: DataFrame) -> DataFrame:
    """One row per landing file: label, label minute, state and envelope counts per topic."""
    parsed = parse_files(files)
    items = F.col("_items")

    def count_topic(topic: str) -> Column:
        return F.when(
            items.isNotNull(),
            F.size(F.filter(items, lambda e: F.try_variant_get(e, "$.Topic", "string") == F.lit(topic))),
        ).cast("bigint")

    return parsed.select(
        "path",
        "batch_id",
        label_minute(F.col("path")).alias("batch_minute"),
        "modified_at",
        "state",
        F.when(items.isNotNull(), F.size(items)).cast("bigint").alias("envelopes"),
        count_topic(TRANSACTION_TOPIC).alias("transaction_envelopes"),
        count_topic(USER_EVENT_TOPIC).alias("user_event_envelopes"),
    )


def route(envelopes: DataFrame, topic: str) -> DataFrame:
    """Envelopes whose ``Topic`` is exactly ``topic``; any other topic reaches no branch."""
    return envelopes.filter(F.col("topic") == topic)


def route_transactions(envelopes: DataFrame) -> DataFrame:
    """Envelopes of the transaction topic."""
    return route(envelopes, TRANSACTION_TOPIC)


def route_user_events(envelopes: DataFrame) -> DataFrame:
    """Envelopes of the user-event topic."""
    return route(envelopes, USER_EVENT_TOPIC)


def landing_transactions(envelopes: DataFrame, keep: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Decoded transactions from envelopes of the transaction topic whose Data is an object."""
    return decode_payloads(route_transactions(envelopes), "data", TRANSACTION, keep)


def landing_user_events(envelopes: DataFrame, keep: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Decoded user events from envelopes of the user-event topic whose Data is an object."""
    return decode_payloads(route_user_events(envelopes), "data", USER_EVENT, keep)
