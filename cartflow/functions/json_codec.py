"""JSON decoding and encoding of event payloads.

Decoding uses ``from_json`` with an explicit schema, in permissive mode with
partial results: a wrongly typed field (say a line quantity given as text) is
null while the rest of the record survives.  The text is parsed inside a wrapper
object with a field after it.  Spark stops reading after the first complete value,
so only that last field shows that the text was one valid value to its end.

``from_json`` alone is lenient: it reads a number where text is expected as text, and
text where an amount is expected as an amount.  Single values are therefore read as
variants, which keep their JSON type, and become null where it is not the field's.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard JSON only: no single quotes, no NaN/Infinity, no comments.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}


def _untyped(schema: T.DataType) -> T.DataType:
    """``schema`` with every single value as a variant, which keeps its JSON type."""
    if isinstance(schema, T.ArrayType):
        return T.ArrayType(_untyped(schema.elementType))
    if isinstance(schema, T.StructType):
        return T.StructType([T.StructField(f.name, _untyped(f.dataType)) for f in schema.fields])
    return T.VariantType()


def _typed(value: Column, schema: T.DataType) -> Column:
    """A value read with ``_untyped(schema)`` as one of ``schema``; null where the JSON type is another."""
    if isinstance(schema, T.ArrayType):
        return F.transform(value, lambda v: _typed(v, schema.elementType))
    if isinstance(schema, T.StructType):
        if not schema.fields:
            return value
        return F.when(value.isNotNull(), F.struct(*[_typed(value[f.name], f.dataType).alias(f.name) for f in schema.fields]))
    kind = F.schema_of_variant(value)
    fits = kind == "STRING" if isinstance(schema, T.StringType) else ~kind.isin("STRING", "BOOLEAN")
    if isinstance(schema, T.LongType):  # a whole number, however it is written
        number = F.try_variant_get(value, "$", "decimal(38,10)")
        return F.when(fits & (number == F.floor(number)), number.try_cast("bigint"))
    return F.when(fits, F.try_variant_get(value, "$", schema.simpleString()))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Decode JSON text into ``value`` (of ``schema``) and ``end``, which is 1 for valid text."""
    wrapper = T.StructType([T.StructField("value", _untyped(schema)), T.StructField("end", T.IntegerType())])
    parsed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), wrapper, STRICT_JSON)
    # The lambda names the parsed value, so that the text is parsed once and not once per field.
    checked = F.transform(F.array(parsed), lambda p: F.struct(_typed(p["value"], schema).alias("value"), p["end"].alias("end")))
    return F.get(checked, 0)


def is_one_value(text: Column) -> Column:
    """True when ``text`` cannot be several JSON values, or one that goes on after closing the wrapper around it.

    Together with a parse inside another kind of wrapper this leaves exactly one value.
    """
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is UTF-8 and one valid JSON object, given ``parsed = parse_object(text, schema)``."""
    one = F.is_valid_utf8(text) & (parsed["end"] == 1) & parsed["value"].isNotNull() & is_one_value(text)
    return F.coalesce(one, F.lit(False))


def object_check(text: Column) -> Column:
    """True when ``text`` is UTF-8 and one valid JSON object, whatever its fields."""
    return is_json_object(text, parse_object(text, T.StructType([])))


def iso_time(text: Column) -> Column:
    """Parse ISO-8601 UTC text (``...T..:..:..[.ffffff]Z``) into a timestamp; null if unparseable.

    Spark reads a time without a date as today's, so text without a full date is null.
    """
    return F.when(text.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:"), text.try_cast("timestamp"))


def integer_text(text: Column) -> Column:
    """The integer value of text such as ``"3"``; null when absent or not an integer."""
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("bigint"))


def utf8_key(value: Column) -> Column:
    """A record key: the value as UTF-8 bytes, null when null or empty."""
    return F.nullif(value, F.lit("")).cast("binary")


# Timestamps in encoded records: ISO-8601 in UTC with microseconds and a ``Z``.
ISO_UTC = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"}


def json_value(*cols: str | Column) -> Column:
    """A record value: a UTF-8 JSON object of ``cols``; null fields are omitted, times are ISO UTC."""
    return F.to_json(F.struct(*cols), ISO_UTC).cast("binary")
