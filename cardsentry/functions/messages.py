"""JSON text forms of transactions and alerts.

A transaction message is one JSON object of the thirteen transaction fields,
every value a JSON string.  Decoding is lenient in the way a stream must be:
a null, unparsable or non-object payload gives null in every field, a bare
JSON number counts as its text, unknown keys are ignored, and a number that
does not parse (``x``, ``12,50``) is null.  Nothing here throws on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.functions.dates import message_event_time
from cardsentry.functions.text import double_text, read_number
from cardsentry.schemas import ALERT_COLUMNS, TRANSACTION_COLUMNS

# A bare number and what stands before it since the last one: other marks and whole strings.
_BARE_NUMBER = r'''\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'''

# What every message with a bare number has.
_MAYBE_BARE = r'"\s*+:\s*+[\d-]'
# What counts as JSON when objects are told from other text.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

DECODED_FIELDS = ["cc_num", "trans_num", "trans_date", "trans_time", "category", "merchant", "amt", "merch_lat", "merch_long"]


def payload_text(value: Column) -> Column:
    """The message payload as UTF-8 text."""
    return value.cast("string")


def is_json_object(text: Column) -> Column:
    """True when ``text`` is a well-formed JSON object (null for anything else)."""
    # The parser stops after the first value; in an array, anything behind it shows.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone, F.lit(False))


def parse_message(text: Column, fields: list[str] = TRANSACTION_COLUMNS) -> Column:
    """Struct of the named fields as text; null unless ``text`` is a JSON object.

    Bare numbers are quoted first, since the parser would write ``1.50`` as ``1.5``.
    Other messages are parsed once, which also tells whether they are objects.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in fields])
    quoted = F.when(is_json_object(text), F.from_json(F.regexp_replace(text, _BARE_NUMBER, '$1"$2"'), schema))
    # In an array, anything behind the first value shows.
    several = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(schema), _STRICT)
    alone = F.transform(F.array(several), lambda found: F.when(F.size(found) == 2, found[0]))[0]
    return F.when(text.contains("[") | text.rlike(_MAYBE_BARE), quoted).otherwise(alone)


def _double(text: Column) -> Column:
    return read_number(text, "double")


def decode_columns(field) -> list[Column]:
    """The typed columns read from a parsed message; ``field(name)`` gives its text.

    ``trans_time`` takes a full ``yyyy-MM-dd HH:mm:ss`` as it is, or a bare
    ``HH:mm:ss`` with the date written in ``trans_date``.
    """
    return [
        field("cc_num").alias("cc_num"),
        field("trans_num").alias("trans_num"),
        message_event_time(field("trans_time"), field("trans_date")).alias("trans_time"),
        field("category").alias("category"),
        field("merchant").alias("merchant"),
        _double(field("amt")).alias("amt"),
        _double(field("merch_lat")).alias("merch_lat"),
        _double(field("merch_long")).alias("merch_long"),
    ]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Broker records -> ``partition, offset`` and the decoded transaction.

    The parsed struct is spread into columns by a generator
    (``inline_outer``), so a filter on a field -- such as the not-null key a
    later inner join infers -- stays above it and each payload is parsed
    once; pushed below, the filter would repeat the parse.
    """
    parsed = messages.select("partition", "offset",
                             parse_message(payload_text(F.col("value")), DECODED_FIELDS).alias("m"))
    fields = parsed.select("partition", "offset", F.inline_outer(F.array("m")))
    return fields.select("partition", "offset", *decode_columns(F.col))


def transaction_text(df: DataFrame, column: str) -> Column:
    """A transaction column as message text: plain digits, shortest doubles."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return double_text(F.col(column))
    return F.col(column).cast("string")


def encode_transactions(df: DataFrame) -> DataFrame:
    """One ``value`` per row: the thirteen fields as JSON strings, nulls as JSON null."""
    body = F.struct(*[transaction_text(df, c).alias(c) for c in TRANSACTION_COLUMNS])
    return df.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def encode_text_fields(df: DataFrame, columns: list[str] = TRANSACTION_COLUMNS) -> DataFrame:
    """One ``value`` per row from columns that are already text, nulls kept as JSON null."""
    body = F.struct(*[F.col(c).cast("string").alias(c) for c in columns])
    return df.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """One ``value`` per alert: the typed, nested alert as JSON, null fields left out.

    ``trans_time`` is written as ISO-8601 text of the same instant.
    """
    body = F.struct(*[F.col(c) for c in ALERT_COLUMNS])
    return alerts.select(F.to_json(body, {
        "ignoreNullFields": "true",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    }).alias("value"))
