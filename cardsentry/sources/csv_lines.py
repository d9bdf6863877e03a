"""Labelled transaction CSV files delivered as a table of lines.

Acquirers send CSV files; they arrive as rows ``(file_name, line_no, line)``.
Parsing happens in native expressions, line by line, so a file of any size
is spread over all tasks:

* a trailing carriage return is a line ending;
* each file's first line is its header; later lines equal to it (a header
  repeated mid-file) and empty lines are not data;
* fields are split on commas.  A field whose first non-space character is a
  double quote runs to its closing quote, keeps commas, reads ``""`` as one
  quote, and its value is the text between the quotes.

The header of each file is found by a partially aggregated ``min_by`` per
file and joined back with :func:`join_dimension`, so one very large file
cannot pile up in a single task.

Two bindings are offered: by position, with a fixed typed schema
(:func:`scan_by_position`), and by each file's own header names, as text
(:func:`scan_by_header`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.text import read_number
from cardsentry.operators.joins import DEFAULT_PLAN, JoinPlan, join_dimension
from cardsentry.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from cardsentry.session import reliable_checkpoint

# One field: optional spaces and a quoted run (with "" as an escaped quote),
# or any run of non-comma characters.  Every match starts with its comma, so
# the line is prefixed with one; this keeps empty fields in place.
# Possessive runs keep the match free of recursion, however long a field is.
FIELD_PATTERN = r',( *"[^"]*+(?:""[^"]*+)*+"[^,]*|[^,]*)'
_QUOTED = r'^ *"([^"]*+(?:""[^"]*+)*+)"'


def split_fields(line) -> Column:
    """The raw fields of a CSV line, quotes still on."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """A field's value: the text between its quotes, or the field as written."""
    inner = F.regexp_replace(F.regexp_extract(field, _QUOTED, 1), '""', '"')
    return F.when(field.rlike(_QUOTED), inner).otherwise(field)


def _strip_leading_space(field: Column) -> Column:
    return F.regexp_replace(field, r"^\s+", "")


def data_lines(lines: DataFrame, plan: JoinPlan = DEFAULT_PLAN) -> DataFrame:
    """Data lines with their file's header: ``file_name, line_no, text, header``."""
    clean = lines.select("file_name", "line_no",
                         F.regexp_replace("line", "\r$", "").alias("text"))
    # One row per file.  It is materialised once, so measuring it for the join
    # does not cost a second pass over all lines.
    headers = reliable_checkpoint(
        clean.groupBy("file_name").agg(F.min_by("text", "line_no").alias("header")))
    with_header = join_dimension(clean, headers, "file_name", how="inner", plan=plan)
    return with_header.where((F.col("text") != F.col("header")) & (F.col("text") != ""))


def _nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)


def _number(c: Column, type_name: str) -> Column:
    return read_number(F.trim(c), type_name)


def scan_by_position(lines: DataFrame, plan: JoinPlan = DEFAULT_PLAN) -> DataFrame:
    """Transactions bound by position to the fixed 13-column schema.

    Missing trailing fields are null and extra ones ignored; an empty field is
    null; unquoted text is kept exactly, leading spaces included; numbers are
    read after trimming spaces, and unparsable ones (``x``, ``n/a``) are null.
    """
    fields = split_fields("text")
    parsed = data_lines(lines, plan).select(F.transform(fields, unquote).alias("f"))
    out = []
    for i, field in enumerate(TRANSACTION_SCHEMA.fields):
        raw = _nullif_empty(F.get(F.col("f"), i))
        type_name = field.dataType.simpleString()
        value = raw if type_name == "string" else _number(raw, type_name)
        out.append(value.alias(field.name))
    return _spread(parsed, F.struct(*out))


def _spread(df: DataFrame, row: Column, *keep: str) -> DataFrame:
    """``keep`` columns and the fields of ``row``, produced by a generator.

    Filters on the fields (a later join's not-null key, a label filter) then
    stay above the generator instead of repeating the line split below it.
    """
    return df.select(*keep, F.inline_outer(F.array(row)))


def header_bound_fields(lines: DataFrame, plan: JoinPlan = DEFAULT_PLAN) -> DataFrame:
    """Per data line, ``file_name, line_no`` and the 13 columns as raw text by header name.

    Leading white space of every field is ignored.  A column is ``''`` when
    its field is empty and null when the line is too short to reach it or the
    header lacks it.  Extra fields are ignored.
    """
    def clean_field(f: Column) -> Column:
        return unquote(_strip_leading_space(f))

    parsed = data_lines(lines, plan).select(
        "file_name", "line_no",
        F.transform(split_fields("header"), clean_field).alias("names"),
        F.transform(split_fields("text"), clean_field).alias("values"),
    )
    cols = []
    for name in TRANSACTION_COLUMNS:
        pos = F.array_position(F.col("names"), F.lit(name))
        cols.append(F.when(pos > 0, F.get(F.col("values"), (pos - 1).cast("int"))).alias(name))
    return _spread(parsed, F.struct(*cols), "file_name", "line_no")


def scan_by_header(lines: DataFrame, plan: JoinPlan = DEFAULT_PLAN) -> DataFrame:
    """Transactions bound by each file's header names; every value stays text.

    An empty field is null.  A file written in another column order gives
    the same rows as the standard order would.
    """
    fields = header_bound_fields(lines, plan)
    return fields.select(*[_nullif_empty(F.col(c)).alias(c) for c in TRANSACTION_COLUMNS])
