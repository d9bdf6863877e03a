"""Text forms of numbers, as dictionaries and messages carry them.

A double is written as the shortest decimal that reads back as the same
double, always with a fractional part (``250.0``, ``46.82``) and never in
exponent notation.  Spark's own cast gives that form between 1e-3 and 1e7
and switches to ``1.0E7`` style outside it; :func:`double_text` rewrites the
exponent form into plain digits with native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c) -> Column:
    """Plain shortest decimal text of a double column (null stays null).

    The exponent form's digits are shifted as text, so no digit is lost at
    any magnitude.
    """
    text = _col(c).cast("string")
    # Hardly any number has an exponent. In a lambda, this long expression isn't compiled into the code that every row runs.
    return F.when(text.contains("E"), F.transform(F.array(text), _plain_digits)[0]).otherwise(text)


def _plain_digits(s: Column) -> Column:
    """A number in exponent form written in plain digits."""
    form = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, whole, after, power = (F.regexp_extract(s, form, i) for i in range(1, 5))
    after = F.when(after == "0", "").otherwise(after)
    power = power.try_cast("int")
    digits = F.concat(whole, after)
    padded = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    rest = F.substring(padded, power + 2, F.length(padded))
    large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.concat(sign, F.when(power < 0, small).otherwise(large))


def read_number(c, type_name: str) -> Column:
    """A number written in decimal digits, null for any other text (``x``, ``12d``, ``0x1p3``)."""
    text = _col(c)
    decimal = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
    return F.when(text.rlike(decimal), text.try_cast(type_name))


def number_text(c, data_type: T.DataType) -> Column:
    """Dictionary text of a value: doubles by :func:`double_text`, others by cast."""
    col = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return double_text(col.cast("double"))
    if isinstance(data_type, T.StringType):
        return col
    return col.cast("string")
