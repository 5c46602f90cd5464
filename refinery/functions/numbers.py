"""Lenient number parsing for amounts stored as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType, NumericType

from refinery.functions.text import strip_unicode

#: A plain decimal number: optional sign, digits with an optional fraction (or a
#: fraction alone) and an optional exponent. Currency signs, thousands separators
#: and tokens such as 'N/A' do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_double(c: Column) -> Column:
    """A double with NaN and infinities turned into null."""
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("double")).otherwise(d)


def parse_number(c: Column, data_type: DataType | None = None) -> Column:
    """Parse text as a double; anything that is not a plain number becomes null.

    Numeric input is only converted to double (NaN and infinity become null).
    The shape check runs before the cast because Spark's own cast also accepts
    forms such as '1d' or 'Infinity'.
    """
    if data_type is not None and isinstance(data_type, NumericType):
        return clean_double(c)
    s = strip_unicode(c.cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), clean_double(s.try_cast("double")))
