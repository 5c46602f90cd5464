"""Stable identifiers and labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType


def hashed_id(prefix: str, *parts: Column) -> Column:
    """``prefix`` and the first 32 hex digits (128 bits) of SHA-256 over the parts.

    Parts are encoded as a JSON array, so distinct part tuples never collide by
    concatenation and nulls stay distinguishable from text.
    """
    payload = F.to_json(F.array(*[p.cast("string") for p in parts])) if len(parts) > 1 else parts[0].cast("string")
    return F.concat(F.lit(prefix), F.substring(F.sha2(payload, 256), 1, 32))


def entity_text(c: Column, data_type: DataType | None = None) -> Column:
    """Render an entity value as text; whole numbers never get a trailing '.0'."""
    if isinstance(data_type, (DoubleType, FloatType, DecimalType)):
        return F.when(c == F.floor(c), F.floor(c).cast("bigint").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


#: Period labels: month '2026-05', quarter '2026Q2', year '2026'.
PERIOD_FORMATS = {"month": "yyyy-MM", "quarter": "yyyy'Q'Q", "year": "yyyy"}


def period_label(d: Column, grain: str) -> Column:
    """Label a date by calendar month, quarter or year; other grains are an error."""
    if grain not in PERIOD_FORMATS:
        raise ValueError(f"unknown period grain {grain!r}; use one of {sorted(PERIOD_FORMATS)}")
    return F.date_format(d, PERIOD_FORMATS[grain])
