"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Largest side, in rows, that is shipped whole to every executor. Manifest and
#: dimension rows are narrow (tens of bytes), so this stays well under 100 MB.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``known_rows`` is a proven upper bound on the row count (for example the
    number of batches in the upload manifest); without it the side is counted,
    which suits small manifest and dimension tables. Beyond the bound the side
    is left to a shuffle join, which adaptive execution may still convert to a
    broadcast once runtime sizes are known, and which splits skewed keys.
    """
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    """A join condition that treats two nulls as equal on every column pair."""
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol])
        cond = c if cond is None else cond & c
    return cond
