"""Per-value date and time parsing from the formats uploads use."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from refinery.functions.text import strip_unicode

#: Accepted shapes, tried in this order: a shape check (so Spark's lenient parser
#: never sees a bare time or a partial date) and the pattern that parses it.
TIMESTAMP_FORMATS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
]

#: Shapes accepted for calendar dates such as a sign-up date.
DATE_FORMATS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
]


def parse_timestamp(c: Column, formats=None) -> Column:
    """Parse text into a timestamp (UTC session), per value; impossible dates give null."""
    s = strip_unicode(c.cast("string"))
    tries = [F.when(s.rlike(shape), F.try_to_timestamp(s, F.lit(fmt))) for shape, fmt in formats or TIMESTAMP_FORMATS]
    return F.coalesce(*tries)


def parse_date(c: Column, formats=None) -> Column:
    """Parse text into a date from the accepted date shapes; anything else gives null."""
    return F.to_date(parse_timestamp(c, formats or DATE_FORMATS))


def batch_time_text(ts: Column) -> Column:
    """Render a timestamp truncated to the second as ``yyyy-MM-ddTHH:mm:ssZ`` (UTC session)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
