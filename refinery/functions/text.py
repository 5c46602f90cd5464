"""Text normalization.

Spark's ``trim`` only removes ASCII spaces unless it is told what to remove, so it gets
all Unicode white space (tabs, line breaks and no-break spaces included). That takes a
fraction of the time of a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Text that starts and ends with a visible ASCII character has none, which is far quicker to see than to search for.
    """
    visible = lambda x: F.ascii(x).between(33, 126)
    return F.when(visible(c) & visible(F.substring(c, -1, 1)), c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def normalize_text(c: Column) -> Column:
    """Null becomes '', surrounding white space is removed, the rest lower-cased.

    Inner white space is kept. Applying it twice changes nothing.
    """
    return F.lower(strip_unicode(F.coalesce(c.cast("string"), F.lit(""))))


def is_blank(c: Column) -> Column:
    """True for a non-null value that is empty once surrounding white space is removed."""
    return c.isNotNull() & (strip_unicode(c.cast("string")) == "")
