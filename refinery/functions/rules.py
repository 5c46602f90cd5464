"""Validation rules for contact fields.

Both rules let null and the exact empty string pass; other values are checked
after removing surrounding Unicode white space.
"""

from __future__ import annotations

from pyspark.sql import Column

from refinery.functions.text import strip_unicode

#: Accepted North American phone shapes: ten digits, ddd-ddd-dddd, or +1 and ten digits.
PHONE_PATTERN = r"(?U)^(\d{10}|\d{3}-\d{3}-\d{4}|\+1\d{10})$"

#: A plain ASCII e-mail address: local part, '@', domain, '.', and two or more letters.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def _passes(c: Column, pattern: str) -> Column:
    s = c.cast("string")
    return s.isNull() | (s == "") | strip_unicode(s).rlike(pattern)


def phone_ok(c: Column) -> Column:
    """True when the phone is missing, empty or one of the accepted shapes."""
    return _passes(c, PHONE_PATTERN)


def email_ok(c: Column) -> Column:
    """True when the e-mail is missing, empty or a plain ASCII address."""
    return _passes(c, EMAIL_PATTERN)
