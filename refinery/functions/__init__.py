"""Column expressions (JVM-side, codegen-friendly) shared by the operators."""

from refinery.functions.text import strip_unicode, normalize_text, is_blank
from refinery.functions.numbers import parse_number, clean_double
from refinery.functions.dates import parse_timestamp, parse_date, batch_time_text
from refinery.functions.rules import phone_ok, email_ok, PHONE_PATTERN, EMAIL_PATTERN
from refinery.functions.ids import hashed_id, entity_text, period_label

__all__ = [
    "strip_unicode", "normalize_text", "is_blank", "parse_number", "clean_double",
    "parse_timestamp", "parse_date", "batch_time_text", "phone_ok", "email_ok",
    "PHONE_PATTERN", "EMAIL_PATTERN", "hashed_id", "entity_text", "period_label",
]
