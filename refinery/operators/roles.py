"""Column roles chosen by naming rules, resolved from the schema on the Spark driver.

Only user columns take part: position, lineage and quality columns never win a
role. Every rule can be overridden by passing explicit column names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DateType, NumericType, StructType, TimestampNTZType, TimestampType

#: Columns normalized as text (null to '', trimmed, lower-cased): exact names.
TEXT_COLUMNS = ["name", "Name", "product_name", "store_name", "category"]
#: Columns coerced to numbers: exact names.
NUMERIC_COLUMNS = ["amount", "price", "quantity", "revenue", "sales", "cost"]
#: Money columns that must not be negative, checked in this order.
NON_NEGATIVE_COLUMNS = ["amount", "price", "revenue", "sales"]
#: Name fragments choosing the entity, date and amount roles.
ENTITY_PATTERNS = ["name", "store", "product"]
DATE_PATTERNS = ["date", "time"]
AMOUNT_PATTERNS = ["amount", "price", "revenue", "sales", "total"]

#: Position, lineage and quality columns; never user columns.
CONTROL_COLUMNS = {
    "file_id", "row_no", "line_no", "batch_id", "_ingestion_timestamp", "_source_system",
    "source_file", "layer", "is_valid_record", "error_reason",
}


def user_columns(schema: StructType, extra_control: set[str] | None = None) -> list[str]:
    control = CONTROL_COLUMNS | (extra_control or set())
    return [f.name for f in schema.fields if f.name not in control and not f.name.startswith("_")]


def infer_keys(schema: StructType) -> list[str]:
    """Key columns: user columns whose lower-cased name contains 'id' or is 'code'; else 'name'; else none."""
    users = user_columns(schema)
    keys = [c for c in users if "id" in c.lower() or c.lower() == "code"]
    if keys:
        return keys
    return ["name"] if "name" in users else []


def _is_date_candidate(schema: StructType, name: str) -> bool:
    f = schema[name]
    low = name.lower()
    return (
        any(p in low for p in DATE_PATTERNS)
        and not isinstance(f.dataType, NumericType)
        and not low.endswith("_id")
    )


def date_columns(schema: StructType) -> list[str]:
    """Columns the date rule parses: name contains 'date' or 'time', not numeric, not ``*_id``."""
    return [c for c in user_columns(schema) if _is_date_candidate(schema, c)]


def _first(cols: list[str], patterns: list[str], ok=lambda c: True) -> str | None:
    for c in cols:
        if any(p in c.lower() for p in patterns) and ok(c):
            return c
    return None


@dataclass
class Roles:
    keys: list[str] = field(default_factory=list)
    entity: str | None = None
    date: str | None = None
    amount: str | None = None


def bind_roles(schema: StructType, entity: str | None = None, date: str | None = None, amount: str | None = None) -> Roles:
    """Pick entity, date and amount columns by name, first match in table order.

    Entity: first name containing 'name', 'store' or 'product'; else the first
    containing 'id'; else the first user column. Date: first date candidate.
    Amount: first name containing an amount fragment that is not a date or
    timestamp column and does not end in '_id'.
    """
    users = user_columns(schema)
    if entity is None:
        entity = _first(users, ENTITY_PATTERNS) or _first(users, ["id"]) or (users[0] if users else None)
    if date is None:
        date = _first(users, DATE_PATTERNS, lambda c: _is_date_candidate(schema, c))

    def amount_ok(c: str) -> bool:
        t = schema[c].dataType
        return (
            not isinstance(t, (DateType, TimestampType, TimestampNTZType))
            and not _is_date_candidate(schema, c)
            and not c.lower().endswith("_id")
        )

    if amount is None:
        amount = _first(users, AMOUNT_PATTERNS, amount_ok)
    return Roles(keys=infer_keys(schema), entity=entity, date=date, amount=amount)
