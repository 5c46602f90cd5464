"""A small semantic layer: named views with declared dimensions and measures.

A metric query picks a view, some of its dimensions and some of its measures
and gets one ``groupBy(...).agg(...)``. The declarations are plain data, so they
can also be rendered as YAML for BI tools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Declared views: dimensions (primary key first) and measures as (column, aggregation).
SEMANTIC_MODEL = {
    "fct_sales_transactions": {
        "dimensions": ["transaction_id", "entity_id", "transaction_date"],
        "measures": {
            "transaction_amount_sum": ("transaction_amount", "sum"),
            "transaction_count": ("transaction_id", "count"),
            "average_transaction_amount": ("transaction_amount", "average"),
        },
    },
    "dim_entities": {
        "dimensions": ["entity_id", "entity_acquisition_date"],
        "measures": {"entity_count": ("entity_id", "count")},
    },
    "mtr_daily_metrics": {
        "dimensions": ["metric_date"],
        "measures": {
            "daily_active_entities": ("daily_active_entities", "sum"),
            "daily_revenue": ("daily_revenue", "sum"),
        },
    },
}

_AGGS = {
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.count(F.lit(1)),
    "average": lambda c: F.avg(c),
}


def metric_query(views: dict[str, DataFrame], view: str, dimensions: list[str], measures: list[str], model=None) -> DataFrame:
    """Evaluate ``measures`` of ``view`` grouped by ``dimensions``; unknown names are an error."""
    model = model or SEMANTIC_MODEL
    if view not in model or view not in views:
        raise ValueError(f"unknown view {view!r}")
    decl = model[view]
    for d in dimensions:
        if d not in decl["dimensions"]:
            raise ValueError(f"unknown dimension {d!r} of view {view!r}")
    aggs = []
    for m in measures:
        if m not in decl["measures"]:
            raise ValueError(f"unknown measure {m!r} of view {view!r}")
        column, how = decl["measures"][m]
        aggs.append(_AGGS[how](column).alias(m))
    return views[view].groupBy(*dimensions).agg(*aggs)


def model_yaml(model=None) -> str:
    """Render the declarations as YAML text."""
    model = model or SEMANTIC_MODEL
    lines = ["views:"]
    for name, decl in model.items():
        lines.append(f"  - name: {name}")
        lines.append("    dimensions:")
        lines += [f"      - {d}" for d in decl["dimensions"]]
        lines.append("    measures:")
        for m, (col, how) in decl["measures"].items():
            lines += [f"      - name: {m}", f"        column: {col}", f"        aggregation: {how}"]
    return "\n".join(lines) + "\n"
