"""refinery: a layered (Bronze, Silver, Gold) sales-data refinery on Apache Spark.

Raw uploads land as Bronze rows with lineage, are cleaned, validated and
deduplicated into Silver rows that record why a row was flagged or dropped,
and are modelled into Gold fact, dimension and metric tables with BI reports
and exports on top. Every step is a DataFrame -> DataFrame function, so
Catalyst plans the whole job and nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
