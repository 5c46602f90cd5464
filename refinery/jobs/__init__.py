"""Ready-to-run jobs over a landing area: each takes a session and the folder holding the tables.

The folder holds one Parquet table per name (``uploads``, ``receipts``,
``members``, ``product_feed``, ``outlets``, ``file_blobs``). Jobs that write
outputs put them in a fresh folder under the session's checkpoint folder.
"""
