"""Structured Streaming jobs over arriving uploads.

Arriving data is a folder of Parquet files, each holding the lines of one
uploaded file (or one upload batch) together with its manifest record, read
with ``readStream`` in arrival order. Outputs are written
per micro-batch epoch into ``epoch=<n>`` folders with overwrite, so a
micro-batch replayed after a stop or failure replaces its own output instead
of adding copies; Spark's checkpoint decides which epochs are replayed.
"""
