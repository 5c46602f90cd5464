"""Readers: Parquet tables, upload manifests, lines of decoded files and raw upload bytes."""
