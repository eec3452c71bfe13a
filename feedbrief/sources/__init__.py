"""Input readers for Parquet tables, landed feed documents, and per-desk folders of CSV files."""
