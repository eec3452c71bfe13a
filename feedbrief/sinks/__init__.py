"""Output sinks for partitioned Parquet tables and human-readable CSV and text files."""
