"""Batch job entry points. Each job takes DataFrames as input, writes to the given paths, and is safe to rerun."""
