"""Loading of the manually maintained word lists (keywords, stop words) used to build column expressions."""

from pyspark.sql import DataFrame, Row

MAX_LIST_ROWS = 200_000


def collect_word_list(table: DataFrame, *columns: str) -> list[Row]:
    """Collect a word list to the driver. Raise ``ValueError`` rather than truncate if it exceeds ``MAX_LIST_ROWS``."""
    rows = table.select(*columns).take(MAX_LIST_ROWS + 1)
    if len(rows) > MAX_LIST_ROWS:
        raise ValueError(
            f"A list of {', '.join(columns)} may have at most {MAX_LIST_ROWS:,} rows."
        )
    return rows
