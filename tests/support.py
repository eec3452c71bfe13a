"""Test helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedbrief.queries.dataset import TABLES


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample data sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_timestamp(iso_string: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_string)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_rows(path: Path, schema: StructType, rows: Iterable[Mapping | tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_dataset(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_rows(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def write_files(root: Path, contents: Mapping[str, str]) -> str:
    """Write text files under ``root``, with modification times increasing by one second per file."""
    for mtime, (name, text) in enumerate(contents.items(), 1):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
        os.utime(root / name, (mtime, mtime))
    return str(root)


def read_text_files(root: Path) -> dict[str, str]:
    """Read the text files under ``root``, keyed by relative path, excluding job status tables."""
    paths = {
        str(path.relative_to(root)): path for path in root.rglob("*") if path.is_file()
    }
    return {
        name: path.read_bytes().decode()
        for name, path in paths.items()
        if not name.startswith("_")
    }


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the session time zone."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: [row[name] for name in order_by])


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by the ``order_by`` columns or, by default, the column itself."""
    return [row[name] for row in collect_rows(df, *(order_by or [name]))]


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with a view for every table in the folder."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: Iterable[Mapping]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual_rows = _normalize_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _normalize_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert left.keys() == right.keys()
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_equal(left[name], right[name])
        }
        assert not mismatches, f"{str(mismatches)[:1000]} in {str(right)[:500]}"
    assert len(actual_rows) == len(expected_rows)


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _normalize_rows(rows: Iterable[Mapping]) -> list[dict]:
    def normalize_value(value: object) -> object:
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    normalized = [
        {name: normalize_value(value) for name, value in sorted(row.items())}
        for row in rows
    ]
    return sorted(
        normalized,
        key=lambda row: [
            repr(value) for value in row.values() if not isinstance(value, float)
        ],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right
