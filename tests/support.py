"""Test helpers for feeding input to jobs, injecting failures and comparing results."""

import math
from contextlib import contextmanager
from itertools import count, groupby
from operator import itemgetter
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfline.sources.dataset import TABLE_SCHEMAS
from shelfline.sources.folders import Folder
from shelfline.sources.tables import Table


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, since actual and expected floats may differ by rounding error."""
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by value with nulls first."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame's rows match the expected tuples, ignoring row order."""
    actual = _to_tuples(df.toArrow())
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    df: DataFrame, statement: str, data_dir: str, bigint_columns: tuple[str, ...] = ()
) -> None:
    """Assert that column names, types and values match DuckDB's. ``bigint_columns`` are stored as 64-bit, not 32-bit."""
    expected = run_sql(statement, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    dtypes = [
        (
            field.name,
            "bigint" if field.name in bigint_columns else field.dataType.simpleString(),
        )
        for field in expected_schema
    ]
    assert df.dtypes == dtypes, f"{df.dtypes} instead of {dtypes}"
    assert_same_rows(df, _to_tuples(expected))


def send(table: Table, *rows: tuple) -> None:
    """Append rows to a log table as a single file."""
    table.append(table.spark.createDataFrame(list(rows), table.schema).coalesce(1))


class TableFeeder:
    """Writes a table to a landing directory in chunks, sorted by its first column by default."""

    def __init__(
        self,
        data_dir: str,
        name: str,
        landing_dir: Path,
        parts: int = 3,
        in_order: bool = True,
    ):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        table = table.sort_by(table.column_names[0]) if in_order else table
        chunk_size = math.ceil(len(table) / parts)
        self.parts = [
            table.slice(start, chunk_size) for start in range(0, len(table), chunk_size)
        ]
        self.folder = landing_dir / f"{name}.parquet"
        self.folder.mkdir(parents=True)
        self.path = str(self.folder)

    def send(self, parts: int = 1) -> None:
        for _ in range(parts):
            staging_path = self.folder / f".{len(self.parts)}.parquet"
            pq.write_table(self.parts.pop(0), staging_path)
            staging_path.rename(self.folder / staging_path.name[1:])


class Crash(Exception):
    """A simulated application crash."""


@contextmanager
def crashing_at(table_name: str, skip: int = 0, published: bool = False):
    """Fail a write to ``table_name`` once its files are staged: just before the commit, or after it if ``published``."""
    original_rename, attempts = Folder.rename, count()

    def failing_rename(folder: Folder, target: Folder) -> None:
        should_fail = (
            Path(target.path).parent.name == table_name and next(attempts) >= skip
        )
        if published or not should_fail:
            original_rename(folder, target)
        if should_fail:
            raise Crash(table_name)

    with mock.patch.object(Folder, "rename", failing_rename), pytest.raises(
        (Crash, StreamingQueryException)
    ) as exc_info:
        yield
    assert "Crash" in exc_info.exconly()


def assert_consecutive_batches(lines_df: DataFrame, orders: list[dict]) -> None:
    """Assert that each order is in exactly one batch, and each batch holds one shop's consecutive orders, numbered from 1."""
    fields = ("shop_id", "seq", "product_id", "quantity")
    assert collect_sorted_rows(lines_df, *fields) == sorted(
        tuple(order[name] for name in fields) for order in orders
    )
    seen_batch_ids = set()
    sorted_lines = collect_sorted_rows(
        lines_df, "shop_id", "seq", "batch_id", "line_no"
    )
    for (_, batch_id), batch in groupby(sorted_lines, key=itemgetter(0, 2)):
        line_numbers = [line_no for *_, line_no in batch]
        assert (
            batch_id.strip()
            and batch_id not in seen_batch_ids
            and line_numbers == list(range(1, len(line_numbers) + 1))
        )
        seen_batch_ids.add(batch_id)
