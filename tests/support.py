"""Helpers for writing small raw tables and for comparing results."""

from __future__ import annotations

import io
import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spendtrace import Corrections
from spendtrace.plain_sql import render_sql
from spendtrace.sources.files import SharedPath
from spendtrace.sources.schemas import SCHEMAS
from spendtrace.sources.scratch import get_scratch_root

Tables = Mapping[str, Sequence[tuple]]


def write_part(
    data_dir: Path, table_name: str, rows: Sequence[tuple], part: int = 0
) -> None:
    """Write one Parquet part file to a raw table. Row values must be in schema column order."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # Write to a dot-prefixed file, which Spark ignores, then rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(table_dir / f"part-{part}.parquet")


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write all twelve raw tables and return the directory path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_part(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a directory of raw tables."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(
    data_dir: str, job_name: str, corrections: Corrections = Corrections()
) -> pa.Table:
    """Run the library's reference SQL for a job to get its expected result."""
    return run_sql(data_dir, render_sql(job_name, corrections))


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in _to_arrow_table(result).columns))
    )


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates and ignoring order. Only floats are compared with a tolerance."""
    actual_rows = sorted(to_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows all match."""
    actual_table = _to_arrow_table(actual)
    assert _get_column_types(actual_table) == _get_column_types(
        expected
    ), f"{_get_column_types(actual_table)} != {_get_column_types(expected)}"
    assert_rows(actual_table, to_tuples(expected))


def initial_plan(result: DataFrame) -> str:
    """Return the physical plan as printed by ``explain()``."""
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return stdout.getvalue()


def get_final_plan(result: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    result.collect()
    return initial_plan(result).partition("\n+- == Initial Plan ==")[0]


def executed_nodes(result: DataFrame) -> str:
    """Return one line per executed operator, including subqueries. Reused operators appear only once."""
    return "\n".join(node.simpleString(100) for node in _get_executed_nodes(result))


def shuffled_rows(result: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    shuffles = (
        node for node in _get_executed_nodes(result) if node.nodeName() == "Exchange"
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def _get_executed_nodes(result: DataFrame) -> Iterable:
    result.toArrow()
    nodes = {}
    stack = [result._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name.startswith("Reused"):
            stack.append(node.child())
        elif node.id() not in nodes:
            nodes[node.id()] = node
            for child_plans in (node.children(), node.subqueries()):
                stack += [
                    child_plans.apply(index) for index in range(child_plans.size())
                ]
    return nodes.values()


@contextmanager
def written_tables() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written inside the block, each still bound to its original session."""
    with mock.patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=DataFrameWriter.__init__
    ) as init_spy:
        written_dfs: list[DataFrame] = []
        yield written_dfs
        written_dfs += [call.args[1] for call in init_spy.call_args_list]


@contextmanager
def scratch_left(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the sorted labels of scratch tables that are created inside the block and still exist on exit."""
    scratch_dir = Path(urlparse(get_scratch_root(spark)).path, "spendtrace")
    existing_paths = set(scratch_dir.glob("*"))
    labels = []
    yield labels
    labels += sorted(
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.glob("*")) - existing_paths
    )


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after the given commit, counting from 1 across all stored tables."""
    original_publish = SharedPath.publish_text
    commit_counter = itertools.count(1)

    def publish_or_fail(path: SharedPath, text: str) -> None:
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_publish(path, text)
        if should_fail:
            raise Stopped

    with mock.patch.object(SharedPath, "publish_text", publish_or_fail):
        yield


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        (value is None, str(value)) for value in row if not isinstance(value, float)
    )
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
