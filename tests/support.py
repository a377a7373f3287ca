"""Helpers for comparing Spark results with each other and with DuckDB, and for injecting job failures."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reqwatch.operators import windows
from reqwatch.sources.files import HadoopFileSystem
from reqwatch.streaming.job import Flow


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection in UTC, with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).arrow().read_all()


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_peak_memory_bytes(df: DataFrame) -> int:
    """Execute ``df`` and sum the peak memory of its sorts and hash tables. Adaptive query execution must be off."""

    def sum_peak_memory(node) -> int:
        metric = node.metrics().get("peakMemory")
        children = node.children()
        node_bytes = metric.get().value() if metric.isDefined() else 0
        return node_bytes + sum(
            sum_peak_memory(children.apply(i)) for i in range(children.size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_peak_memory(execution.executedPlan())


def assert_aggregates_slices_only(job: Callable[[], object]) -> None:
    """Assert that ``job`` computes sliding sums whose hash aggregates are keyed by slice, never by window."""

    def spy_sliding_sums(*args) -> DataFrame:
        captured_dfs.append(original_sliding_sums(*args))
        return captured_dfs[-1]

    captured_dfs = []
    original_sliding_sums = windows.sliding_sums
    with mock.patch.object(windows, "sliding_sums", spy_sliding_sums):
        job()
    keys = " ".join(
        line
        for df in captured_dfs
        for line in re.findall(r"^Keys .*", physical_plan(df), re.MULTILINE)
    )
    assert "client_ip#" in keys and "window#" not in keys, keys


def run_with_small_state_stores(
    windows_per_store: int, job: Callable[[], DataFrame]
) -> tuple[DataFrame, set[int]]:
    """Run ``job`` with the given state store capacity; return its result and its batches' state partition counts."""

    def spy_start(*args) -> StreamingQuery:
        queries.append(original_start(*args))
        return queries[-1]

    queries, original_start = [], Flow.start
    with (
        mock.patch.object(Flow, "start", spy_start),
        mock.patch(
            "reqwatch.streaming.job._WINDOWS_PER_STORE", windows_per_store, create=True
        ),
    ):
        result = job()
    batches = [batch for query in queries for batch in query.recentProgress]
    return result, {
        state.numShufflePartitions
        for batch in batches
        for state in batch.stateOperators
    }


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_tables(df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a small floating-point tolerance."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert (
        actual.schema == expected.schema
    ), f"columns differ:\n{actual.schema}\n-- expected --\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i
                for i, (left, right) in enumerate(zip(actual_col, expected_col))
                if left != right
            )
            raise AssertionError(
                f"{actual.slice(index, 1).to_pylist()}, expected {expected.slice(index, 1).to_pylist()}"
            )


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    def normalize_type(field: pa.Field) -> pa.DataType:
        is_tz_aware = pa.types.is_timestamp(field.type) and field.type.tz
        return pa.timestamp("us", "UTC") if is_tz_aware else field.type

    table = table.cast(
        pa.schema((field.name, normalize_type(field)) for field in table.schema)
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def list_data_files(directory: Path) -> list[Path]:
    """Recursively list the non-hidden part files under ``directory``, sorted by path."""
    visible_files = (
        path
        for path in directory.rglob("part-*")
        if "/." not in f"/{path.relative_to(directory)}"
    )
    return sorted(visible_files)


@contextmanager
def dying_before_move(is_fatal: Callable[[str], bool]) -> Iterator[None]:
    """Simulate a crash before the first rename whose target satisfies ``is_fatal``, and expect the block to fail."""
    original_move = HadoopFileSystem.move

    def move_or_raise(fs: HadoopFileSystem, source: str, target: str) -> None:
        if is_fatal(target):
            raise OSError("the process died")
        original_move(fs, source, target)

    with mock.patch.object(HadoopFileSystem, "move", move_or_raise), pytest.raises(
        Exception, match="the process died"
    ):
        yield
