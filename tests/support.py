"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from claimstrata import crosscheck
from claimstrata.operators import frames, joins, ordering
from claimstrata.operators.frames import create_local_frame
from claimstrata.sources.extracts import EXTRACT_SCHEMAS
from claimstrata.sources.location import Location
from claimstrata.sources.tables import TableSpec

SURROGATE_KEYS = (
    "beneficiary_key",
    "provider_key",
    "diagnosis_key",
    "claim_key",
    "pde_key",
)

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64()}


def sample_dir(scale: str) -> str:
    """Return the directory of sample extracts for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _fields(table: str) -> dict[str, str]:
    return dict(field.split() for field in EXTRACT_SCHEMAS[table].split(", "))


def make_raw_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """A raw table from the given values; all other columns are null."""
    values = [[row.get(name) for name in _fields(table)] for row in rows]
    return create_local_frame(spark, values, EXTRACT_SCHEMAS[table])


def write_extracts(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write the rows as Parquet extracts and return the directory; unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in EXTRACT_SCHEMAS:
        schema = pa.schema(
            {name: _ARROW_TYPES[sql_type] for name, sql_type in _fields(table).items()}
        )
        rows = list(tables.get(table, []))
        assert all(
            set(row) <= set(schema.names) for row in rows
        ), f"unknown column in {table}"
        pq.write_table(
            pa.Table.from_pylist(rows, schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for table in EXTRACT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_crosscheck_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named cross-check query in DuckDB and return its result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(crosscheck.build_query(name)).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.11g}") if isinstance(value, float) else value


def _row_multiset(table: pa.Table) -> Counter:
    columns = (column.to_pylist() for column in table.columns)
    return Counter(tuple(map(_normalize_value, row)) for row in zip(*columns))


def _column_types(table: pa.Table) -> dict[str, pa.DataType]:
    return {
        field.name: getattr(field.type, "value_type", field.type)
        for field in table.schema
    }


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert left.column_names == right.column_names, (
        left.column_names,
        right.column_names,
    )
    assert _column_types(left) == _column_types(right), set(
        _column_types(left).items()
    ) ^ set(_column_types(right).items())
    unexpected = _row_multiset(left) - _row_multiset(right)
    missing = _row_multiset(right) - _row_multiset(left)
    assert not unexpected and not missing, (
        f"{left.column_names}\n"
        f"{unexpected.total()} surplus: {sorted(unexpected, key=str)[:3]}\n"
        f"{missing.total()} missing: {sorted(missing, key=str)[:3]}"
    )


def assert_same_but_for_keys(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Like :func:`assert_same_rows`, but compare surrogate keys only on whether they are null."""

    def mask_surrogate_keys(data: pa.Table | DataFrame) -> pa.Table:
        table = data.toArrow() if isinstance(data, DataFrame) else data
        for i, name in enumerate(table.column_names):
            if name in SURROGATE_KEYS:
                table = table.set_column(i, name, pc.subtract(table[name], table[name]))
        return table

    assert_same_rows(mask_surrogate_keys(actual), mask_surrogate_keys(expected))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect SQL expressions (default: all columns) as tuples in ascending order, nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after ``collect()`` this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_exchange_rows(df: DataFrame, column: str = "", broadcast: bool = False) -> int:
    """Run ``df`` and return the maximum row count of a shuffle or broadcast with ``column``."""
    df.collect()
    exchange = "BroadcastExchange" if broadcast else "Exchange"
    metric = "numOutputRows" if broadcast else "shuffleRecordsWritten"
    stack = [df._jdf.queryExecution().executedPlan()]
    max_rows = 0
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == exchange and column in node.schema().toDDL():
            max_rows = max(max_rows, node.metrics().apply(metric).value())
    return max_rows


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs: salting, many ranges and no auto-broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, ExitStack() as cleanup:
        patch.setattr(joins, "MIN_PIECE_ROWS", 10)
        patch.setattr(ordering, "NEIGHBOUR_BLOCK_ROWS", 7)
        patch.setattr(frames, "REPEATS_PER_CHUNK", 3)
        for name, value in settings.items():
            spark.conf.set(name, value)
            cleanup.callback(spark.conf.unset, name)
        yield


class SimulatedStorageError(Exception):
    """A storage failure injected by a test."""


@contextmanager
def outage_at(spec: TableSpec) -> Iterator[None]:
    """Fail writes to the given table just before commit, and assert that the block raises."""
    original_write_text = Location.write_text

    def fail_on_commit_marker(location: Location, text: str) -> None:
        if f"/{spec.layer}/{spec.name}/commits/" in location.path:
            raise SimulatedStorageError("made-up outage")
        original_write_text(location, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "write_text", fail_on_commit_marker)
        with pytest.raises(
            (SimulatedStorageError, StreamingQueryException), match="made-up outage"
        ):
            yield


def exact_pagerank(edges):
    """Compute exact PageRank scores by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    n_nodes = len(nodes)
    adjacency = np.zeros((n_nodes, n_nodes))
    for source, target, weight in edges:
        adjacency[node_index[target], node_index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(n_nodes) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(coefficients, np.full(n_nodes, 0.15 / n_nodes)))
    )
