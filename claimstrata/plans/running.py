"""Shared helpers for warehouse jobs: concurrent execution and reporting."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from claimstrata.model.catalog import Warehouse
from claimstrata.operators.frames import row_counts
from claimstrata.sources.tables import TableSpec

Item = TypeVar("Item")
Result = TypeVar("Result")

log = logging.getLogger("claimstrata")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently so that small ones do not leave the cluster idle.

    Jobs inherit the caller's job group and scratch scope. All jobs finish before any exception is
    re-raised.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(job, item) for item in items))


def write_report(warehouse: Warehouse, name: str, report: DataFrame) -> DataFrame:
    """Overwrite the table ``reports/<name>`` with a job's report and return the written rows."""
    table = warehouse.table(TableSpec("reports", name, dict(report.dtypes)))
    table.replace(report)
    log.info("report %s written to %s", name, table.location.path)
    return table.content()


def table_sizes(warehouse: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Return ``layer``, ``table_name`` and ``row_count`` for each of the given tables."""
    tables = {spec.full_name: warehouse.table(spec).read() for spec in specs}
    counts = row_counts(tables).selectExpr(
        "substring_index(table_name, '.', 1) AS layer",
        "substring_index(table_name, '.', -1) AS table_name",
        "row_count",
    )
    return sort_by_layer(counts)


def sort_by_layer(report: DataFrame) -> DataFrame:
    """Sort a report by layer (staging, silver, quarantine, gold), then by table name."""
    return report.orderBy(desc("layer"), "table_name")
