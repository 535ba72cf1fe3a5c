"""Make the silver, quarantine and gold tables readable by name in Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from claimstrata.model import catalog
from claimstrata.model.access import StoredModel, open_model
from claimstrata.model.catalog import Warehouse
from claimstrata.model.feeds import PRESCRIPTIONS
from claimstrata.operators.frames import row_counts, create_local_frame
from claimstrata.plans import gold
from claimstrata.plans.build import Build
from claimstrata.plans.deliveries import upsert
from claimstrata.sources.extracts import read_extract
from claimstrata.sources.location import Location
from claimstrata.sources.tables import (
    Snapshot,
    Table,
    TableSpec,
    parse_commit_number,
    to_ddl,
    parse_partition_value,
)

# The database for the external tables backing the views. These tables also contain superseded rows.
STORAGE_DATABASE = "claimstrata_storage"


def sql_name(spec: TableSpec) -> str:
    """Return a table's qualified SQL name. Quarantine tables belong to the silver schema."""
    return (
        f"silver.{spec.name}_quarantine"
        if spec.layer == "quarantine"
        else spec.full_name
    )


def _sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _location_clause(location: Location) -> str:
    return f"LOCATION {_sql_literal(location.qualified_path())}"


def _register_external_table(
    table: Table, subdir: str, partition_dirs: Sequence[str]
) -> str:
    """Register directories as external table partitions; return a subquery restricted to them."""
    spec = table.spec
    location = table.location / subdir
    types = spec.types if subdir == "rows" else spec.removal_types
    name = f"{STORAGE_DATABASE}.{spec.name}_{sha256(location.qualified_path().encode()).hexdigest()[:16]}"
    columns = ["_commit", *spec.partition_columns]
    table.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({to_ddl(types)}, _commit bigint)
        USING {spec.file_format} PARTITIONED BY ({", ".join(columns)}) {_location_clause(location)}"""
    )
    partitions = [
        dict(
            zip(
                columns,
                [parse_commit_number(d), _sql_literal(parse_partition_value(d))],
            )
        )
        for d in partition_dirs
    ]
    if partitions:
        partition_specs = (
            ", ".join(f"{c} = {value}" for c, value in p.items()) for p in partitions
        )
        partition_clauses = " ".join(f"PARTITION ({s})" for s in partition_specs)
        table.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_clauses}")

    commits_by_filter: dict[str, list[str]] = {}
    for partition in partitions:
        partition_filter = "".join(
            f" AND {c} <=> {partition[c]}" for c in spec.partition_columns
        )
        commits_by_filter.setdefault(partition_filter, []).append(
            str(partition["_commit"])
        )
    predicates = (
        f"_commit IN ({', '.join(commits)}){filter_sql}"
        for filter_sql, commits in commits_by_filter.items()
    )
    return f"(SELECT * FROM {name} WHERE {' OR '.join(predicates) or 'false'})"


def _build_view_sql(table: Table, snapshot: Snapshot) -> str:
    columns, (direct_dirs, merge_dirs) = ", ".join(table.spec.types), snapshot.split()
    base_query = (
        f"SELECT {columns} FROM {_register_external_table(table, 'rows', direct_dirs)}"
    )
    if not merge_dirs:
        return base_query
    join_condition = " AND ".join(
        f"kept.{name} = gone.{name}" for name in table.spec.key
    )
    return f"""{base_query} UNION ALL
        SELECT {columns} FROM {_register_external_table(table, "rows", merge_dirs)} kept
        ANTI JOIN {_register_external_table(table, "removed", snapshot.removed)} gone
        ON {join_condition} AND kept._commit < gone._commit"""


def register_tables(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Create views such as ``silver.beneficiary`` and ``gold.fct_claims``, and return their names.

    Each view is pinned to its table's current snapshot (the latest release for gold) until this is
    called again. No data is copied. With a metastore, the views persist across sessions.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.root.exists():
        raise FileNotFoundError(f"there is no warehouse at {warehouse_dir}")
    for schema in ("silver", "gold", STORAGE_DATABASE):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} {_location_clause(warehouse.root / 'schemas' / schema)}"
        )
    released_versions = warehouse.released()
    for spec in catalog.BUILT_TABLES:
        table = warehouse.table(spec)
        snapshot = table.snapshot(
            released_versions[spec] if spec in catalog.GOLD else None
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {sql_name(spec)} AS {_build_view_sql(table, snapshot)}"
        )
    return [sql_name(spec) for spec in catalog.BUILT_TABLES]


def warehouse_sql_access(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each SQL view's row count before and after upserting the resent prescription fills."""
    warehouse = Warehouse(spark, warehouse_dir)

    def count_view_rows() -> dict[str, int]:
        names = register_tables(spark, warehouse.root.path)
        return dict(
            row_counts({n: spark.sql(f"SELECT * FROM {n}") for n in names}).collect()
        )

    Build(warehouse).run(open_model(spark, data_dir).staging)
    counts_before = count_view_rows()
    upsert(
        warehouse,
        PRESCRIPTIONS,
        read_extract(spark, data_dir, "prescription_resent"),
        2,
    )
    gold.rebuild(warehouse, StoredModel(warehouse), gold.stale_tables(warehouse))
    return create_local_frame(
        spark,
        [
            (
                *name.split("."),
                counts_before[name],
                counts_before.get(f"{name}_quarantine"),
                count_after,
            )
            for name, count_after in sorted(count_view_rows().items())
            if not name.endswith("_quarantine")
        ],
        "schema_name string, table_name string, "
        "rows_before bigint, quarantined_before bigint, rows_after bigint",
    )
