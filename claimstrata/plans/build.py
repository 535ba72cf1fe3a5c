"""Build the whole warehouse, or resume an interrupted build."""

from __future__ import annotations

import re
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimstrata.model import catalog
from claimstrata.model.access import StoredModel
from claimstrata.model.catalog import BUILT_TABLES, Warehouse
from claimstrata.model.feeds import FEEDS, StagingReader
from claimstrata.operators.frames import create_local_frame
from claimstrata.plans import bronze, gold, silver
from claimstrata.plans.running import sort_by_layer, log, map_concurrently, table_sizes
from claimstrata.sources.landing import LandingFolder, Selection
from claimstrata.sources.scratch import scratch_scope
from claimstrata.sources.tables import TableSpec


class Build:
    """A resumable build of the silver and gold layers, which may span several runs.

    Each write is labelled with the build id and run number. The label is committed atomically with
    the rows, so a table is never marked complete before its data is written. Reusing the id of an
    earlier build runs only the remaining work.
    """

    def __init__(self, warehouse: Warehouse, build_id: str | None = None):
        self.warehouse = warehouse
        self.build_id = build_id or uuid.uuid4().hex
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.build_id):
            raise ValueError(
                f"a build id takes letters, digits, - and _, not {build_id!r}"
            )

    def completed_in_run(self, spec: TableSpec) -> int | None:
        """Return the first run of this build that completed the table, or ``None``."""
        labels = (
            label.rpartition(".") for label in self.warehouse.table(spec).labels()
        )
        return min(
            (int(run) for build, _, run in labels if build == self.build_id),
            default=None,
        )

    def run(self, read_staging: StagingReader | None = None) -> None:
        """Build the pending tables from staging (default: the warehouse's new staging commits)."""
        runs_dir = self.warehouse.root / "control" / "builds" / self.build_id
        run_no = len(runs_dir.names()) + 1
        (runs_dir / f"run-{run_no}").write_text("")
        label = f"{self.build_id}.{run_no}"

        pending = {spec for spec in BUILT_TABLES if self.completed_in_run(spec) is None}
        log.info(
            "build %s, run %d: %d tables to write", self.build_id, run_no, len(pending)
        )
        feeds = [
            f for f in FEEDS if pending & {catalog.SILVER[f], catalog.QUARANTINE[f]}
        ]
        if read_staging:
            silver.load_layer(self.warehouse, read_staging, feeds, label)
        else:
            load = partial(silver.load_new_staging, self.warehouse, label=label)
            map_concurrently(self.warehouse.spark, load, feeds)
        gold.rebuild(self.warehouse, StoredModel(self.warehouse), pending, label)

    def status(self) -> DataFrame:
        """Return each completed table with the run that completed it and its ``row_count``."""
        runs = {spec: self.completed_in_run(spec) for spec in BUILT_TABLES}
        completed = {spec: run for spec, run in runs.items() if run is not None}
        completed_df = create_local_frame(
            self.warehouse.spark,
            [(spec.layer, spec.name, run) for spec, run in completed.items()],
            "layer string, table_name string, completed_in_run int",
        )
        if not completed:
            return completed_df.selectExpr("*", "0L AS row_count")
        sizes = table_sizes(self.warehouse, completed)
        return sort_by_layer(completed_df.join(sizes, ["layer", "table_name"]))


def run_warehouse(
    warehouse: Warehouse, landing: LandingFolder, selection: Selection = Selection()
) -> DataFrame:
    """Load landed CSVs through staging, silver and gold; return row counts for all 29 tables."""
    for name in catalog.STAGING:
        warehouse.staging(name).create()
    bronze.reload_staging(warehouse, landing, selection)
    Build(warehouse).run()
    return table_sizes(warehouse, [*catalog.STAGING.values(), *BUILT_TABLES])


def warehouse_full_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Call :func:`run_warehouse` on the archived delivery in ``data_dir``."""
    warehouse = Warehouse(spark, warehouse_dir)
    with scratch_scope():
        return run_warehouse(warehouse, bronze.restore_landing_folder(spark, data_dir))
