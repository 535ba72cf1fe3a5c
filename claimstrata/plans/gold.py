"""Rebuild the star schema: dimensions, then facts, then aggregates.

Follows write-audit-publish: each table is written and audited against its constraints, then all are
released to readers together. Dimension surrogate keys are stable across builds. Fact keys come from
``monotonically_increasing_id``, which avoids a global sort.

The functions that take ``(spark, data_dir, warehouse_dir)`` build one table and its upstream
dimensions, and return the written rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from claimstrata.functions.measures import total, year_of
from claimstrata.model import catalog, feeds, rollups, star
from claimstrata.model.access import Model, StoredModel, open_model
from claimstrata.model.catalog import (
    AGG_BENEFICIARY_YEAR,
    AGG_MEDICATION_ADHERENCE,
    AGG_PROVIDER_YEAR,
    DIM_BENEFICIARY,
    DIM_DIAGNOSIS,
    DIM_PROVIDER,
    DIM_TIME,
    FCT_CLAIMS,
    FCT_PRESCRIPTION_EVENTS,
    Warehouse,
)
from claimstrata.operators.constraints import ConstraintReport
from claimstrata.operators.frames import row_counts, create_local_frame
from claimstrata.operators.ordering import continue_numbering
from claimstrata.plans.audit import audit
from claimstrata.plans.running import write_report, map_concurrently
from claimstrata.sources.scratch import materialize, scratch_scope
from claimstrata.sources.tables import Table, TableSpec

# Upstream gold tables that supply rows or keys to each fact and aggregate.
GOLD_DEPENDENCIES = {
    FCT_CLAIMS: {DIM_TIME, DIM_BENEFICIARY, DIM_PROVIDER},
    FCT_PRESCRIPTION_EVENTS: {DIM_TIME, DIM_BENEFICIARY},
    AGG_BENEFICIARY_YEAR: {DIM_BENEFICIARY, FCT_CLAIMS, FCT_PRESCRIPTION_EVENTS},
    AGG_PROVIDER_YEAR: {DIM_BENEFICIARY, DIM_PROVIDER, FCT_CLAIMS},
    AGG_MEDICATION_ADHERENCE: {DIM_BENEFICIARY, FCT_PRESCRIPTION_EVENTS},
}

# Silver feeds that each dimension and fact reads.
SOURCE_FEEDS = {
    DIM_BENEFICIARY: (feeds.BENEFICIARY,),
    **dict.fromkeys(
        (DIM_PROVIDER, DIM_DIAGNOSIS, FCT_CLAIMS), tuple(feeds.CLAIM_FEEDS.values())
    ),
    FCT_PRESCRIPTION_EVENTS: (feeds.PRESCRIPTIONS,),
}

# Rollup function for each aggregate. Its arguments are the upstream facts, claims before fills.
ROLLUPS = {
    AGG_BENEFICIARY_YEAR: rollups.beneficiary_years,
    AGG_PROVIDER_YEAR: rollups.provider_years,
    AGG_MEDICATION_ADHERENCE: rollups.adherence,
}

# Input columns required by each table derived from claims.
CLAIM_INPUT_COLUMNS = {
    DIM_PROVIDER: star.PROVIDER_COLUMNS,
    DIM_DIAGNOSIS: star.DIAGNOSIS_COLUMNS,
    FCT_CLAIMS: star.CLAIM_COLUMNS,
    AGG_BENEFICIARY_YEAR: rollups.BENEFICIARY_YEAR_INPUT,
    AGG_PROVIDER_YEAR: (*star.PROVIDER_COLUMNS, *rollups.PROVIDER_YEAR_INPUT),
}

# A dimension too large to broadcast is still far smaller than its facts; hash join to avoid a sort.
DIMENSION_JOIN_HINT = "shuffle_hash"


def with_dependants(*changed: TableSpec) -> list[TableSpec]:
    """Return the given tables and all their downstream tables, in build order."""
    stale = set(changed)
    for spec, dependencies in GOLD_DEPENDENCIES.items():
        if stale & dependencies:
            stale.add(spec)
    return [spec for spec in catalog.GOLD if spec in stale]


def sources(warehouse: Warehouse, spec: TableSpec) -> dict[str, int]:
    """Return the current versions of a gold table's upstream silver and gold tables."""
    inputs = [
        *(catalog.SILVER[feed] for feed in SOURCE_FEEDS.get(spec, ())),
        *GOLD_DEPENDENCIES.get(spec, ()),
    ]
    return {table.full_name: warehouse.table(table).version() for table in inputs}


def stale_tables(warehouse: Warehouse) -> list[TableSpec]:
    """Return the gold tables with upstream changes since their last write, in build order."""
    recorded = {spec: warehouse.table(spec).snapshot().sources for spec in catalog.GOLD}
    return with_dependants(
        *(spec for spec in recorded if recorded[spec] != sources(warehouse, spec))
    )


class GoldTableBuilder:
    """Builds gold DataFrames from a model's silver data and the gold tables already written.

    Each table has a method of the same name that returns its rows without the surrogate key.
    ``tables`` lists the tables to build, so claims are prepared once with only the needed columns.
    """

    def __init__(
        self, warehouse: Warehouse, model: Model, tables: Iterable[TableSpec] = ()
    ):
        self._warehouse = warehouse
        self._model = model
        self._claim_columns = [
            name for spec in tables for name in CLAIM_INPUT_COLUMNS.get(spec, ())
        ]
        self._preparing_claims = Lock()

    def dim_time(self) -> DataFrame:
        """Return one row per day from 2008 through 2010."""
        return star.build_calendar(self._warehouse.spark)

    def dim_beneficiary(self) -> DataFrame:
        """Return the patients with a valid beneficiary summary."""
        return star.beneficiaries(self._model.silver)

    def dim_provider(self) -> DataFrame:
        """Return the providers on any claim. ``state_code`` is null because the feeds lack it."""
        return star.providers(self._claims).selectExpr(
            "*", "string(NULL) AS state_code"
        )

    def dim_diagnosis(self) -> DataFrame:
        """Return primary and secondary diagnoses. The feeds have no description or category."""
        codes = star.diagnoses(self._claims)
        return codes.selectExpr(
            "*", "string(NULL) AS description", "string(NULL) AS category"
        )

    def fct_claims(self, claims: DataFrame | None = None) -> DataFrame:
        """Build facts from the given claims (default: all), joined to their three dimensions."""
        return self._on_calendar(self._attributed_claims(claims)).selectExpr(
            "*", "CAST(NULL AS decimal(8,2)) AS quantity_dispensed"
        )

    def fct_prescription_events(self, fills: DataFrame | None = None) -> DataFrame:
        """Build facts from the given fills (default: all), with beneficiary and date keys."""
        fills = self._model.all_fills() if fills is None else fills
        return self._on_calendar(
            star.build_fill_facts(fills, self._patients(), strategy=DIMENSION_JOIN_HINT)
        )

    def agg_beneficiary_year(self) -> DataFrame:
        """Aggregate claim and prescription facts by patient and year."""
        return rollups.beneficiary_years(
            self._facts(FCT_CLAIMS, self._patient_claims),
            self._facts(FCT_PRESCRIPTION_EVENTS, self._patient_fills),
        )

    def agg_provider_year(self) -> DataFrame:
        """Aggregate claim facts by provider and year."""
        return rollups.provider_years(self._facts(FCT_CLAIMS, self._attributed_claims))

    def agg_medication_adherence(self) -> DataFrame:
        """Aggregate prescription facts by patient, drug and year."""
        return rollups.adherence(
            self._facts(FCT_PRESCRIPTION_EVENTS, self._patient_fills)
        )

    def _facts(
        self, spec: TableSpec, build_facts: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the fact table, or compute its rows if the warehouse stores only aggregates."""
        table = self._warehouse.table(spec)
        return table.read() if table.commits() else build_facts()

    @property
    def _claims(self) -> DataFrame:
        with self._preparing_claims:
            return self._model.all_claims(self._claim_columns)

    def _patients(self) -> DataFrame:
        dimension = self._warehouse.table(DIM_BENEFICIARY).read()
        return dimension.select("beneficiary_key", "beneficiary_id")

    def _patient_claims(self) -> DataFrame:
        return star.filter_enrolled(
            self._claims, self._patients(), "claim_id", strategy=DIMENSION_JOIN_HINT
        )

    def _attributed_claims(self, claims: DataFrame | None = None) -> DataFrame:
        claims = self._claims if claims is None else claims
        dimension = self._warehouse.table(DIM_PROVIDER).read()
        providers = dimension.select("provider_key", "provider_id", "provider_type")
        enrolled_claims = star.filter_enrolled(
            claims, self._patients(), "claim_id", strategy=DIMENSION_JOIN_HINT
        )
        return star.with_providers(
            enrolled_claims, providers, census=claims, strategy=DIMENSION_JOIN_HINT
        )

    def _patient_fills(self) -> DataFrame:
        patient_ids = self._model.patient_census(feeds.PRESCRIPTIONS)
        fills = star.fills(self._model.silver)
        return star.build_fill_facts(
            fills, self._patients(), patient_ids, DIMENSION_JOIN_HINT
        )

    def _on_calendar(self, facts: DataFrame) -> DataFrame:
        """Add the date key. The calendar always has 1,096 rows, so it is safe to broadcast."""
        calendar = self._warehouse.table(DIM_TIME).read()
        date_keys = calendar.selectExpr(
            "full_date AS service_date", "time_key AS service_date_key"
        )
        return facts.join(broadcast(date_keys), "service_date", "left")


def _with_surrogate_key(table: Table, rows: DataFrame) -> DataFrame:
    """Add a table's surrogate key, if it has one and the rows lack it."""
    spec = table.spec
    surrogate_col = table.spec.surrogate
    if surrogate_col is None or surrogate_col in rows.columns:
        return rows
    if spec in catalog.FACTS or not table.version():
        return rows.withColumn(surrogate_col, monotonically_increasing_id() + 1)
    existing_keys = table.read().select(*spec.key, surrogate_col)
    joined = materialize(rows.join(existing_keys, list(spec.key), "left"))
    is_new = col(surrogate_col).isNull()
    new_rows = continue_numbering(
        joined.filter(is_new), existing_keys, spec.key, surrogate_col
    )
    return joined.filter(~is_new).unionByName(new_rows)


def rebuild(
    warehouse: Warehouse,
    model: Model,
    tables: Iterable[TableSpec] = catalog.GOLD,
    label: str = "",
) -> dict[str, ConstraintReport]:
    """Overwrite gold tables in build order, release them together, and return the audit reports."""
    selected_specs = set(tables)
    builder = GoldTableBuilder(warehouse, model, selected_specs)
    audit_reports: dict[str, ConstraintReport] = {}

    def write_table(spec: TableSpec) -> None:
        def run_audit(written_rows: DataFrame) -> None:
            audit_reports[spec.name] = audit(warehouse, spec, written_rows)

        table = warehouse.table(spec)
        source_versions = sources(warehouse, spec)
        rows = getattr(builder, spec.name)()
        with scratch_scope():
            table.replace(
                _with_surrogate_key(table, rows), label, run_audit, source_versions
            )

    for tier in (catalog.DIMENSIONS, catalog.FACTS, catalog.AGGREGATES):
        map_concurrently(
            warehouse.spark,
            write_table,
            [spec for spec in tier if spec in selected_specs],
        )
    warehouse.release()
    return audit_reports


def rebuild_table(warehouse: Warehouse, model: Model, spec: TableSpec) -> DataFrame:
    """Rebuild one table and its dimensions, and return its rows.

    Dimension rows may be inserted or deleted, so existing downstream tables are rebuilt too.
    """
    required = [
        spec,
        *(
            table
            for table in catalog.DIMENSIONS
            if table in GOLD_DEPENDENCIES.get(spec, ())
        ),
    ]
    stale = [
        table
        for table in with_dependants(*required)
        if warehouse.table(table).commits()
    ]
    rebuild(warehouse, model, [*required, *stale])
    return warehouse.table(spec).content()


def dates_outside_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with a service date outside the calendar, per claim and fill table."""
    model = open_model(spark, data_dir)
    return row_counts(
        {
            feed.name: model.staged(feed).filter(
                ~star.in_calendar(feed.typed(date_col))
            )
            for feed, date_col in feeds.SERVICE_DATES.items()
        }
    )


def _summarize_fills_without_drug_code(
    fills: DataFrame, enrolled: DataFrame
) -> DataFrame:
    by_patient_year = fills.filter("ndc IS NULL").groupBy(
        "beneficiary_id", year_of("service_date")
    )
    return (
        by_patient_year.agg(count("*"), F.sum("total_cost_amount"))
        .toDF("beneficiary_id", "year", "fills", "cost")
        .join(enrolled.withColumn("known", lit(True)), "beneficiary_id", "left")
        .groupBy("year")
        .agg(
            F.sum("fills").alias("fill_count"),
            total("cost").alias("total_cost"),
            expr("sum(IF(known, fills, 0)) AS missing_ndc"),
            total(expr("IF(known, cost, 0)")).alias("missing_ndc_cost"),
        )
    )


def fills_without_drug_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly count and cost of valid fills with a null drug code (NDC).

    ``missing_ndc`` counts those of enrolled patients, which gold excludes solely for the missing
    code. Its total matches the metric of the same name in ``dq_fact_reconciliation``.
    """
    model = open_model(spark, data_dir)
    return _summarize_fills_without_drug_code(
        star.fills(model.silver), model.enrolled()
    )


def gold_layer_rebuild(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all nine gold tables and return the audit metrics for each."""
    audit_reports = rebuild(
        Warehouse(spark, warehouse_dir), open_model(spark, data_dir)
    )
    return create_local_frame(
        spark,
        [
            (name, r.row_count, r.duplicate_keys, r.orphan_rows)
            for name, r in audit_reports.items()
        ],
        "table_name string, row_count bigint, duplicate_keys bigint, orphan_rows bigint",
    )


def _run_table_rebuild(
    spec: TableSpec, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    with scratch_scope():
        return rebuild_table(warehouse, open_model(spark, data_dir), spec)


def dim_time(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the 2008-2010 date dimension and write the ``dates_outside_calendar`` report."""
    warehouse = Warehouse(spark, warehouse_dir)
    write_report(
        warehouse, "dates_outside_calendar", dates_outside_calendar(spark, data_dir)
    )
    return rebuild_table(warehouse, open_model(spark, data_dir), DIM_TIME)


def dim_beneficiary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build one row per patient, with the latest demographics and conditions from any year."""
    return _run_table_rebuild(DIM_BENEFICIARY, spark, data_dir, warehouse_dir)


def dim_provider(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build one row per facility or physician on a claim's first line, with one provider type."""
    return _run_table_rebuild(DIM_PROVIDER, spark, data_dir, warehouse_dir)


def dim_diagnosis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build one row per code used as a claim's primary or secondary diagnosis."""
    return _run_table_rebuild(DIM_DIAGNOSIS, spark, data_dir, warehouse_dir)


def fct_claims(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build enrolled patients' inpatient, outpatient and carrier facts, with dimension keys."""
    return _run_table_rebuild(FCT_CLAIMS, spark, data_dir, warehouse_dir)


def fct_prescription_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build fill facts for enrolled patients and write the ``fills_without_drug_code`` report."""
    warehouse = Warehouse(spark, warehouse_dir)
    model = open_model(spark, data_dir)
    with scratch_scope():
        facts = rebuild_table(warehouse, model, FCT_PRESCRIPTION_EVENTS)
        missing_ndc_report = _summarize_fills_without_drug_code(
            model.all_fills(), StoredModel(warehouse).enrolled()
        )
        write_report(warehouse, "fills_without_drug_code", missing_ndc_report)
    return facts


def agg_beneficiary_year(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate claims, hospital days and drug costs by patient and year."""
    return _run_table_rebuild(AGG_BENEFICIARY_YEAR, spark, data_dir, warehouse_dir)


def agg_provider_year(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate claim volume, cost and distinct patients by provider and year."""
    return _run_table_rebuild(AGG_PROVIDER_YEAR, spark, data_dir, warehouse_dir)


def agg_medication_adherence(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute proportion of days covered (PDC) and an adherence flag by patient, drug and year."""
    return _run_table_rebuild(AGG_MEDICATION_ADHERENCE, spark, data_dir, warehouse_dir)
