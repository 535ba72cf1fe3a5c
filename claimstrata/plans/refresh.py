"""Incrementally merge late-arriving and corrected silver rows into gold, writing only changes.

Every gold table records the versions of its upstream tables. A refresh finds the keys changed since
those versions, recomputes the affected facts and aggregate groups, and merges the differences. It
is idempotent and safe to restart, and unchanged rows keep their surrogate keys and timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from claimstrata.functions.measures import TOTAL_TYPE, total
from claimstrata.model import catalog, cleaning, feeds, rollups, star
from claimstrata.model.access import StoredModel, open_model
from claimstrata.model.catalog import (
    AGG_BENEFICIARY_YEAR,
    AGG_MEDICATION_ADHERENCE,
    AGG_PROVIDER_YEAR,
    DIM_BENEFICIARY,
    DIM_PROVIDER,
    FCT_CLAIMS,
    FCT_PRESCRIPTION_EVENTS,
    SILVER,
    Warehouse,
)
from claimstrata.model.feeds import BENEFICIARY, CARRIER, INPATIENT, PRESCRIPTIONS, Feed
from claimstrata.operators.bloom import KeyBloomFilter
from claimstrata.operators.frames import diff_by_key, union_all
from claimstrata.operators.joins import filter_by_keys
from claimstrata.operators.ordering import continue_numbering, number_rows
from claimstrata.plans import gold
from claimstrata.plans.audit import audit
from claimstrata.plans.build import Build
from claimstrata.plans.deliveries import upsert
from claimstrata.plans.running import sort_by_layer, map_concurrently
from claimstrata.plans.silver import load_feed
from claimstrata.sources.extracts import read_extract
from claimstrata.sources.scratch import materialize, scratch_scope
from claimstrata.sources.tables import TableSpec

GOLD_FEEDS = tuple(feed for feed in feeds.FEEDS if feed is not feeds.ENCOUNTERS)

# Amount expression summed as the control total of each fact and aggregate in the change report.
CONTROL_AMOUNTS = {
    FCT_CLAIMS: "total_payment_amount",
    FCT_PRESCRIPTION_EVENTS: "total_cost_amount",
    AGG_BENEFICIARY_YEAR: "total_paid + pde_total_cost",
    AGG_PROVIDER_YEAR: "total_paid_amount",
    AGG_MEDICATION_ADHERENCE: "total_cost",
}


def _prefilter_by_value_sets(
    rows: DataFrame, value_sets: Sequence[DataFrame]
) -> DataFrame:
    """Keep rows in any of ``value_sets``. Bloom filters avoid a shuffle but add false positives."""
    flag_cols = [f"_in{index}" for index in range(len(value_sets))]
    for flag_col, values in zip(flag_cols, value_sets):
        rows = KeyBloomFilter(values).marking(rows, flag_col)
    return rows.filter(" OR ".join(flag_cols)).drop(*flag_cols)


class _TableRefresh:
    """Incrementally refreshes one existing gold table from its upstream tables."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self._warehouse = warehouse
        self._spec = spec
        self._table = warehouse.table(spec)
        self._model = StoredModel(warehouse)
        self._rows = gold.GoldTableBuilder(warehouse, self._model, [spec])
        self._seen = self._table.snapshot().sources
        self._current = gold.sources(warehouse, spec)

    def run(self) -> None:
        """Merge upstream changes. No data is read if the source versions are unchanged."""
        if self._seen == self._current:
            return
        with scratch_scope():
            if self._spec in catalog.DIMENSIONS:
                self._merge(self._table.read(), getattr(self._rows, self._spec.name)())
            elif self._spec in catalog.FACTS:
                self._refresh_facts()
            else:
                self._refresh_groups()

    def _since(self, source: TableSpec) -> int:
        return self._seen.get(source.full_name, 0)

    def _changed_keys(self, source: TableSpec) -> DataFrame:
        return self._warehouse.table(source).changed_keys(self._since(source))

    def _relinked(self, dimension: TableSpec, *tracked_cols: str) -> DataFrame:
        """Return natural keys inserted, deleted, or with a changed surrogate or tracked column."""
        table = self._warehouse.table(dimension)
        old = table.read(self._since(dimension))
        new = table.read()
        changes = diff_by_key(
            old, new, dimension.key, [dimension.surrogate, *tracked_cols]
        )
        return changes.select(*dimension.key)

    def _refresh_facts(self) -> None:
        """Recompute the facts whose silver row, patient or provider has changed.

        Bloom filter false positives recompute to their stored values, so they are not rewritten.
        """
        changed_dim_keys = [self._relinked(DIM_BENEFICIARY)]
        key_cols = list(self._spec.key)
        if self._spec is FCT_CLAIMS:
            rows = self._model.all_claims(star.CLAIM_COLUMNS)
            build_facts = self._rows.fct_claims
            changed_silver_keys = star.claim_keys(
                lambda feed, _: self._changed_keys(SILVER[feed])
            )
            changed_providers = self._relinked(DIM_PROVIDER, "provider_type")
            changed_dim_keys.append(changed_providers.toDF("billing_provider_id"))
        else:
            rows = self._model.all_fills()
            build_facts = self._rows.fct_prescription_events
            changed_silver_keys = self._changed_keys(SILVER[PRESCRIPTIONS])

        changed_key_sets = map_concurrently(
            rows.sparkSession, materialize, [changed_silver_keys, *changed_dim_keys]
        )
        affected_rows = materialize(_prefilter_by_value_sets(rows, changed_key_sets))
        # Include all changed silver keys, since deleted keys do not appear in affected_rows.
        stale_keys = affected_rows.select(*key_cols).unionByName(changed_key_sets[0])
        self._merge(
            filter_by_keys(self._table.read(), stale_keys), build_facts(affected_rows)
        )

    def _refresh_groups(self) -> None:
        """Re-aggregate the old and new groups of changed facts, reading only their year partitions.

        One Bloom filter on the group key selects both the facts and the stored rows, which avoids a
        join. Groups are never split, so a false positive aggregates to its stored value.
        """
        group_cols = list(self._spec.key)
        fact_specs = [
            fact for fact in catalog.FACTS if fact in gold.GOLD_DEPENDENCIES[self._spec]
        ]

        def get_changed_groups(fact: TableSpec) -> DataFrame:
            old, new = self._warehouse.table(fact).changed_rows(self._since(fact))
            return rollups.filter_dated_facts(old.unionByName(new)).select(*group_cols)

        changed_groups = materialize(
            union_all(map(get_changed_groups, fact_specs)).dropna().distinct()
        )
        years = self._spec.partitions_of(changed_groups)
        bloom_filter = KeyBloomFilter(changed_groups)

        def read_affected_facts(fact: TableSpec) -> DataFrame:
            return bloom_filter.passing(
                rollups.filter_dated_facts(
                    self._warehouse.table(fact).read(partitions=years)
                )
            )

        existing_rows = bloom_filter.passing(self._table.read(partitions=years))
        self._merge(
            existing_rows,
            gold.ROLLUPS[self._spec](*map(read_affected_facts, fact_specs)),
        )

    def _merge(self, existing_rows: DataFrame, recomputed_rows: DataFrame) -> None:
        """Diff the existing and recomputed rows, and merge the inserts, updates and deletes."""
        spec = self._spec
        surrogate_col = self._spec.surrogate
        recomputed_rows = spec.conform(
            recomputed_rows.withColumn(surrogate_col, lit(None))
            if surrogate_col
            else recomputed_rows
        )
        compare_cols = [
            name for name in spec.types if name not in (surrogate_col, *spec.stamps)
        ]
        changes = materialize(
            diff_by_key(existing_rows, recomputed_rows, spec.key, compare_cols)
        )
        if changes.isEmpty():
            self._table.confirm(sources=self._current)
            return

        preserved_cols = (surrogate_col, "created_at")
        rows = changes.filter("new IS NOT NULL").selectExpr(
            *(
                f"nvl(old.{c}, new.{c}) AS {c}" if c in preserved_cols else f"new.{c}"
                for c in spec.types
            )
        )
        if surrogate_col:
            is_new = col(surrogate_col).isNull()
            new_rows = continue_numbering(
                rows.filter(is_new), self._table.read(), spec.key, surrogate_col
            )
            rows = rows.filter(~is_new).unionByName(new_rows)
        stale_rows = changes.filter("old IS NOT NULL").select("old.*")
        run_audit = partial(audit, self._warehouse, spec)
        self._table.merge(rows, stale_rows, audit=run_audit, sources=self._current)


def refresh_gold(warehouse: Warehouse) -> None:
    """Refresh existing gold tables to match a full rebuild, and release them together."""
    for tier in (catalog.DIMENSIONS, catalog.FACTS, catalog.AGGREGATES):
        existing_specs = [spec for spec in tier if warehouse.table(spec).version()]
        map_concurrently(
            warehouse.spark,
            lambda spec: _TableRefresh(warehouse, spec).run(),
            existing_specs,
        )
    warehouse.release()


def compact(warehouse: Warehouse, tables: Sequence[TableSpec]) -> None:
    """Refresh gold, compact tables, and record the new versions so the next refresh skips them."""
    refresh_gold(warehouse)
    map_concurrently(
        warehouse.spark, lambda spec: warehouse.table(spec).compact(), tables
    )
    for spec in catalog.GOLD:
        if warehouse.table(spec).version():
            warehouse.table(spec).confirm(sources=gold.sources(warehouse, spec))
    warehouse.release()


def change_report(
    warehouse: Warehouse, base_versions: dict[TableSpec, int]
) -> DataFrame:
    """Report per-table inserts, updates and deletes since a version, plus row and amount totals."""

    def compute_table_metrics(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        ignored_cols = (spec.surrogate, *spec.references)
        compare_cols = [name for name in spec.columns if name not in ignored_cols]
        old, new = table.changed_rows(base_versions[spec])
        changes = diff_by_key(old, new, spec.key, compare_cols).selectExpr(
            "old IS NULL AS inserted", "new IS NULL AS deleted"
        )
        rows = table.read().selectExpr(
            "1 AS stored", f"{CONTROL_AMOUNTS.get(spec, 0)} AS amount"
        )
        control_total = (
            total("amount") if spec in CONTROL_AMOUNTS else lit(None).cast(TOTAL_TYPE)
        )
        return union_all([changes, rows]).select(
            lit(spec.layer).alias("layer"),
            lit(spec.name).alias("table_name"),
            count_if("inserted").alias("inserted_rows"),
            expr("count_if(NOT inserted AND NOT deleted)").alias("updated_rows"),
            count_if("deleted").alias("deleted_rows"),
            count("stored").alias("row_count"),
            control_total.alias("amount_total"),
        )

    return sort_by_layer(
        union_all(
            map_concurrently(warehouse.spark, compute_table_metrics, base_versions)
        )
    )


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build without the 2010 summaries, upsert those and all resent rows, and report the changes.

    Earlier claims and fills of patients first seen in 2010 are backfilled into the fact tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    read = partial(read_extract, spark, data_dir)
    Build(warehouse).run(
        lambda name: read(name).filter(lit(name != "beneficiary_2010"))
    )
    base_versions = {
        spec: warehouse.table(spec).version()
        for spec in (*SILVER.values(), *catalog.GOLD)
    }

    late_batches = {
        BENEFICIARY: BENEFICIARY.staged(read).filter("year = 2010"),
        INPATIENT: read("inpatient_resent"),
        CARRIER: read("carrier_resent"),
        PRESCRIPTIONS: read("prescription_resent"),
    }
    map_concurrently(
        spark,
        lambda feed: upsert(warehouse, feed, late_batches[feed], delivery_no=2),
        late_batches,
    )
    refresh_gold(warehouse)
    map_concurrently(
        spark,
        lambda spec: audit(warehouse, spec, warehouse.table(spec).read()),
        base_versions,
    )
    return change_report(warehouse, base_versions)


def run_initial_build(
    warehouse: Warehouse,
    data_dir: str,
    source_feeds: Sequence[Feed],
    tables: Sequence[TableSpec],
) -> None:
    """Load the given feeds from a directory of raw extracts, then build the given gold tables."""
    model = open_model(warehouse.spark, data_dir)
    map_concurrently(
        warehouse.spark,
        lambda feed: load_feed(warehouse, feed, model.staged(feed)),
        source_feeds,
    )
    gold.rebuild(warehouse, StoredModel(warehouse), tables)


def _merge_resent_fills(warehouse: Warehouse, data_dir: str) -> None:
    resent_fills = read_extract(warehouse.spark, data_dir, "prescription_resent")
    upsert(warehouse, PRESCRIPTIONS, resent_fills, delivery_no=2)
    refresh_gold(warehouse)


def agg_medication_adherence_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the adherence table, refresh it incrementally with resent fills, and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    spec = AGG_MEDICATION_ADHERENCE
    tables = [catalog.DIM_TIME, *gold.GOLD_DEPENDENCIES[spec], spec]
    run_initial_build(warehouse, data_dir, [BENEFICIARY, PRESCRIPTIONS], tables)
    _merge_resent_fills(warehouse, data_dir)
    return warehouse.table(spec).content()


def agg_beneficiary_year_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the patient-year table, refresh it incrementally with resent fills, and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    tables = [
        *gold.GOLD_DEPENDENCIES[catalog.FCT_CLAIMS],
        *catalog.FACTS,
        AGG_BENEFICIARY_YEAR,
    ]
    run_initial_build(warehouse, data_dir, GOLD_FEEDS, tables)
    _merge_resent_fills(warehouse, data_dir)
    return warehouse.table(AGG_BENEFICIARY_YEAR).content()


def gold_cascade_rebuild(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return yearly provider totals after late inpatient claims change the provider dimension.

    Late claims add facilities or change their type, so every downstream table is rebuilt and
    audited to confirm that no stale foreign keys remain.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_initial_build(warehouse, data_dir, GOLD_FEEDS, catalog.GOLD)
    late_claims = read_extract(spark, data_dir, "inpatient_resent")
    load_feed(warehouse, INPATIENT, late_claims, delivery_no=2)
    gold.rebuild(
        warehouse, StoredModel(warehouse), gold.with_dependants(catalog.DIM_PROVIDER)
    )

    table = warehouse.table(catalog.AGG_PROVIDER_YEAR)
    provider_col, *other_cols = table.spec.columns
    return table.read().select(provider_col, "provider_type", *other_cols)


def dense_claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless keys to claim facts, continuing the sequence for new resent claims."""
    model = open_model(spark, data_dir)
    key_cols = list(star.CLAIM_KEY)
    initial_keys = number_rows(model.claims().select(*key_cols), key_cols, "claim_key")

    columns = ["desynpuf_id", *INPATIENT.key]
    late_claims = (
        cleaning.clean(
            INPATIENT, read_extract(spark, data_dir, "inpatient_resent"), columns
        )
        .join(model.silver(INPATIENT, columns), list(INPATIENT.key), "anti")
        .selectExpr("desynpuf_id", "'inpatient'", *INPATIENT.key)
        .toDF("beneficiary_id", *key_cols)
    )
    late_claims = star.filter_enrolled(
        late_claims, model.enrolled(), "claim_id"
    ).select(*key_cols)
    new_keys = continue_numbering(late_claims, initial_keys, key_cols, "claim_key")
    return initial_keys.selectExpr(*key_cols, "1 AS delivery_no", "claim_key").union(
        new_keys.selectExpr(*key_cols, "2 AS delivery_no", "claim_key")
    )
