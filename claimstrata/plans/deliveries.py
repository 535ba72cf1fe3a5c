"""Apply incremental deliveries to silver: insert, upsert and recover quarantined rows.

Each delivery is cleaned independently and is not a full snapshot, so keys missing from it are
never deleted. Every step is idempotent and writes only the changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, now, struct

from claimstrata.model import cleaning
from claimstrata.model.access import open_model
from claimstrata.model.catalog import Warehouse
from claimstrata.model.cleaning import IS_REJECTED, IS_VALID, NULL_KEY, REASON, ROW_HASH
from claimstrata.model.feeds import INPATIENT, PRESCRIPTIONS, Feed
from claimstrata.plans.silver import (
    add_to_quarantine,
    with_delivery_metadata,
    load_feed,
    prefilter_by_delivery_keys,
)
from claimstrata.sources.extracts import read_extract
from claimstrata.sources.scratch import materialize, scratch_scope


def upsert(
    warehouse: Warehouse, feed: Feed, staged: DataFrame, delivery_no: int
) -> None:
    """Insert a delivery's new rows, update rows whose hash changed, and quarantine invalid rows.

    Rows from a later delivery are never overwritten, so replaying an old delivery is safe.
    """
    if not feed.key:
        raise ValueError(f"{feed.name} has no key to merge on")
    silver = warehouse.silver(feed).create()
    metadata = struct(
        ROW_HASH, "_first_delivery", "_delivery", *silver.spec.partition_columns
    )
    existing = prefilter_by_delivery_keys(feed, silver, staged).select(
        *feed.key, metadata.alias("stored")
    )
    with scratch_scope():
        validated = with_delivery_metadata(
            materialize(cleaning.validate_staged_rows(feed, staged)), delivery_no
        )
        changes = materialize(
            validated.filter(IS_VALID)
            .join(existing, list(feed.key), "left")
            .filter(f"stored.{ROW_HASH} IS DISTINCT FROM {ROW_HASH}")
            .filter("stored IS NULL OR stored._delivery <= _delivery")
            .withColumn(
                "_first_delivery", coalesce("stored._first_delivery", "_delivery")
            )
        )
        if not changes.isEmpty():
            silver.merge(
                changes,
                changes.filter("stored IS NOT NULL").select(*feed.key, "stored.*"),
            )
        add_to_quarantine(warehouse, feed, validated)


def mark_recovered(warehouse: Warehouse, feed: Feed) -> None:
    """Set ``_recovered_at`` on quarantined rows whose key a later delivery loaded into silver."""
    quarantine = warehouse.quarantine(feed)
    key = list(feed.key)
    unresolved = quarantine.read().filter(
        f"_recovered_at IS NULL AND {REASON} <> '{NULL_KEY}'"
    )
    valid_keys = (
        warehouse.silver(feed).read().selectExpr(*key, "_delivery AS _valid_since")
    )
    with scratch_scope():
        recovered = materialize(
            unresolved.join(valid_keys, key).filter("_valid_since > _delivery")
        )
        quarantine.merge(
            recovered.withColumn("_recovered_at", now()), removing=recovered
        )


def detect_changes(feed: Feed, old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare silver rows by key, returning the hash-based change type and changed column count.

    The hash covers only some raw columns, so an ``unchanged`` row can have changed columns.
    """
    comparisons = ", ".join(f"old.{name} <=> new.{name}" for name in feed.columns)
    old_hash = f"old.{ROW_HASH}"
    new_hash = f"new.{ROW_HASH}"
    joined = old.alias("old").join(new.alias("new"), list(feed.key), "full")
    return joined.selectExpr(
        *feed.key,
        f"""CASE WHEN {old_hash} IS NULL THEN 'insert'
                 WHEN {new_hash} IS NULL THEN 'not resent'
                 WHEN {old_hash} <> {new_hash} THEN 'update'
                 ELSE 'unchanged' END AS change_type""",
        f"{old_hash} AS old_hash",
        f"{new_hash} AS new_hash",
        f"""IF({old_hash} IS NULL OR {new_hash} IS NULL, NULL,
               size(array_remove(array({comparisons}), true))) AS changed_columns""",
    )


def _load_first_delivery(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    load_feed(
        warehouse, PRESCRIPTIONS, open_model(spark, data_dir).staged(PRESCRIPTIONS)
    )
    return warehouse


def silver_insert_if_absent(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert only the resent delivery's new keys into silver prescriptions; return the table."""
    warehouse = _load_first_delivery(spark, data_dir, warehouse_dir)
    resent = read_extract(spark, data_dir, "prescription_resent")
    load_feed(warehouse, PRESCRIPTIONS, resent, delivery_no=2)
    table = warehouse.silver(PRESCRIPTIONS)
    return table.read().selectExpr(*table.spec.columns, "_delivery AS delivery_no")


def silver_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the resent delivery, and return silver prescriptions with each row's merge action."""
    warehouse = _load_first_delivery(spark, data_dir, warehouse_dir)
    resent = read_extract(spark, data_dir, "prescription_resent")
    upsert(warehouse, PRESCRIPTIONS, resent, delivery_no=2)
    table = warehouse.silver(PRESCRIPTIONS)
    return table.read().selectExpr(
        *table.spec.columns,
        """CASE WHEN _first_delivery = 2 THEN 'inserted'
                WHEN _delivery = 2 THEN 'updated'
                ELSE 'kept' END AS merge_action""",
    )


def quarantine_recovery(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recover fills corrected by the resent delivery, and return each quarantined fill's status."""
    warehouse = _load_first_delivery(spark, data_dir, warehouse_dir)
    resent = read_extract(spark, data_dir, "prescription_resent")
    load_feed(warehouse, PRESCRIPTIONS, resent, delivery_no=2)
    mark_recovered(warehouse, PRESCRIPTIONS)

    initial_rejects = (
        warehouse.quarantine(PRESCRIPTIONS)
        .read()
        .filter(f"_delivery = 1 AND {REASON} <> '{NULL_KEY}'")
        .selectExpr(
            "pde_id", f"{REASON} AS first_reason", "_recovered_at IS NOT NULL AS mended"
        )
    )
    deduplicated = cleaning.deduplicate_by_key(PRESCRIPTIONS, resent)
    revalidated = cleaning.with_rejection_reason(
        PRESCRIPTIONS, deduplicated, ["pde_id"]
    )
    silver_df = (
        warehouse.silver(PRESCRIPTIONS)
        .read()
        .select("pde_id", ROW_HASH, "tot_rx_cst_amt")
    )
    return (
        initial_rejects.join(revalidated, "pde_id", "left")
        .join(silver_df, "pde_id", "left")
        .selectExpr(
            "pde_id",
            "first_reason",
            f"""CASE WHEN mended THEN 'recovered'
                     WHEN {IS_REJECTED} THEN 'still rejected'
                     ELSE 'not resent' END AS status""",
            f"IF(mended, NULL, coalesce({REASON}, first_reason)) AS latest_reason",
            ROW_HASH,
            "tot_rx_cst_amt",
        )
    )


def silver_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the resent inpatient claims with silver, including changes the row hash misses."""
    resent = cleaning.clean(
        INPATIENT, read_extract(spark, data_dir, "inpatient_resent")
    )
    return detect_changes(
        INPATIENT, open_model(spark, data_dir).silver(INPATIENT), resent
    )
