"""Incrementally maintain yearly totals per physician from a stream of carrier claims."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import DataStreamWriter

from claimstrata.functions.measures import AMOUNT_TYPE, TOTAL_TYPE
from claimstrata.model import rollups
from claimstrata.model.access import open_model
from claimstrata.model.catalog import Warehouse, columns_with_type
from claimstrata.model.cleaning import IS_VALID
from claimstrata.model.feeds import CARRIER
from claimstrata.operators.frames import union_all
from claimstrata.operators.joins import lookup_join
from claimstrata.sources.scratch import materialize
from claimstrata.sources.tables import Partitioning, TableSpec
from claimstrata.streaming.backfill import backfill
from claimstrata.streaming.survivors import (
    IS_CORRECTION,
    apply_changes,
    deduplicate_stream,
    get_superseded_rows,
)

GROUP_KEY = ["provider_id", "year"]
PATIENT_KEY = [*GROUP_KEY, "beneficiary_id"]
AMOUNT_COLUMNS = ("total_allowed_amount", "total_paid_amount")

TOTALS = TableSpec(
    "live",
    "physician_totals",
    {
        "provider_id": "string",
        "year": "smallint",
        "claim_count": "bigint",
        **dict.fromkeys(AMOUNT_COLUMNS, TOTAL_TYPE),
        "unique_beneficiary_count": "bigint",
    },
    {"bucket": "int"},
    partition_by=Partitioning.by_hash("provider_id"),
    key=tuple(GROUP_KEY),
)

# Each claim's contribution to the totals, stored so that a correction can retract it.
COUNTED_CLAIMS = TableSpec(
    "live",
    "counted_claims",
    {
        **columns_with_type("string", "clm_id provider_id beneficiary_id"),
        "year": "smallint",
        **dict.fromkeys(AMOUNT_COLUMNS, AMOUNT_TYPE),
    },
    {"bucket": "int"},
    partition_by=Partitioning.by_hash("beneficiary_id"),
    key=("clm_id",),
)

_SILVER_COLUMN_MAP = {
    "clm_id": "clm_id",
    "desynpuf_id": "beneficiary_id",
    "clm_from_dt": "service_date",
    "prf_physn_npi_1": "provider_id",
    "line_alowd_chrg_amt_1": "total_allowed_amount",
    "line_nch_pmt_amt_1": "total_paid_amount",
}


def _compute_deltas(
    counted: DataFrame, added: DataFrame, retracted: DataFrame
) -> DataFrame:
    """Compute the change in each physician's yearly totals from added and retracted claims.

    The distinct patient count increases when a patient's first claim is added and decreases when
    their last claim is retracted.
    """
    deltas = added.selectExpr(*PATIENT_KEY, "1 AS claim_count", *AMOUNT_COLUMNS).union(
        retracted.selectExpr(
            *PATIENT_KEY, "-1", *(f"-{name}" for name in AMOUNT_COLUMNS)
        )
    )
    affected_keys = deltas.select(*PATIENT_KEY).distinct()
    prior_claims = lookup_join(
        counted, affected_keys, PATIENT_KEY, "semi", spread_by=["clm_id"]
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("claim_count", *AMOUNT_COLUMNS)]
    patient_count_delta = "sum(int(before + claim_count > 0) - int(before > 0))"
    return (
        union_all([deltas, prior_claims.selectExpr(*PATIENT_KEY, "1 AS before")])
        .groupBy(*PATIENT_KEY)
        .agg(*sum_exprs, count("before").alias("before"))
        .groupBy(*GROUP_KEY)
        .agg(*sum_exprs, expr(patient_count_delta).alias("unique_beneficiary_count"))
    )


def physician_totals_stream(
    warehouse: Warehouse, enrolled: DataFrame, raw: DataFrame
) -> DataStreamWriter:
    """Incrementally aggregate the claims of ``enrolled`` patients by physician and year.

    Each micro-batch applies deltas to the affected totals, reading only the partitions of its
    physicians and patients. A corrected claim may have belonged to any patient, so it is looked up
    by claim id. The totals are written first because a replayed batch needs the previous state of
    the counted claims.
    """
    totals, counted_claims = (
        warehouse.table(spec).create() for spec in (TOTALS, COUNTED_CLAIMS)
    )

    def merge_batch(changes: DataFrame, commit_label: str) -> None:
        claims = changes.filter(IS_VALID).withColumnsRenamed(_SILVER_COLUMN_MAP)
        claims = rollups.filter_dated_facts(claims.filter("provider_id IS NOT NULL"))
        added = lookup_join(
            claims, enrolled, ["beneficiary_id"], "semi", spread_by=["clm_id"]
        )
        corrected_keys = changes.filter(IS_CORRECTION).select("clm_id")
        retracted = get_superseded_rows(counted_claims, corrected_keys)
        patient_partitions = COUNTED_CLAIMS.partitions_of(
            union_all([claims, retracted])
        )
        deltas = materialize(
            _compute_deltas(
                counted_claims.read(partitions=patient_partitions), added, retracted
            )
        )
        existing = totals.read(partitions=TOTALS.partitions_of(deltas)).join(
            deltas, GROUP_KEY, "semi"
        )
        updated = (
            existing.drop("bucket")
            .unionByName(deltas)
            .groupBy(*GROUP_KEY)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in TOTALS.columns
                    if name not in GROUP_KEY
                )
            )
        )
        totals.merge(updated.filter("claim_count > 0"), existing, commit_label)
        counted_claims.merge(added, retracted, commit_label)

    changes = deduplicate_stream(CARRIER, raw, list(_SILVER_COLUMN_MAP))
    return apply_changes(changes, totals, merge_batch)


def stream_physician_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream carrier claims and return yearly claim, amount and patient totals per physician."""
    warehouse = Warehouse(spark, warehouse_dir)
    model = open_model(spark, data_dir)
    build_stream = partial(
        physician_totals_stream, warehouse, materialize(model.enrolled())
    )
    table = warehouse.table(TOTALS)
    backfill(model.staged(CARRIER), table.location / "inbox", build_stream)
    return table.content()
