"""Tests for silver and quarantine loads: deduplication, idempotency and incremental deliveries."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from claimstrata.model import catalog, cleaning
from claimstrata.model.feeds import CARRIER, ENCOUNTERS, INPATIENT, PRESCRIPTIONS
from claimstrata.operators import bloom
from claimstrata.operators.constraints import ConstraintViolation
from claimstrata.plans import deliveries
from claimstrata.plans.audit import audit
from claimstrata.plans.silver import load_feed, load_new_staging, load_rejects
from claimstrata.sources.extracts import read_extract
from tests.records import fill, make_edge_case_tables, physician_claim, stay
from tests.support import (
    outage_at,
    physical_plan,
    make_raw_df,
    collect_sorted,
    sample_dir,
)


@pytest.fixture
def fills(spark):
    return lambda *rows: make_raw_df(spark, PRESCRIPTIONS.name, rows)


def test_validation_runs_after_deduplication(spark):
    rows = [
        stay("rejected", "20080101", "20071231"),
        stay("rejected", "20080101", "20080105"),
        stay("padded", segment="01", clm_pmt_amt="1"),
        stay("padded", segment=" 1", clm_pmt_amt="2"),
        stay("padded", patient=None),
        stay("padded", patient=None),
        stay("both", "20080101", "20071231", clm_pmt_amt="4e12"),
        stay("negative", clm_pmt_amt="-5", nch_bene_dschrg_dt="20070101"),
    ]
    validated_df = cleaning.validate_staged_rows(
        INPATIENT, make_raw_df(spark, INPATIENT.name, rows)
    )
    assert collect_sorted(validated_df, "clm_id", "clm_pmt_amt", cleaning.REASON) == [
        ("both", None, "amount out of range"),
        ("negative", -5, None),
        ("padded", 2, None),
        ("padded", 100, "null key"),
        ("padded", 100, "null key"),
        ("rejected", 100, "clm_thru_dt < clm_from_dt"),
    ]


def test_dedup_and_validation_use_unselected_columns(spark):
    rows = [
        physician_claim("oversized", line_alowd_chrg_amt_13="1e10"),
        physician_claim("oversized", line_alowd_chrg_amt_13="2.00"),
        physician_claim("fine", icd9_dgns_cd_8="1", prf_physn_npi_1="wins"),
        physician_claim("fine", icd9_dgns_cd_8="2", prf_physn_npi_1="loses"),
    ]
    valid_df = cleaning.clean(
        CARRIER, make_raw_df(spark, CARRIER.name, rows), ["prf_physn_npi_1"]
    )
    assert collect_sorted(valid_df) == [("wins",)]


@pytest.mark.parametrize("filter_words", [1, 2**22])
def test_pruned_read_matches_full_read_for_any_bloom_filter_size(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "FILTER_WORDS", filter_words)
    staged_df = make_raw_df(spark, CARRIER.name, make_edge_case_tables()[CARRIER.name])
    columns = ["line_nch_pmt_amt_1", "clm_id"]
    expected_df = cleaning.validate_staged_rows(CARRIER, staged_df, columns).filter(
        cleaning.IS_VALID
    )
    assert collect_sorted(
        cleaning.clean(CARRIER, staged_df, columns)
    ) == collect_sorted(expected_df, *columns)


def test_exponent_overflow_rejects_only_affected_row(warehouse, fills):
    load_feed(
        warehouse, PRESCRIPTIONS, fills(fill("a", cost="1e2147483647"), fill("b"))
    )
    rejected_df = warehouse.quarantine(PRESCRIPTIONS).read()
    assert collect_sorted(rejected_df, "pde_id", cleaning.REASON) == [
        ("a", "amount out of range")
    ]


def test_incremental_load_reads_only_new_staging_commits(warehouse, fills):
    staging = warehouse.staging(PRESCRIPTIONS.name)
    silver = warehouse.silver(PRESCRIPTIONS)
    for rows in ([fill("a")], [fill("a", cost="1"), fill("b")], []):
        if rows:
            staging.append(fills(*rows).selectExpr("*", "'made up' AS _source_path"))
        load_new_staging(warehouse, PRESCRIPTIONS)
        # Corrupt the processed files so that any attempt to reread them fails.
        for file in Path(staging.location.path).rglob("*.parquet"):
            file.write_bytes(b"spoiled")
    assert collect_sorted(silver.read(), "pde_id", "tot_rx_cst_amt") == [
        ("a", 5),
        ("b", 5),
    ]


def test_duplicate_key_across_commits_fails_audit(warehouse, fills):
    silver = warehouse.silver(PRESCRIPTIONS)
    load_feed(warehouse, PRESCRIPTIONS, fills(fill("a")))
    with pytest.raises(ConstraintViolation, match="1 duplicate_keys"):
        silver.append(silver.read(), audit=partial(audit, warehouse, silver.spec))


def test_cleaning_and_change_detection_shuffle_each_delivery_once(spark):
    read = partial(read_extract, spark, sample_dir("sf0.001"))
    old_df, new_df = (
        cleaning.clean(INPATIENT, read(t)) for t in (INPATIENT.name, "inpatient_resent")
    )
    assert (
        physical_plan(deliveries.detect_changes(INPATIENT, old_df, new_df)).count(
            "Exchange"
        )
        == 2
    )


def test_load_is_idempotent_and_preserves_existing_rows(warehouse, fills, as_if_large):
    silver = warehouse.silver(PRESCRIPTIONS)
    quarantine = warehouse.quarantine(PRESCRIPTIONS)
    initial_df = fills(fill("a"), fill("b", cost="-1"), *[fill(None)] * 25)
    load_feed(warehouse, PRESCRIPTIONS, initial_df)
    before = collect_sorted(silver.read()), collect_sorted(quarantine.read())
    assert list(map(len, before)) == [1, 26]
    load_feed(warehouse, PRESCRIPTIONS, initial_df)
    assert (collect_sorted(silver.read()), collect_sorted(quarantine.read())) == before

    load_feed(
        warehouse, PRESCRIPTIONS, fills(fill("a", cost="9"), fill("b")), delivery_no=2
    )
    assert collect_sorted(silver.read())[0] == before[0][0]
    assert collect_sorted(silver.read(), "pde_id", "_delivery") == [("a", 1), ("b", 2)]


def test_constraint_violation_prevents_commit(warehouse, fills, monkeypatch):
    monkeypatch.setattr(cleaning, "least_per_key", lambda df, *_: df)
    with pytest.raises(ConstraintViolation, match="1 duplicate_keys"):
        load_feed(warehouse, PRESCRIPTIONS, fills(fill("a"), fill("a")), validate=True)
    assert warehouse.silver(PRESCRIPTIONS).read().isEmpty()


@pytest.mark.parametrize(
    "layer", [catalog.SILVER, catalog.QUARANTINE], ids=["silver", "rejects"]
)
def test_interrupted_upsert_can_be_retried(warehouse, fills, layer):
    silver = warehouse.silver(PRESCRIPTIONS)
    initial_df = fills(fill("broken"), fill("changed"), fill("same"), fill("unsent"))
    load_feed(warehouse, PRESCRIPTIONS, initial_df)
    before = collect_sorted(silver.read())
    resent_df = fills(
        fill("broken", cost="-1"), fill("changed", day=None), fill("new"), fill("same")
    )
    with outage_at(layer[PRESCRIPTIONS]):
        deliveries.upsert(warehouse, PRESCRIPTIONS, resent_df, 2)
    deliveries.upsert(warehouse, PRESCRIPTIONS, resent_df, 2)
    deliveries.upsert(warehouse, PRESCRIPTIONS, initial_df, 1)

    assert collect_sorted(silver.read().filter("_delivery = 1")) == [
        before[0],
        *before[2:],
    ]
    upserted_rows = collect_sorted(
        silver.read().filter("_delivery = 2"), "pde_id", "srvc_dt IS NULL"
    )
    assert upserted_rows == [("changed", True), ("new", False)]
    assert collect_sorted(warehouse.quarantine(PRESCRIPTIONS).read(), "pde_id") == [
        ("broken",)
    ]


def test_only_corrected_rows_are_marked_recovered(warehouse, fills):
    quarantine = warehouse.quarantine(PRESCRIPTIONS)
    initial_rows = [
        fill("mended", cost="-1"),
        fill("mended", patient=None),
        fill("spoiled"),
    ]
    load_feed(warehouse, PRESCRIPTIONS, fills(*initial_rows))
    load_feed(
        warehouse, PRESCRIPTIONS, fills(fill("mended"), fill("spoiled", cost="-1")), 2
    )
    deliveries.mark_recovered(warehouse, PRESCRIPTIONS)
    marked_df = quarantine.read()
    assert collect_sorted(
        marked_df, "pde_id", "desynpuf_id", "_recovered_at IS NOT NULL"
    ) == [
        ("mended", None, False),
        ("mended", "P1", True),
        ("spoiled", "P1", False),
    ]
    deliveries.mark_recovered(warehouse, PRESCRIPTIONS)
    assert collect_sorted(quarantine.read()) == collect_sorted(marked_df)


# The patient names are synthetic.
ENCOUNTER_ROWS = [
    *[{"name": "Ann Example"}] * 30,
    *(
        {"name": f"Bo {n}", "discharge_date": "never" if n % 2 else None}
        for n in range(10)
    ),
]


def encounter_ids(warehouse):
    tables = (warehouse.silver(ENCOUNTERS), warehouse.quarantine(ENCOUNTERS))
    return sorted(
        row
        for t in tables
        for row in collect_sorted(t.read(), "encounter_id", "patient_name")
    )


def test_each_duplicate_encounter_is_loaded_exactly_once(spark, warehouse, as_if_large):
    load_feed(
        warehouse, ENCOUNTERS, make_raw_df(spark, ENCOUNTERS.name, ENCOUNTER_ROWS)
    )
    initial_encounters = encounter_ids(warehouse)
    assert [encounter_id for encounter_id, _ in initial_encounters] == list(
        range(1, 41)
    )
    extended_rows = [{"name": "Ann Example"}, *ENCOUNTER_ROWS[::-1]]
    load_feed(warehouse, ENCOUNTERS, make_raw_df(spark, ENCOUNTERS.name, extended_rows))
    assert encounter_ids(warehouse) == [*initial_encounters, (41, "Ann Example")]


def test_encounter_ids_are_deterministic_across_retries_and_load_order(
    spark, warehouse
):
    raw_df = make_raw_df(spark, ENCOUNTERS.name, ENCOUNTER_ROWS)
    with outage_at(catalog.QUARANTINE[ENCOUNTERS]):
        load_feed(warehouse, ENCOUNTERS, raw_df)
    load_feed(warehouse, ENCOUNTERS, raw_df)
    rejects_first_warehouse = catalog.Warehouse(spark)
    load_rejects(rejects_first_warehouse, ENCOUNTERS, raw_df.repartition(3))
    load_feed(rejects_first_warehouse, ENCOUNTERS, raw_df)
    assert encounter_ids(warehouse) == encounter_ids(rejects_first_warehouse)
    assert [encounter_id for encounter_id, _ in encounter_ids(warehouse)] == list(
        range(1, 41)
    )
