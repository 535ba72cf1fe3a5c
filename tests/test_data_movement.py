"""Test that loads, merges and audits shuffle and broadcast only the rows they need."""

from __future__ import annotations

import pytest

from claimstrata.model import catalog, cleaning, rollups
from claimstrata.model.access import open_model
from claimstrata.model.feeds import BENEFICIARY, CARRIER, PRESCRIPTIONS
from claimstrata.operators import bloom, constraints
from claimstrata.operators.frames import create_local_frame
from claimstrata.plans import deliveries, gold, refresh, silver
from tests.records import fill, physician_claim
from tests.support import (
    large_data_paths,
    physical_plan,
    make_raw_df,
    max_exchange_rows,
    collect_sorted,
    write_extracts,
)

FILLS = [fill(str(number)) for number in range(200)]


@pytest.fixture
def fills(spark):
    return lambda *rows: make_raw_df(spark, PRESCRIPTIONS.name, rows)


def test_bloom_filter_is_broadcast_packed_and_has_no_false_negatives(spark):
    keys_df = spark.range(200_000)
    absent_df = spark.range(-200_000, 0)
    bloom_filter = bloom.KeyBloomFilter(keys_df)
    match_count_df = bloom_filter.passing(keys_df).selectExpr("count(*)")
    assert (
        0 < max_exchange_rows(match_count_df, broadcast=True) <= bloom.FILTER_WORDS / 64
    )
    assert collect_sorted(match_count_df) == [(200_000,)]
    false_positives = bloom_filter.marking(absent_df, "marked").filter("marked").count()
    assert (
        false_positives < 100
        and bloom_filter.others(absent_df).count() == 200_000 - false_positives
    )


def test_key_prefilter_applies_only_to_small_deliveries(warehouse, fills):
    table = warehouse.silver(PRESCRIPTIONS)
    silver.load_feed(warehouse, PRESCRIPTIONS, fills(*FILLS))
    unfiltered_df = silver.prefilter_by_delivery_keys(
        PRESCRIPTIONS, table, fills(*FILLS)
    )
    assert "Broadcast" not in physical_plan(unfiltered_df)
    filtered_df = silver.prefilter_by_delivery_keys(
        PRESCRIPTIONS, table, fills(fill("7"))
    )
    assert collect_sorted(filtered_df, "pde_id") == [("7",)]


def test_merge_on_read_and_change_report_shuffle_only_changed_rows(
    spark, warehouse, fills
):
    table = warehouse.silver(PRESCRIPTIONS)
    silver.load_feed(warehouse, PRESCRIPTIONS, fills(*FILLS))
    versions_before = {table.spec: table.version()}
    deliveries.upsert(
        warehouse, PRESCRIPTIONS, fills(fill("7", cost="8"), fill("new")), 2
    )
    deliveries.upsert(warehouse, PRESCRIPTIONS, fills(fill("7", cost="9")), 3)
    with large_data_paths(spark):
        costs_df = table.read().select("pde_id", "tot_rx_cst_amt")
        report_df = refresh.change_report(warehouse, versions_before)
        assert (
            max_exchange_rows(costs_df) < 10
            and max_exchange_rows(report_df, "tot_rx_cst_amt") < 10
        )
    expected_costs = {row["pde_id"]: 5 for row in FILLS} | {"7": 9, "new": 5}
    assert collect_sorted(costs_df) == sorted(expected_costs.items())
    assert collect_sorted(report_df) == [
        ("silver", PRESCRIPTIONS.name, 1, 1, 0, 201, None)
    ]


def test_integer_uniqueness_check_avoids_shuffling_every_key(spark):
    candidates_df = constraints.find_suspected_duplicates(
        spark.range(-3_200, 3_200, numPartitions=2), ["id"]
    )
    assert (
        max_exchange_rows(candidates_df.selectExpr("count(*)")) <= 100
        and candidates_df.isEmpty()
    )


def test_suspected_duplicates_are_counted_exactly(spark):
    values = [
        (-1, "x", None),
        (-1, None, "x"),
        (-1, "a", "a"),
        (None, "b", "b"),
        (None, "c", "c"),
    ]
    values += [(-2, "d", "d"), (-2, "e", "e")]
    df = create_local_frame(spark, values, "n int, a string, b string")
    assert constraints.check_constraints(df, unique=[["n"]]).duplicate_keys == 3
    # Hashing skips nulls, so the first two rows have a hash collision.
    assert not constraints.find_suspected_duplicates(df, ["a", "b"]).isEmpty()
    assert constraints.check_constraints(df, unique=[["a", "b"]]).duplicate_keys == 0


def test_refresh_reaggregates_groups_without_joining_facts(
    spark, warehouse, fills, tmp_path, monkeypatch
):
    spec = catalog.AGG_MEDICATION_ADHERENCE
    shuffled_row_counts = []
    patients = [f"P{number}" for number in range(100)]
    data_dir = write_extracts(
        tmp_path / "extracts",
        beneficiary_2008=[{"desynpuf_id": patient} for patient in patients],
        prescription_drug_events=[
            fill(patient, patient=patient) for patient in patients
        ],
    )
    tables = [catalog.DIM_TIME, *gold.GOLD_DEPENDENCIES[spec], spec]
    refresh.run_initial_build(warehouse, data_dir, [BENEFICIARY, PRESCRIPTIONS], tables)
    late_fills_df = fills(
        *(fill(f"late {patient}", patient=patient) for patient in patients[:40])
    )
    deliveries.upsert(warehouse, PRESCRIPTIONS, late_fills_df, 2)

    def spy_adherence(facts_df):
        shuffled_row_counts.append(max_exchange_rows(facts_df, "days_supply"))
        return rollups.adherence(facts_df)

    monkeypatch.setitem(gold.ROLLUPS, spec, spy_adherence)
    # A Bloom filter this small yields many false positives among unchanged facts and groups.
    monkeypatch.setattr(bloom, "FILTER_WORDS", 1)
    with large_data_paths(spark):
        refresh.refresh_gold(warehouse)
    assert shuffled_row_counts == [0]
    assert (
        collect_sorted(warehouse.table(spec).read(), "pde_count")
        == [(1,)] * 60 + [(2,)] * 40
    )
    for refreshed_spec in (catalog.FCT_PRESCRIPTION_EVENTS, spec):
        assert warehouse.table(refreshed_spec).added_since(1).count() == 40


def test_large_dimension_join_uses_shuffled_hash_join(spark, warehouse, tmp_path):
    data_dir = write_extracts(
        tmp_path / "extracts",
        beneficiary_2008=[{"desynpuf_id": "P1"}],
        prescription_drug_events=[*FILLS, fill("unknown", patient="P2")],
    )
    model = open_model(spark, data_dir)
    gold.rebuild(warehouse, model, [catalog.DIM_TIME, catalog.DIM_BENEFICIARY])
    with large_data_paths(spark):
        facts_df = gold.GoldTableBuilder(warehouse, model).fct_prescription_events()
        assert len(facts_df.collect()) == len(FILLS)
    assert "ShuffledHashJoin" in physical_plan(facts_df)
    assert "SortMergeJoin" not in physical_plan(facts_df)


def test_rejects_are_identified_without_shuffling_all_valid_keys(
    spark, warehouse, fills
):
    staging_df = fills(*FILLS, fill("7", cost="9e99"), fill("refund", cost="-1"))
    silver.load_feed(warehouse, PRESCRIPTIONS, staging_df)
    valid_df = warehouse.silver(PRESCRIPTIONS).read()
    with large_data_paths(spark):
        rejected_df = cleaning.rejects(
            PRESCRIPTIONS,
            cleaning.find_invalid_rows(PRESCRIPTIONS, staging_df),
            valid_df,
        )
        assert max_exchange_rows(rejected_df) < 10
    assert [row.pde_id for row in rejected_df.collect()] == ["refund"]


def test_quarantine_compares_only_rows_with_failing_keys(
    spark, warehouse, tmp_path, monkeypatch
):
    amounts = [(str(number), "2.00") for number in range(200)]
    amounts += [("7", "1e10"), ("8", "3e10"), (None, "2.00"), (None, "2.00")]
    claims = [
        physician_claim(claim_id, line_alowd_chrg_amt_13=amount)
        for claim_id, amount in amounts
    ]
    data_dir = write_extracts(tmp_path / "extracts", carrier_claims=claims)
    add_to_quarantine = silver.add_to_quarantine
    row_counts = []

    def spy_add_to_quarantine(warehouse, feed, checked_df):
        row_counts.append(checked_df.count())
        add_to_quarantine(warehouse, feed, checked_df)

    monkeypatch.setattr(silver, "add_to_quarantine", spy_add_to_quarantine)
    rejected_df = silver.quarantine_carrier_claims(spark, data_dir, warehouse.root.path)
    assert collect_sorted(rejected_df, "clm_id", cleaning.REASON) == [
        (None, "null key"),
        (None, "null key"),
        ("7", "amount out of range"),
    ]
    assert row_counts == [4]
