"""Test building, resuming and refreshing the star schema."""

from __future__ import annotations

import pytest

from claimstrata.model import catalog
from claimstrata.model.access import DerivedModel, StoredModel
from claimstrata.model.catalog import Warehouse
from claimstrata.model.feeds import CARRIER, PRESCRIPTIONS
from claimstrata.operators.constraints import ConstraintViolation
from claimstrata.plans import gold, refresh
from claimstrata.plans.audit import audit
from claimstrata.plans.build import Build, warehouse_full_run
from claimstrata.plans.deliveries import upsert
from claimstrata.reports.dashboard import dashboard_export
from claimstrata.sources.layouts import STAGING_LAYOUTS
from tests.records import fill, physician_claim, stay, summary, visit
from tests.support import (
    assert_same_but_for_keys,
    outage_at,
    make_raw_df,
    collect_sorted,
    sample_dir,
    run_crosscheck_sql,
    write_extracts,
)

FILL_FACTS = catalog.FCT_PRESCRIPTION_EVENTS
RESENT = [
    fill("moves", "20090301", patient="P2"),
    fill("loses drug", "20100101", prod_srvc_id=" "),
    fill("loses date", None, prod_srvc_id="N2"),
    fill("stays"),
    fill("late"),
    fill("stranger", patient="P9"),
]


@pytest.fixture
def extracts(tmp_path):
    return write_extracts(
        tmp_path / "extracts",
        beneficiary_2008=[summary("P1"), summary("P2")],
        inpatient_claims=[stay("i1"), stay("i2", patient="unknown", prvdr_num="H0")],
        outpatient_claims=[visit("o1"), visit("o2", "20071231", prvdr_num="H2")],
        carrier_claims=[physician_claim("c1")],
        prescription_drug_events=[
            fill("moves"),
            fill("stays"),
            fill("loses drug", "20100101"),
            fill("loses date", prod_srvc_id="N2"),
            fill("untouched", "20090301", prod_srvc_id="N3"),
        ],
        prescription_resent=RESENT,
    )


def test_with_dependants_includes_downstream_tables():
    names = [spec.name for spec in gold.with_dependants(catalog.DIM_PROVIDER)]
    assert names == [
        "dim_provider",
        "fct_claims",
        "agg_beneficiary_year",
        "agg_provider_year",
    ]
    assert gold.with_dependants(catalog.DIM_DIAGNOSIS) == [catalog.DIM_DIAGNOSIS]


def test_beneficiary_uses_latest_demographics_and_conditions_from_any_year(
    spark, tmp_path
):
    data_dir = write_extracts(
        tmp_path,
        beneficiary_2008=[summary(bene_sex_ident_cd="1", sp_diabetes="1", sp_copd="1")],
        beneficiary_2009=[summary("baby", bene_birth_dt="20081231", sp_alzhdmta="1")],
        beneficiary_2010=[
            summary(bene_birth_dt="19430102", sp_state_code="0123", sp_chf=" 1")
        ],
    )
    columns = "beneficiary_id age_2008 gender state_code chronic_condition_count condition_count"
    assert collect_sorted(
        DerivedModel(spark, data_dir).beneficiaries(), *columns.split()
    ) == [
        ("P1", 64, None, "12", 1, 2),
        ("baby", 0, None, None, 0, 0),
    ]


def test_claims_reference_dimensions_and_audit_detects_orphans(
    spark, warehouse, extracts
):
    facts_df = gold.fct_claims(spark, extracts, warehouse.root.path)
    assert collect_sorted(facts_df, "claim_id", "provider_id", "service_date_key") == [
        ("c1", "D1", 32),
        ("i1", "H1", 10),
        ("o1", None, 32),
        ("o2", "H2", None),
    ]
    assert collect_sorted(facts_df, "count(DISTINCT claim_key)") == [(4,)]
    provider_table = warehouse.table(catalog.DIM_PROVIDER)
    provider_table.replace(provider_table.read().filter("provider_id <> 'H2'"))
    with pytest.raises(ConstraintViolation, match="1 orphan_rows"):
        audit(warehouse, catalog.FCT_CLAIMS, warehouse.table(catalog.FCT_CLAIMS).read())


def test_dimension_rebuild_cascades_to_downstream_tables(
    spark, warehouse, extracts, tmp_path
):
    gold.agg_medication_adherence(spark, extracts, warehouse.root.path)
    updated_extracts = write_extracts(
        tmp_path / "grown",
        beneficiary_2008=[summary("P0"), summary("P1")],
        prescription_drug_events=[fill("only")],
    )
    keys_before = collect_sorted(
        StoredModel(warehouse).beneficiaries(), "beneficiary_id", "beneficiary_key"
    )
    gold.dim_beneficiary(spark, updated_extracts, warehouse.root.path)
    adherence_df = StoredModel(warehouse).adherence()
    assert (
        collect_sorted(adherence_df, "beneficiary_id", "beneficiary_key")
        == keys_before[:1]
    )


def test_readers_see_consistent_gold_snapshot(spark, warehouse, extracts, tmp_path):
    def get_headline_counts():
        points_df = dashboard_export(spark, warehouse.root.path).filter(
            "chart = 'headline'"
        )
        return [count for _, count in collect_sorted(points_df, "label", "point_value")]

    def get_patients_with_fills():
        keys_df = warehouse.table(FILL_FACTS).read().select("beneficiary_key")
        beneficiaries_df = warehouse.table(catalog.DIM_BENEFICIARY).read()
        return set(
            collect_sorted(
                keys_df.join(beneficiaries_df, "beneficiary_key"), "beneficiary_id"
            )
        )

    Build(warehouse).run(DerivedModel(spark, extracts).staging)
    second_batch = {
        "beneficiary_2009": [summary("P0")],
        "prescription_drug_events": [fill("x", patient="P0")],
    }
    staging = DerivedModel(
        spark, write_extracts(tmp_path / "later", **second_batch)
    ).staging
    with outage_at(FILL_FACTS):
        Build(warehouse, "second").run(staging)
    assert get_headline_counts() == [2, 4, 5] and get_patients_with_fills() == {("P1",)}
    snapshot_before_resume = StoredModel(warehouse)
    Build(warehouse, "second").run(staging)
    assert get_headline_counts() == [3, 4, 6] and get_patients_with_fills() == {
        ("P0",),
        ("P1",),
    }
    assert snapshot_before_resume.fills().count() == 5


def test_interrupted_build_and_refresh_can_resume(spark, warehouse, extracts):
    staging = DerivedModel(spark, extracts).staging
    with outage_at(catalog.FCT_CLAIMS):
        Build(warehouse, "nightly").run(staging)
    assert warehouse.table(catalog.FCT_CLAIMS).read().isEmpty()
    resumed = Build(Warehouse(spark, warehouse.root.path), "nightly")
    resumed.run(staging)
    second_run_tables = {
        t.table_name for t in resumed.status().collect() if t.completed_in_run == 2
    }
    assert second_run_tables == {
        spec.name for spec in (catalog.FCT_CLAIMS, *catalog.AGGREGATES)
    }
    for spec in catalog.GOLD:
        assert len(warehouse.table(spec).commits()) == 1
        assert_same_but_for_keys(
            warehouse.table(spec).content(), run_crosscheck_sql(spec.name, extracts)
        )

    before = StoredModel(warehouse)
    upsert(
        warehouse, PRESCRIPTIONS, make_raw_df(spark, "prescription_resent", RESENT), 2
    )
    with outage_at(catalog.AGG_MEDICATION_ADHERENCE):
        refresh.refresh_gold(warehouse)
    assert collect_sorted(StoredModel(warehouse).fills()) == collect_sorted(
        before.fills()
    )
    refresh.refresh_gold(warehouse)
    for spec in (catalog.AGG_MEDICATION_ADHERENCE, catalog.AGG_BENEFICIARY_YEAR):
        expected = run_crosscheck_sql(f"{spec.name}_refresh", extracts)
        assert_same_but_for_keys(warehouse.table(spec).content(), expected)

    after = StoredModel(warehouse)
    unaffected_rows = [
        collect_sorted(model.adherence().filter("ndc = 'N3'"))
        for model in (before, after)
    ]
    assert unaffected_rows[0] == unaffected_rows[1]
    old_keys, new_keys = (
        dict(collect_sorted(model.fills(), "pde_id", "pde_key"))
        for model in (before, after)
    )
    assert (
        new_keys.pop("late") > max(old_keys.values())
        and old_keys.pop("loses drug")
        and new_keys == old_keys
    )


def test_incremental_run_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, tmp_path
):
    corrected_claims = [
        physician_claim("c1", "20090101", prf_physn_npi_1="D2", icd9_dgns_cd_1="new")
    ]
    data_dir = write_extracts(
        tmp_path / "extracts",
        beneficiary_2008=[summary("P1"), summary("P2")],
        beneficiary_2010=[summary("P1", sp_chf="1"), summary("P2"), summary("P3")],
        inpatient_claims=[stay("of new patient", patient="P3")],
        outpatient_claims=[visit("loses provider", prvdr_num="H2")],
        carrier_claims=[physician_claim("c1", patient="P2", icd9_dgns_cd_1="old")],
        prescription_drug_events=[fill("same"), fill("dearer")],
        hospital_encounters=[{"name": "Ann Example"}],
        inpatient_resent=[
            stay("late", prvdr_num="H2"),
            stay("broken", discharged="20070101"),
        ],
        carrier_resent=corrected_claims,
        prescription_resent=[fill("same"), fill("dearer", cost="6")],
    )
    assert collect_sorted(
        refresh.warehouse_incremental_run(spark, data_dir, warehouse.root.path)
    ) == [
        ("gold", "agg_beneficiary_year", 2, 1, 1, 3, 229),
        ("gold", "agg_medication_adherence", 0, 1, 0, 1, 11),
        ("gold", "agg_provider_year", 2, 1, 1, 3, 208),
        ("gold", "dim_beneficiary", 1, 1, 0, 3, None),
        ("gold", "dim_diagnosis", 1, 0, 1, 1, None),
        ("gold", "dim_provider", 1, 1, 1, 3, None),
        ("gold", "dim_time", 0, 0, 0, 1096, None),
        ("gold", "fct_claims", 2, 2, 0, 4, 218),
        ("gold", "fct_prescription_events", 0, 1, 0, 2, 11),
        ("silver", "beneficiary", 3, 0, 0, 5, None),
        ("silver", "carrier_claims", 0, 1, 0, 1, None),
        ("silver", "hospital_encounters", 0, 0, 0, 1, None),
        ("silver", "inpatient_claims", 1, 0, 0, 2, None),
        ("silver", "outpatient_claims", 0, 0, 0, 1, None),
        ("silver", "prescription_drug_events", 0, 1, 0, 2, None),
    ]
    tables = [warehouse.table(spec) for spec in catalog.GOLD]
    rows_before_replay = [collect_sorted(t.read()) for t in tables]
    refreshed_dfs = [t.content() for t in tables]
    upsert(warehouse, CARRIER, make_raw_df(spark, CARRIER.name, corrected_claims), 2)
    refresh.compact(warehouse, catalog.BUILT_TABLES)
    assert [
        collect_sorted(t.read()) for t in tables
    ] == rows_before_replay and not gold.stale_tables(warehouse)
    gold.rebuild(warehouse, StoredModel(warehouse))
    for table, refreshed_df in zip(tables, refreshed_dfs):
        assert_same_but_for_keys(refreshed_df, table.content())


def test_build_id_rejects_path_traversal(warehouse):
    with pytest.raises(ValueError):
        Build(warehouse, "../elsewhere")


def test_full_run_row_counts_match_sql_on_landed_records(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    landed_records = {name: [] for name in STAGING_LAYOUTS}
    for record in run_crosscheck_sql("loaded_records", data_dir).to_pylist():
        table = record["table_name"]
        landed_records[table].append(
            dict(zip(STAGING_LAYOUTS[table], record["fields"]))
        )
    extracts = write_extracts(tmp_path, **landed_records)

    expected = [("staging", name, len(rows)) for name, rows in landed_records.items()]
    for feed in run_crosscheck_sql("silver_layer_load", extracts).to_pylist():
        expected.append(("silver", feed["table_name"], feed["loaded_rows"]))
        expected.append(("quarantine", feed["table_name"], feed["quarantined_rows"]))
    for table in run_crosscheck_sql("gold_layer_rebuild", extracts).to_pylist():
        expected.append(("gold", table["table_name"], table["row_count"]))
    assert len(expected) == 29
    assert collect_sorted(warehouse_full_run(spark, data_dir)) == sorted(expected)
