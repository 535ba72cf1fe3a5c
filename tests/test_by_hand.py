"""Test reports against hand-calculated results. All patients and claims are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from claimstrata.plans import deliveries, gold, refresh
from claimstrata.reports import (
    history,
    outcomes,
    prevalence,
    providers,
    quality,
    readmissions,
    reconciliation,
    utilization,
)
from tests.records import fill, physician_claim, stay, summary, visit
from tests.support import collect_sorted, write_extracts


def test_prevalence_percentage_rounds_half_up(spark, tmp_path):
    women = [
        summary(f"W{n}", bene_sex_ident_cd="2", sp_diabetes=str(n)) for n in range(16)
    ]
    others = [
        summary("M", bene_sex_ident_cd="1", sp_cncr="1"),
        summary("U", sp_cncr="1"),
    ]
    data_dir = write_extracts(tmp_path, beneficiary_2008=women + others)
    result_df = prevalence.prevalence_by_gender(spark, data_dir)
    assert collect_sorted(
        result_df, "gender", "beneficiary_count", "pct_diabetes", "pct_cancer"
    ) == [
        ("Female", 16, Decimal("6.3"), 0),
        ("Male", 1, 0, 100),
    ]


def test_age_group_boundaries(spark, tmp_path):
    birth_dates = {
        -1: "20090101",
        0: "20081231",
        64: "19430102",
        65: "19430101",
        84: "19230102",
    }
    birth_dates |= {85: "19230101", None: None}
    beneficiaries = [
        summary(str(age), bene_birth_dt=dob, sp_chf=str(int(age == 64)))
        for age, dob in birth_dates.items()
    ]
    data_dir = write_extracts(tmp_path, beneficiary_2009=beneficiaries)
    result_df = prevalence.prevalence_by_age_group(spark, data_dir)
    assert collect_sorted(
        result_df, "sort_order", "age_group", "beneficiary_count", "pct_heart_failure"
    ) == [
        (1, "Unknown", 1, 0),
        (2, "Under 65", 2, 50),
        (3, "65–69", 1, 0),
        (4, "80–84", 1, 0),
        (5, "85+", 1, 0),
    ]


def test_top_ten_providers_break_ties_by_lowest_id(spark, tmp_path):
    claims = [physician_claim(npi, prf_physn_npi_1=npi) for npi in "KJIHGFEDCBA"]
    claims += [
        physician_claim(f"X{y}", f"{y}0101", prf_physn_npi_1="X") for y in (2008, 2009)
    ]
    claims += [physician_claim(f"Y{n}", None, prf_physn_npi_1="Y") for n in range(3)]
    data_dir = write_extracts(
        tmp_path,
        beneficiary_2008=[summary()],
        carrier_claims=[*claims, claims[0], physician_claim("unknown", patient="P9")],
        inpatient_claims=[stay("s", prvdr_num="Z")],
    )

    def collect_ranking(report):
        rows = collect_sorted(report(spark, data_dir))
        return rows[0], "".join(row[1] for row in rows)

    expected_by_patients = (1, "X", "carrier", 2, 2, 16), "XABCDEFGHI"
    assert collect_ranking(providers.top_providers_by_patients) == expected_by_patients
    expected_by_payment = (1, "Z", "inpatient", 1, 1, 100), "ZXABCDEFGH"
    assert (
        collect_ranking(providers.top_providers_by_reimbursement) == expected_by_payment
    )
    assert collect_ranking(providers.top_providers_by_claims) == (
        (1, "Y", 3),
        "YXABCDEFGH",
    )
    by_type_df = utilization.claims_by_type(spark, data_dir)
    assert collect_sorted(by_type_df) == [("carrier", 16), ("inpatient", 1)]


def test_top_five_diagnoses_count_undated_rows_and_break_ties_by_code(spark, tmp_path):
    def make_stay(code, admitted, discharged, patient="P1", hospital="H1"):
        claim_id = f"{code} {admitted} {patient}"
        return stay(
            claim_id,
            admitted,
            discharged,
            patient,
            admtng_icd9_dgns_cd=code,
            prvdr_num=hospital,
        )

    stays = [
        make_stay("F", "20080101", "20080102"),
        make_stay("A", "20080201", "20080203", hospital="H2"),
        make_stay("A", "20080305", "20080306"),
        make_stay("A", "20090101", "20090102"),
        *(make_stay(code, "20100101", "20100102", patient=code) for code in "BCDEZ"),
        make_stay("Z", None, None),
        *(make_stay("Y", None, None, patient) for patient in ("P1", "P2")),
    ]
    data_dir = write_extracts(tmp_path, inpatient_claims=stays)
    assert collect_sorted(readmissions.readmission_rates(spark, data_dir)) == [
        ("A", 2008, 2, 1, 50),
        ("A", 2009, 1, 0, 0),
        *((code, 2010, 1, 0, 0) for code in "BCZ"),
    ]
    assert collect_sorted(readmissions.readmission_trend(spark, data_dir))[:3] == [
        ("A", 2008, 50, None, True, False, False),
        ("A", 2009, 0, -50, False, True, False),
        ("B", 2010, 0, None, False, True, False),
    ]
    assert collect_sorted(readmissions.hospital_readmission_rates(spark, data_dir)) == [
        ("H1", 2008, 2, 1, 1, 50),
        ("H1", 2009, 1, 0, 0, 0),
        ("H1", 2010, 5, 0, 0, 0),
        ("H2", 2008, 1, 0, 0, 0),
    ]


def test_late_arriving_stay_reclassifies_facility_as_inpatient(spark, tmp_path):
    data_dir = write_extracts(
        tmp_path,
        beneficiary_2008=[summary()],
        inpatient_claims=[stay(claim_id) for claim_id in "bcd"],
        outpatient_claims=[visit("v", prvdr_num="H2"), visit("w", prvdr_num="H3")],
        inpatient_resent=[
            stay("a", prvdr_num="H2"),
            stay("b", clm_pmt_amt="1"),
            stay("c", at_physn_npi="not hashed"),
        ],
    )
    assert collect_sorted(refresh.gold_cascade_rebuild(spark, data_dir)) == [
        ("H1", "inpatient", 2008, 3, 300, 300, 300, 1),
        ("H2", "inpatient", 2008, 1, 100, 100, 100, 1),
        ("H3", "outpatient", 2008, 1, 10, 10, 10, 1),
    ]
    keys = collect_sorted(
        refresh.dense_claim_keys(spark, data_dir),
        "claim_key",
        "claim_id",
        "delivery_no",
    )
    assert keys == [
        (1, "b", 1),
        (2, "c", 1),
        (3, "d", 1),
        (4, "v", 1),
        (5, "w", 1),
        (6, "a", 2),
    ]
    changes_df = deliveries.silver_change_detection(spark, data_dir)
    assert collect_sorted(changes_df, "clm_id", "change_type", "changed_columns") == [
        ("a", "insert", None),
        ("b", "update", 1),
        ("c", "unchanged", 1),
        ("d", "not resent", None),
    ]


@pytest.fixture(scope="module")
def three_years(tmp_path_factory):
    full_coverage = {"sp_state_code": "1", "bene_hi_cvrage_tot_mons": "12"}
    return write_extracts(
        tmp_path_factory.mktemp("years"),
        beneficiary_2008=[
            summary(**full_coverage, sp_chf="1", medreimb_op="7"),
            summary("P2", sp_state_code="1", bene_hi_cvrage_tot_mons="13"),
            summary("unborn", bene_death_dt="19000101"),
        ],
        beneficiary_2009=[
            summary(**full_coverage, medreimb_ip="100"),
            summary("P2", sp_chf="1", bene_death_dt="20090601"),
        ],
        beneficiary_2010=[summary(sp_state_code="2", sp_chf="1")],
        inpatient_claims=[
            stay("s", "20090101", "20090102"),
            stay("s", "20090101", "20090102", segment="01"),
            stay("early", "20071231", patient="unborn"),
        ],
        prescription_drug_events=[
            *[fill("long", days_suply_num="292")] * 3,
            fill("short", patient="P2", days_suply_num="291"),
            fill("next year", "20090301", cost="0.50", prod_srvc_id="N2"),
            fill("no drug", cost="2", prod_srvc_id=" "),
            fill("stranger", patient="p1", prod_srvc_id=None),
        ],
    )


def test_beneficiary_history_and_costs_by_year(spark, three_years):
    columns = ("desynpuf_id", "version_no", "from_year", "thru_year", "is_latest")
    assert collect_sorted(
        history.beneficiary_history(spark, three_years), *columns
    ) == [
        ("P1", 1, 2008, 2009, False),
        ("P1", 2, 2010, 2010, True),
        ("P2", 1, 2008, 2008, False),
        ("P2", 2, 2009, 2009, True),
    ]
    assert collect_sorted(utilization.cost_per_member_month(spark, three_years)) == [
        (2008, 1, 2, 12, 0, 10, Decimal("0.83")),
        (2009, None, 1, 0, 0, 0, None),
        (2009, 1, 1, 12, 100, Decimal("0.50"), Decimal("8.38")),
        (2010, 2, 1, 0, 0, 0, None),
    ]
    mismatches_df = reconciliation.reimbursement_reconciliation(spark, three_years)
    assert collect_sorted(mismatches_df) == [("P1", 2008, "outpatient", 0, 7, 0, 7)]


def test_data_quality_reports(spark, three_years):
    assert collect_sorted(quality.dq_duplicate_keys(spark, three_years)) == [
        ("inpatient_claims", "s", 1, 2, 2),
        ("prescription_drug_events", "long", 1, 3, 1),
    ]
    assert collect_sorted(reconciliation.dq_orphan_records(spark, three_years)) == [
        ("inpatient", "unborn", 1, True),
        ("prescription", "p1", 1, False),
    ]
    out_of_range_df = gold.dates_outside_calendar(spark, three_years)
    assert [count for _, count in collect_sorted(out_of_range_df)] == [0, 1, 0, 0]
    assert collect_sorted(gold.fills_without_drug_code(spark, three_years)) == [
        (2008, 2, 7, 1, 2)
    ]
    reconciliation_df = reconciliation.dq_fact_reconciliation(spark, three_years)
    assert collect_sorted(reconciliation_df, "sum(missing_ndc)") == [(1,)]


def test_incidence_excludes_recurring_conditions(spark, three_years):
    result_df = outcomes.condition_incidence(spark, three_years).filter(
        "condition_flag = 'sp_chf'"
    )
    assert collect_sorted(result_df.drop("condition_flag")) == [
        (2008, 1, 0, 0, 0, None, 0),
        (2009, 1, 1, 1, 1, 100, 100),
        (2010, 1, 0, 0, 0, None, 0),
    ]


def test_adherence_outcomes_use_following_year(spark, three_years):
    assert collect_sorted(outcomes.adherence_outcomes(spark, three_years)) == [
        ("N1", 2008, False, 1, 0, 0, 0, 0, 0, 0),
        ("N1", 2008, True, 1, 1, 100, 0, 100, Decimal("0.50"), Decimal("100.50")),
        ("N2", 2009, False, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_case_mix_expected_values_use_drg_means(spark, tmp_path):
    cases = [
        ("H1", "1", "100", "2"),
        ("H2", "1", "300", None),
        ("H2", "01", "800", "5"),
    ]
    stays = [
        stay(
            str(n),
            prvdr_num=hospital,
            clm_drg_cd=drg,
            clm_pmt_amt=payment,
            clm_utlztn_day_cnt=days,
        )
        for n, (hospital, drg, payment, days) in enumerate(
            [*cases, ("H3", None, "9", "9")]
        )
    ]
    result_df = outcomes.hospital_case_mix(
        spark, write_extracts(tmp_path, inpatient_claims=stays)
    )
    assert collect_sorted(result_df) == [
        ("H1", 2008, 1, 100, 2, 200, 1, 0.5, 0.5),
        ("H2", 2008, 2, 1100, 5, 1000, 6, 1.1, 1.25),
    ]
