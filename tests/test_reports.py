"""Tests for report edge cases, using datasets small enough to verify by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from claimstrata.cli import REPORTS
from claimstrata.reports import adherence, networks, readmissions, reconciliation
from tests.records import fill, physician_claim, stay, summary, visit
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted,
    sample_dir,
    run_crosscheck_sql,
    write_extracts,
)

STAYS = [
    stay("long", "20080101", "20080220"),
    stay("nested", "20080105", "20080106", prvdr_num="H2"),
    stay("transfer", "20080220", "20080301", prvdr_num=None),
    stay("day 30", "20080331", "20080331"),
    stay("next day", "20080401", "20080401"),
    stay("day 31", "20080502", "20080503"),
]


def test_readmission_flag_uses_only_previous_stay(spark, tmp_path):
    data_dir = write_extracts(tmp_path, inpatient_claims=STAYS)
    flagged_df = readmissions.readmission_stays(spark, data_dir)
    assert [
        row[1:]
        for row in collect_sorted(
            flagged_df, "clm_admsn_dt", "gap_days", "is_readmission"
        )
    ] == [
        (None, False),
        (-46, True),
        (45, False),
        (30, True),
        (1, True),
        (31, False),
    ]


def test_episodes_merge_overlapping_stays(spark, tmp_path):
    data_dir = write_extracts(tmp_path, inpatient_claims=STAYS)
    episodes_df = readmissions.inpatient_episodes(spark, data_dir)
    assert collect_sorted(
        episodes_df, "episode_no", "claim_rows", "gap_days", "is_readmission"
    ) == [
        (1, 3, None, False),
        (2, 1, 30, True),
        (3, 1, 1, True),
        (4, 1, 31, False),
    ]


def test_followup_covers_days_1_to_30(spark, tmp_path):
    data_dir = write_extracts(
        tmp_path,
        inpatient_claims=[stay("a", "20080101", "20080101"), stay("b", patient="P2")],
        outpatient_claims=[visit("day 0", "20080101"), visit("day 30", "20080131")],
        carrier_claims=[
            physician_claim("day 2", "20080103"),
            physician_claim("31", "20080201"),
        ],
        prescription_drug_events=[fill("day 1", "20080102", prod_srvc_id=None)],
    )
    followup_df = readmissions.post_discharge_followup(spark, data_dir)
    columns = ("clm_id", "visit_count", "days_to_first_visit", "fill_count")
    assert collect_sorted(followup_df, *columns) == [("a", 2, 2, 1), ("b", 0, None, 0)]


def test_early_refills_carry_over_across_years(spark, tmp_path):
    fills = [
        fill("before the calendar", "20071222"),
        fill("early", "20080110", days_suply_num="271"),
        fill("after a gap", "20081231", days_suply_num="293"),
        fill("returned", "20090101", days_suply_num="-5"),
    ]
    data_dir = write_extracts(
        tmp_path, beneficiary_2008=[summary()], prescription_drug_events=fills
    )
    adherence_df = adherence.adherence_covered_days(spark, data_dir)
    assert collect_sorted(
        adherence_df, "year", "covered_days", "pdc", "is_adherent"
    ) == [
        (2008, 292, Decimal("0.7978"), False),
        (2009, 292, Decimal("0.8000"), True),
    ]


def test_legacy_totals_reproduce_claim_and_fill_join_fanout(spark, tmp_path):
    data_dir = write_extracts(
        tmp_path,
        beneficiary_2008=[
            summary(patient) for patient in ("P1", "claims only", "fills only")
        ],
        outpatient_claims=[
            visit("a"),
            visit("undated", None),
            visit("b", patient="claims only"),
        ],
        prescription_drug_events=[
            fill("x"),
            fill("y", "20090101"),
            fill("z", patient="fills only"),
        ],
    )
    totals_df = reconciliation.agg_beneficiary_year_literal(spark, data_dir)
    assert collect_sorted(
        totals_df, "beneficiary_id", "year", "total_paid", "pde_total_cost"
    ) == [
        ("P1", 2008, 30, 15),
        ("P1", 2009, 10, 5),
        ("claims only", 2008, 10, None),
        ("fills only", 2008, None, 5),
    ]


def test_tax_numbers_link_physicians_without_counting_as_members(spark, tmp_path):
    npi_tax_pairs = [
        ("D3", "T1"),
        ("D2", "T1"),
        ("D2", "T2"),
        ("D4", "T2"),
        ("T1", None),
        ("D5", "D3"),
    ]
    claims = [
        physician_claim(str(i), prf_physn_npi_1=npi, tax_num_1=tax_num)
        for i, (npi, tax_num) in enumerate(npi_tax_pairs)
    ]
    data_dir = write_extracts(tmp_path, carrier_claims=claims)
    assert collect_sorted(networks.physician_billing_groups(spark, data_dir)) == [
        *((npi, "D2", 3, 32) for npi in ("D2", "D3", "D4")),
        ("D5", "D5", 1, 8),
        ("T1", "T1", 1, 8),
    ]


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("prevalence_gender_gap", 8),
        ("prevalence_age_trend", 7),
        ("monthly_utilization", 144),
        ("dq_date_order", 6),
        ("dq_declared_lengths", 9),
        ("dq_fact_reconciliation", 4),
        ("dq_missing_values", 418),
        ("dashboard_export", 3),
        ("high_cost_beneficiaries", 0),
    ],
)
def test_reports_return_expected_rows_for_empty_input(spark, tmp_path, name, row_count):
    data_dir = write_extracts(tmp_path)
    expected = run_crosscheck_sql(name, data_dir)
    assert expected.num_rows == row_count
    assert_same_rows(REPORTS[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    ["agg_beneficiary_year_literal", "post_discharge_followup", "monthly_utilization"],
)
def test_plans_avoid_cross_joins_and_python_udfs(spark, name):
    plan = physical_plan(REPORTS[name](spark, sample_dir("sf0.001")))
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Python")
        if operator in plan
    ]
