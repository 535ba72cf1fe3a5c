"""Test that approximate and iterative reports match brute-force results within error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise
from operator import itemgetter

import pytest

from claimstrata.reports import estimates, networks
from tests.records import fill, physician_claim, summary
from tests.support import (
    collect_sorted,
    sample_dir,
    exact_pagerank,
    run_crosscheck_sql,
    write_extracts,
)


@pytest.fixture(scope="module")
def dated_claims():
    claims = run_crosscheck_sql("fct_claims", sample_dir("sf0.1")).to_pylist()
    return [claim for claim in claims if claim["service_date"]]


def test_patient_sketches_merge_across_years(spark, dated_claims):
    patients = defaultdict(list)
    for claim in dated_claims:
        if claim["provider_id"]:
            for period in (str(claim["service_date"].year), "all"):
                patients[claim["provider_id"], period].append(claim["beneficiary_id"])
    rows = estimates.approx_provider_patients(spark, sample_dir("sf0.1")).collect()
    assert len(rows) == len(patients)
    for provider, period, claim_count, estimate in rows:
        assert claim_count == len(patients[provider, period])
        assert estimate == pytest.approx(
            len(set(patients[provider, period])), rel=0.03, abs=1
        )


def test_empty_string_id_counts_as_patient(spark, tmp_path):
    data_dir = write_extracts(
        tmp_path,
        beneficiary_2008=[summary("")],
        carrier_claims=[physician_claim("a", patient="")],
    )
    rows = collect_sorted(estimates.approx_provider_patients(spark, data_dir))
    assert rows == [("D1", "2008", 1, 1), ("D1", "all", 1, 1)]


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, dated_claims):
    payments = defaultdict(list)
    for claim in dated_claims:
        group_key = claim["claim_type"], claim["service_date"].year
        payments[group_key].append(claim["total_payment_amount"])
    rows = estimates.approx_payment_percentiles(spark, sample_dir("sf0.1")).collect()
    assert len(rows) == len(payments)
    for row in rows:
        amounts = sorted(payments[row.claim_type, row.year])
        assert row.claim_count == len(amounts)
        tolerance = 0.001 * len(amounts) + 1
        for name, quantile in estimates.PERCENTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_percentiles_handle_empty_input_and_max_magnitude_amount(
    spark, tmp_path_factory
):
    extreme_amount = "-9999999999.99"
    for claims in ([], [physician_claim("a", line_nch_pmt_amt_1=extreme_amount)]):
        data_dir = write_extracts(
            tmp_path_factory.mktemp("extracts"),
            beneficiary_2008=[summary()],
            carrier_claims=claims,
        )
        result_df = estimates.approx_payment_percentiles(spark, data_dir)
        assert result_df.dtypes[3:] == [
            (name, "decimal(12,2)") for name in estimates.PERCENTILES
        ]
        assert [row[2:] for row in collect_sorted(result_df)] == [
            (1, *[Decimal(extreme_amount)] * 3)
        ] * len(claims)


def test_frequent_drugs_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    total_fills = 40_000
    drug_counts = {"a third": 13_000, "just in": 200, "just out": 119}
    drugs = [*Counter(drug_counts).elements()]
    drugs += [f"rare {number}" for number in range(total_fills - len(drugs))]
    fills = [fill(str(number), prod_srvc_id=drug) for number, drug in enumerate(drugs)]
    fills += [
        fill("undated", None),
        fill("no drug", prod_srvc_id=""),
        fill("alone", "20090101"),
    ]
    data_dir = write_extracts(tmp_path, prescription_drug_events=fills)
    assert collect_sorted(estimates.approx_frequent_drugs(spark, data_dir)) == [
        (2008, "a third", pytest.approx(13_000, abs=total_fills / 1000), total_fills),
        (2008, "just in", pytest.approx(200, abs=total_fills / 1000), total_fills),
        (2009, "N1", 1, 1),
    ]


def test_flow_rank_matches_exact_pagerank(spark, dated_claims):
    sort_key = itemgetter(
        "beneficiary_id", "service_date", "claim_type", "claim_id", "segment"
    )
    visits = sorted(
        (claim for claim in dated_claims if claim["provider_id"]), key=sort_key
    )
    edges = [
        (a["provider_id"], b["provider_id"], 1)
        for a, b in pairwise(visits)
        if a["beneficiary_id"] == b["beneficiary_id"]
        and a["provider_id"] != b["provider_id"]
    ]
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    assert collect_sorted(networks.provider_flow_rank(spark, sample_dir("sf0.1"))) == [
        (
            provider,
            in_degree[provider],
            out_degree[provider],
            pytest.approx(score, rel=1e-3),
        )
        for provider, score in exact_pagerank(edges).items()
    ]


def test_flow_rank_is_empty_without_provider_transitions(spark, tmp_path):
    data_dir = write_extracts(
        tmp_path,
        beneficiary_2008=[summary()],
        carrier_claims=[physician_claim(c) for c in "ab"],
    )
    assert networks.provider_flow_rank(spark, data_dir).isEmpty()
