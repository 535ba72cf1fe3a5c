"""Tests for model accuracy on held-out years, data leakage and handling of minimal input."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimstrata.learning import cost_forecast, readmission_risk, segments
from claimstrata.sources.layouts import STAGING_LAYOUTS
from tests.records import fill, stay, summary
from tests.support import collect_sorted, sample_dir, run_crosscheck_sql, write_extracts


def read_report_row(warehouse, name):
    (row,) = pq.read_table(
        f"{warehouse.root.path}/reports/{name}/rows/_commit=1"
    ).to_pylist()
    return row


def test_readmission_risk_meets_auc_threshold_on_held_out_year(spark, warehouse):
    data_dir = sample_dir("sf0.1")
    scored_df = readmission_risk.readmission_risk_model(
        spark, data_dir, warehouse.root.path
    )
    stays = run_crosscheck_sql("readmission_stays", data_dir).to_pandas(
        date_as_object=False
    )
    stays = stays.sort_values(["clm_admsn_dt", "clm_id", "segment"])
    stays["label"] = stays.groupby("desynpuf_id").is_readmission.shift(
        -1, fill_value=False
    )
    holdout = stays[stays.nch_bene_dschrg_dt.between("2010-01-01", "2010-12-01")]
    labels = sorted(zip(holdout.clm_id, holdout.segment, holdout.label))
    assert collect_sorted(scored_df, "clm_id", "segment", "readmitted") == labels

    scores = scored_df.toPandas()
    positives, negatives = (
        scores.risk[scores.readmitted == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert scores.risk.between(0, 1).all() and auc >= 0.63
    assert read_report_row(warehouse, "readmission_risk_quality")[
        "auc"
    ] == pytest.approx(auc)


def test_forecast_beats_mean_baseline_on_held_out_year(spark, warehouse):
    data_dir = sample_dir("sf0.1")
    forecast_rows = cost_forecast.next_year_cost_model(
        spark, data_dir, warehouse.root.path
    ).collect()
    summaries = run_crosscheck_sql("silver_beneficiary", data_dir).to_pandas()
    members = summaries.groupby("year").desynpuf_id.agg(set)
    annual_totals = run_crosscheck_sql("agg_beneficiary_year", data_dir).to_pylist()
    paid = {
        (row["beneficiary_id"], row["year"]): row["total_paid"] for row in annual_totals
    }
    actual_paid = {
        patient: paid.get((patient, 2010), 0)
        for patient in members[2009] & members[2010]
    }
    assert sorted(row[:2] for row in forecast_rows) == sorted(actual_paid.items())

    baseline = np.mean(
        [float(paid.get((p, 2009), 0)) for p in members[2008] & members[2009]]
    )
    y_true, y_pred = np.array([row[1:] for row in forecast_rows], dtype=float).T
    mse_ratio = np.mean((y_pred - y_true) ** 2) / np.mean((baseline - y_true) ** 2)
    assert y_pred.min() >= 0 and mse_ratio <= 0.9
    reported_ratio = read_report_row(warehouse, "cost_forecast_quality")["mse_ratio"]
    assert reported_ratio == pytest.approx(mse_ratio)


def test_future_data_does_not_leak_into_predictions(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    tables = {
        t: pq.read_table(f"{data_dir}/{t}.parquet").to_pylist() for t in STAGING_LAYOUTS
    }
    for i, row in enumerate(tables["beneficiary_2010"]):
        row.update(sp_chf="1", sp_copd="1", sp_diabetes="1")
        future_stay = stay(f"late {i}", "20101230", "20101231", row["desynpuf_id"])
        tables["inpatient_claims"].append(future_stay)
    modified_dir = write_extracts(tmp_path, **tables)
    for model, columns in (
        (readmission_risk.readmission_risk_model, ["clm_id", "segment", "risk"]),
        (cost_forecast.next_year_cost_model, ["beneficiary_id", "predicted_paid"]),
    ):
        before = collect_sorted(model(spark, data_dir), *columns)
        assert before and collect_sorted(model(spark, modified_dir), *columns) == before


def test_segments_converge_with_low_within_cluster_variance(spark):
    data_dir = sample_dir("sf0.01")
    assignments = (
        segments.beneficiary_segments(spark, data_dir)
        .toPandas()
        .set_index("beneficiary_id")
    )
    beneficiary_ids = run_crosscheck_sql("dim_beneficiary", data_dir)[
        "beneficiary_id"
    ].to_pylist()
    assert sorted(assignments.index) == sorted(beneficiary_ids)
    claims = run_crosscheck_sql("fct_claims", data_dir).to_pandas()
    facts = dict(list(claims.groupby("claim_type")))
    facts["fill"] = run_crosscheck_sql("fct_prescription_events", data_dir).to_pandas()
    for column, service in segments.COUNT_COLUMNS.items():
        nonzero_counts = assignments[column][assignments[column] > 0].to_dict()
        assert nonzero_counts == facts[service].beneficiary_id.value_counts().to_dict()

    features = np.log1p(assignments[list(segments.COUNT_COLUMNS)])
    centroids = features.groupby(assignments.segment_no).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments.segment_no).mean() >= 0.95
    inertia = squared_distances[
        np.arange(len(assignments)), assignments.segment_no
    ].sum()
    assert inertia <= 0.27 * ((features - features.mean()) ** 2).to_numpy().sum()


def test_models_handle_insufficient_training_data(spark, tmp_path):
    beneficiaries = [summary("P1"), summary("P2", bene_birth_dt=None), summary("P3")]
    data_dir = write_extracts(
        tmp_path,
        beneficiary_2009=beneficiaries,
        beneficiary_2010=beneficiaries[:2],
        inpatient_claims=[stay("a", "20100301", "20100302", patient="unknown")],
        prescription_drug_events=[fill("a")],
    )
    assert collect_sorted(
        readmission_risk.readmission_risk_model(spark, data_dir), "risk"
    ) == [(0.5,)]
    forecast_df = cost_forecast.next_year_cost_model(spark, data_dir)
    assert collect_sorted(forecast_df) == [("P1", 0, 0), ("P2", 0, 0)]
    segments_df = segments.beneficiary_segments(spark, data_dir)
    segment_by_id = dict(collect_sorted(segments_df, "beneficiary_id", "segment_no"))
    assert segment_by_id["P1"] != segment_by_id["P2"] == segment_by_id["P3"]
