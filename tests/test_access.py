"""Tests for SQL table access and lookups by date range and patient. All rows are synthetic."""

from __future__ import annotations

import re
from datetime import date

import pytest

from claimstrata.model import catalog
from claimstrata.model.feeds import INPATIENT, PRESCRIPTIONS
from claimstrata.plans import lookup
from claimstrata.plans.deliveries import upsert
from claimstrata.plans.silver import load_feed
from claimstrata.plans.sql_access import register_tables, sql_name, warehouse_sql_access
from tests.records import fill, stay, summary
from tests.support import (
    assert_same_rows,
    outage_at,
    physical_plan,
    make_raw_df,
    collect_sorted,
    write_extracts,
)


def count_scanned_rows(df):
    """Run ``df`` and return the total rows its scans output. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).longMetric("numOutputRows").value() for n in range(scans.size())
    )


def test_registered_tables_return_latest_committed_rows(spark, warehouse, tmp_path):
    data_dir = write_extracts(
        tmp_path / "extracts",
        beneficiary_2008=[summary()],
        prescription_drug_events=[fill("a"), fill("b", None), fill("bad", cost="-1")],
        prescription_resent=[fill("b", "20090101", cost="7"), fill("c", patient="P9")],
    )
    table_stats = collect_sorted(
        warehouse_sql_access(spark, data_dir, warehouse.root.path)
    )
    assert len(table_stats) == 15 and {
        ("silver", "prescription_drug_events", 2, 1, 3),
        ("silver", "carrier_claims", 0, 0, 0),
        ("gold", "agg_medication_adherence", 1, None, 2),
    } < set(table_stats)

    with outage_at(catalog.SILVER[PRESCRIPTIONS]):
        upsert(
            warehouse,
            PRESCRIPTIONS,
            make_raw_df(spark, PRESCRIPTIONS.name, [fill("lost")]),
            3,
        )
    register_tables(spark, warehouse.root.path)
    join_query = """SELECT pde_id, tot_rx_cst_amt FROM silver.prescription_drug_events
        JOIN gold.dim_beneficiary ON desynpuf_id = beneficiary_id"""
    assert collect_sorted(spark.sql(join_query)) == [("a", 5), ("b", 7)]
    for spec in (
        catalog.SILVER[PRESCRIPTIONS],
        catalog.QUARANTINE[PRESCRIPTIONS],
        *catalog.FACTS,
    ):
        assert_same_rows(spark.table(sql_name(spec)), warehouse.table(spec).read())
    with pytest.raises(FileNotFoundError):
        register_tables(spark, str(tmp_path / "nowhere"))


def test_lookups_prune_scans_by_year_and_patient(spark, warehouse):
    for spec in catalog.BUILT_TABLES:
        warehouse.table(spec).create()
    fills = [fill(str(n), patient=f"P{n % 5_000}") for n in range(40_000)]
    stays = [
        stay("in", "20090101", None),
        stay("junk", "15000101"),
        stay("undated", None),
    ]
    load_feed(warehouse, PRESCRIPTIONS, make_raw_df(spark, PRESCRIPTIONS.name, fills))
    load_feed(warehouse, INPATIENT, make_raw_df(spark, INPATIENT.name, stays))

    year_df = lookup.services_between(warehouse, date(2009, 1, 1), date(2009, 12, 31))
    assert (
        collect_sorted(year_df, "record_id") == [("in",)]
        and count_scanned_rows(year_df) == 1
    )
    assert re.search(r"PartitionFilters: \[[^]]*service_year", physical_plan(year_df))
    pre_2008_df = lookup.services_between(
        warehouse, date(1400, 1, 1), date(2007, 12, 31)
    )
    assert collect_sorted(pre_2008_df, "record_id") == [("junk",)]
    patient_df = lookup.services_for_patients(warehouse, ["P1"])
    assert (
        patient_df.count() == 8 + 3 and count_scanned_rows(patient_df) < len(fills) / 4
    )
