"""Tests for stream output after each micro-batch, including late data, corrections and restarts."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from claimstrata.model import catalog, cleaning
from claimstrata.model.feeds import CARRIER, INPATIENT, PRESCRIPTIONS
from claimstrata.operators.frames import create_local_frame
from claimstrata.plans.silver import load_feed
from claimstrata.sources.extracts import EXTRACT_SCHEMAS, file_stream
from claimstrata.streaming.backfill import run_available_now
from claimstrata.streaming.physician_totals import (
    COUNTED_CLAIMS,
    TOTALS,
    physician_totals_stream,
    stream_physician_totals,
)
from claimstrata.streaming.prescriptions import (
    silver_stream,
    stream_silver_prescriptions,
)
from claimstrata.streaming.readmission_flags import (
    FLAGS,
    readmission_flags_stream,
    stream_readmission_flags,
)
from tests.records import fill, make_edge_case_tables, physician_claim, stay
from tests.support import (
    assert_same_rows,
    outage_at,
    make_raw_df,
    collect_sorted,
    run_crosscheck_sql,
    write_extracts,
)


@pytest.fixture
def feeder(spark, tmp_path):
    """Return a factory for functions that append rows and run the stream on all available data."""

    def run_batch(feed, build_stream, *rows):
        source_dir = str(tmp_path / "inbox")
        if rows:
            make_raw_df(spark, feed.name, rows).coalesce(1).write.parquet(
                source_dir, mode="append"
            )
        run_available_now(
            build_stream(
                file_stream(spark)
                .schema(EXTRACT_SCHEMAS[feed.name])
                .parquet(source_dir)
            )
        )

    return lambda feed, build_stream: partial(run_batch, feed, build_stream)


def test_superseding_rows_move_keys_between_silver_and_quarantine(warehouse, feeder):
    silver = warehouse.silver(PRESCRIPTIONS)
    quarantine = warehouse.quarantine(PRESCRIPTIONS)
    run_batch = feeder(PRESCRIPTIONS, partial(silver_stream, warehouse, PRESCRIPTIONS))
    null_key_row = fill("mended", patient=None)
    run_batch(
        fill("kept"),
        fill("spoiled"),
        fill("cheaper"),
        fill("mended", cost="9e99"),
        null_key_row,
    )
    assert collect_sorted(silver.read(), "pde_id") == [
        ("cheaper",),
        ("kept",),
        ("spoiled",),
    ]
    unchanged_rows = silver.read().filter("pde_id = 'kept'").collect()

    updates = [
        fill("spoiled", cost="-1"),
        fill("cheaper", cost="4"),
        fill("mended", cost="1"),
    ]
    with outage_at(quarantine.spec):
        run_batch(
            *updates, fill("kept"), fill("kept", cost="6"), null_key_row, null_key_row
        )
    run_batch()
    costs = collect_sorted(silver.read(), "pde_id", "tot_rx_cst_amt")
    assert costs == [("cheaper", 4), ("kept", 5), ("mended", 1)]
    assert silver.read().filter("pde_id = 'kept'").collect() == unchanged_rows
    assert collect_sorted(quarantine.read(), "pde_id", cleaning.REASON) == [
        *[("mended", "null key")] * 3,
        ("spoiled", "negative cost amount"),
    ]


def test_stream_rejects_target_populated_by_batch_load(spark, warehouse, feeder):
    load_feed(
        warehouse, PRESCRIPTIONS, make_raw_df(spark, PRESCRIPTIONS.name, [fill("a")])
    )
    with pytest.raises(ValueError, match="never seen"):
        feeder(PRESCRIPTIONS, partial(silver_stream, warehouse, PRESCRIPTIONS))(
            fill("a")
        )


def test_resumed_backfill_matches_batch_load_on_edge_cases(spark, warehouse, tmp_path):
    data_dir = write_extracts(tmp_path / "odd", **make_edge_case_tables(seed=1))
    with outage_at(catalog.SILVER[PRESCRIPTIONS]):
        stream_silver_prescriptions(spark, data_dir, warehouse.root.path)
    silver_df = stream_silver_prescriptions(spark, data_dir, warehouse.root.path)
    assert_same_rows(silver_df, run_crosscheck_sql("silver_prescriptions", data_dir))
    rejected_df = warehouse.quarantine(PRESCRIPTIONS).content()
    assert_same_rows(
        rejected_df, run_crosscheck_sql("quarantine_prescriptions", data_dir)
    )


def test_totals_retract_superseded_claims(spark, warehouse, feeder):
    enrolled_df = create_local_frame(spark, [("P1",), ("P2",)], "beneficiary_id string")
    run_batch = feeder(
        CARRIER, partial(physician_totals_stream, warehouse, enrolled_df)
    )
    run_batch(
        physician_claim("a"),
        physician_claim("b", patient="P2"),
        physician_claim("c", prf_physn_npi_1="D2"),
        physician_claim("d", patient="stranger"),
    )
    assert collect_sorted(warehouse.table(TOTALS).content()) == [
        ("D1", 2008, 2, 18, 16, 2),
        ("D2", 2008, 1, 9, 8, 1),
    ]
    with outage_at(COUNTED_CLAIMS):
        run_batch(
            physician_claim("a", line_nch_pmt_amt_1="9.99"),
            physician_claim("b", patient="P1"),
            physician_claim("c", prf_physn_npi_1="D2", clm_thru_dt="20070101"),
            physician_claim("e", "20090101"),
        )
    run_batch()
    assert collect_sorted(warehouse.table(TOTALS).content()) == [
        ("D1", 2008, 2, 18, 16, 1),
        ("D1", 2009, 1, 9, 8, 1),
    ]


def test_late_and_corrected_stays_update_adjacent_stays(warehouse, feeder):
    run_batch = feeder(INPATIENT, partial(readmission_flags_stream, warehouse))

    def read_flags():
        flags_df = warehouse.table(FLAGS).read()
        return collect_sorted(
            flags_df, "clm_id", "prior_discharge_dt", "is_readmission"
        )

    run_batch(stay("a", "20080101", "20080102"), stay("c", "20080601", "20080603"))
    initial_flags = [("a", None, False), ("c", date(2008, 1, 2), False)]
    assert read_flags() == initial_flags
    run_batch(stay("b", "20080428", "20080502"))
    assert read_flags() == [
        initial_flags[0],
        ("b", date(2008, 1, 2), False),
        ("c", date(2008, 5, 2), True),
    ]
    run_batch(stay("b", "20080428", "20080502", patient="P0"))
    assert read_flags() == [initial_flags[0], ("b", None, False), initial_flags[1]]


@pytest.mark.parametrize("stream", [stream_physician_totals, stream_readmission_flags])
def test_stream_matches_batch_result_on_edge_cases(
    spark, tmp_path, as_if_large, stream
):
    data_dir = write_extracts(tmp_path, **make_edge_case_tables(seed=3))
    assert_same_rows(
        stream(spark, data_dir), run_crosscheck_sql(stream.__name__, data_dir)
    )
