"""Factories for raw test records. All people, codes and corrupted values are synthetic."""

from __future__ import annotations

import random
from datetime import date, timedelta

from claimstrata.functions import parsing
from claimstrata.sources.layouts import RESENT_LAYOUTS, STAGING_LAYOUTS


def summary(patient="P1", **overrides):
    return {"desynpuf_id": patient, "bene_birth_dt": "19400101", **overrides}


def stay(
    claim_id, admitted="20080110", discharged="20080112", patient="P1", **overrides
):
    return {
        "desynpuf_id": patient,
        "clm_id": claim_id,
        "segment": "1",
        "clm_from_dt": admitted,
        "clm_thru_dt": discharged,
        "clm_admsn_dt": admitted,
        "nch_bene_dschrg_dt": discharged,
        "admtng_icd9_dgns_cd": "486",
        "prvdr_num": "H1",
        "clm_pmt_amt": "100.00",
        **overrides,
    }


def visit(claim_id, day="20080201", patient="P1", **overrides):
    return {
        "desynpuf_id": patient,
        "clm_id": claim_id,
        "segment": "1",
        "clm_from_dt": day,
        "prvdr_num": "H1",
        "clm_pmt_amt": "10.00",
        **overrides,
    }


def physician_claim(claim_id, day="20080201", patient="P1", **overrides):
    return {
        "desynpuf_id": patient,
        "clm_id": claim_id,
        "clm_from_dt": day,
        "prf_physn_npi_1": "D1",
        "line_nch_pmt_amt_1": "8.00",
        "line_alowd_chrg_amt_1": "9.00",
        **overrides,
    }


def fill(event_id, day="20080301", patient="P1", cost="5.00", **overrides):
    return {
        "desynpuf_id": patient,
        "pde_id": event_id,
        "srvc_dt": day,
        "prod_srvc_id": "N1",
        "days_suply_num": "30",
        "tot_rx_cst_amt": cost,
        **overrides,
    }


_EDGE_CASE_VALUES = {
    parsing.DATE: [
        "00000000",
        "20090229",
        "soon",
        " 20080229 ",
        "15000301",
        "99991231",
        "2008011",
    ],
    parsing.ISO_DATE: ["2010-13-04", "31.12.2009", " 2008-02-29", "2008-2-3"],
    parsing.INTEGER: ["12.0", "40000", "+3", "007", "-1", " 1", "01", "12345", "\t1"],
    parsing.AMOUNT: [
        "1,250.00",
        "$4",
        "40.00-",
        "7.005",
        ".5",
        "30.",
        "1e3",
        "-0.004",
        "-12.50",
    ],
    parsing.TEXT: [
        " A ",
        "a",
        "\tA",
        " ",
        'say "hi", (now)\\',
        "é",
        "😀",
        "Ａ",
        "X" * 60,
    ],
}


def _random_edge_case_value(
    rng: random.Random, name: str, field_type: parsing.FieldType, n_rows: int
) -> str | None:
    is_sparse_column = name[-1].isdigit() and not name.endswith(("_1", "_2"))
    if rng.random() < (0.9 if is_sparse_column else 0.06):
        return rng.choice([None, None, "", " "])
    if field_type is parsing.ID:
        # Simulate key skew: one patient ID and one claim or fill ID each cover a third of the rows.
        cardinality = 30 if name == "desynpuf_id" else n_rows
        return (
            "hot"
            if rng.random() < 1 / 3
            else f"{rng.choice('KKKk')}{rng.randrange(cardinality)}"
        )
    if field_type.whole_digits and rng.random() < 0.005:
        return rng.choice(["4e12", "9999999999.995", "-12345678901", "1000000"])
    if rng.random() < 0.1:
        return rng.choice(
            _EDGE_CASE_VALUES.get(
                parsing.AMOUNT if field_type.whole_digits else field_type, [" y", "9"]
            )
        )
    if field_type.sql_type == "date":
        is_end_date = any(
            word in name for word in ("thru", "dschrg", "discharge", "death")
        )
        start_date, n_days = (
            (date(1915, 1, 1), 35_500) if "birth" in name else (date(2007, 12, 1), 1150)
        )
        day = start_date + timedelta(
            rng.randrange(n_days) + (300 if is_end_date else 0)
        )
        return day.isoformat() if field_type is parsing.ISO_DATE else f"{day:%Y%m%d}"
    if field_type.whole_digits:
        return rng.choice(["0.00", f"{rng.randrange(50_000) / 100:.2f}"])
    if field_type is parsing.TEXT:
        return rng.choice(["A", "A", "B", f"C{rng.randrange(12)}"])
    return rng.choice(["30", "90", "292"] if name == "days_suply_num" else "112")


def make_edge_case_tables(seed: int = 0, n_rows: int = 300) -> dict[str, list[dict]]:
    """Generate every raw table with nulls, malformed values, ties, duplicates and hot keys."""
    rng = random.Random(seed)
    tables = {}
    for table, layout in (STAGING_LAYOUTS | RESENT_LAYOUTS).items():
        rows = [
            {
                name: _random_edge_case_value(rng, name, field_type, n_rows)
                for name, field_type in layout.items()
            }
            for _ in range(n_rows // 5 if table.startswith("beneficiary") else n_rows)
        ]
        near_duplicates = [{**row, rng.choice(list(layout)): None} for row in rows[::7]]
        tables[table] = [*rows, *rows[::9], *near_duplicates, {}, {}]
    return tables
