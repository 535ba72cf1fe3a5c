"""Record layouts of the source files: every column in file order, with its field type."""

from __future__ import annotations

from claimstrata.functions.parsing import (
    AMOUNT,
    DATE,
    ID,
    INTEGER,
    ISO_DATE,
    ONE_FLAG,
    QUANTITY,
    TEXT,
    Y_FLAG,
    FieldType,
    coded_field_type,
)

Layout = dict[str, FieldType]

SUMMARY_YEARS = (2008, 2009, 2010)
CARRIER_LINE_COUNT = 13

# The insurer's codes for sex and race.
SEX_CODES = {"1": "Male", "2": "Female"}
RACE_CODES = {
    "1": "White",
    "2": "Black",
    "3": "Other",
    "4": "Asian",
    "5": "Hispanic",
    "6": "North American Native",
}


def numbered_columns(prefix: str, count: int) -> list[str]:
    """Return the names ``<prefix>_1`` to ``<prefix>_<count>`` of a repeating column group."""
    return [f"{prefix}_{number}" for number in range(1, count + 1)]


def _uniform_layout(field_type: FieldType, *names: str) -> Layout:
    return dict.fromkeys(names, field_type)


COVERAGE_MONTHS = (
    "bene_hi_cvrage_tot_mons",
    "bene_smi_cvrage_tot_mons",
    "bene_hmo_cvrage_tot_mons",
    "plan_cvrg_mos_num",
)
CONDITION_FLAGS = (
    "sp_alzhdmta",
    "sp_chf",
    "sp_chrnkidn",
    "sp_cncr",
    "sp_copd",
    "sp_depressn",
    "sp_diabetes",
    "sp_ischmcht",
    "sp_osteoprs",
    "sp_ra_oa",
    "sp_strketia",
)

BENEFICIARY: Layout = {
    "desynpuf_id": ID,
    **_uniform_layout(DATE, "bene_birth_dt", "bene_death_dt"),
    "bene_sex_ident_cd": coded_field_type(SEX_CODES),
    "bene_race_cd": coded_field_type(RACE_CODES),
    "bene_esrd_ind": Y_FLAG,
    **_uniform_layout(INTEGER, "sp_state_code", "bene_county_cd", *COVERAGE_MONTHS),
    **_uniform_layout(ONE_FLAG, *CONDITION_FLAGS),
    **{
        f"{payer}_{setting}": AMOUNT
        for setting in ("ip", "op", "car")
        for payer in ("medreimb", "benres", "pppymt")
    },
}

_FACILITY_CLAIM: Layout = {
    **_uniform_layout(ID, "desynpuf_id", "clm_id"),
    "segment": INTEGER,
    **_uniform_layout(DATE, "clm_from_dt", "clm_thru_dt"),
    "prvdr_num": TEXT,
    **_uniform_layout(AMOUNT, "clm_pmt_amt", "nch_prmry_pyr_clm_pd_amt"),
    **_uniform_layout(TEXT, "at_physn_npi", "op_physn_npi", "ot_physn_npi"),
}
_FACILITY_CODES = _uniform_layout(
    TEXT, *numbered_columns("icd9_dgns_cd", 10), *numbered_columns("icd9_prcdr_cd", 6)
)
_FACILITY_SERVICES = _uniform_layout(TEXT, *numbered_columns("hcpcs_cd", 45))

INPATIENT: Layout = {
    **_FACILITY_CLAIM,
    "clm_admsn_dt": DATE,
    "admtng_icd9_dgns_cd": TEXT,
    **_uniform_layout(AMOUNT, "clm_pass_thru_per_diem_amt", "nch_bene_ip_ddctbl_amt"),
    **_uniform_layout(
        AMOUNT, "nch_bene_pta_coinsrnc_lblty_am", "nch_bene_blood_ddctbl_lblty_am"
    ),
    "clm_utlztn_day_cnt": INTEGER,
    "nch_bene_dschrg_dt": DATE,
    "clm_drg_cd": TEXT,
    **_FACILITY_CODES,
    **_FACILITY_SERVICES,
}

OUTPATIENT: Layout = {
    **_FACILITY_CLAIM,
    "nch_bene_blood_ddctbl_lblty_am": AMOUNT,
    **_FACILITY_CODES,
    **_uniform_layout(AMOUNT, "nch_bene_ptb_ddctbl_amt", "nch_bene_ptb_coinsrnc_amt"),
    "admtng_icd9_dgns_cd": TEXT,
    **_FACILITY_SERVICES,
}

# The fields repeated for each service line of a carrier (physician) claim.
CARRIER_LINE: Layout = {
    **_uniform_layout(TEXT, "prf_physn_npi", "tax_num", "hcpcs_cd"),
    **_uniform_layout(
        AMOUNT,
        "line_nch_pmt_amt",
        "line_bene_ptb_ddctbl_amt",
        "line_bene_prmry_pyr_pd_amt",
    ),
    **_uniform_layout(AMOUNT, "line_coinsrnc_amt", "line_alowd_chrg_amt"),
    **_uniform_layout(TEXT, "line_prcsg_ind_cd", "line_icd9_dgns_cd"),
}

CARRIER: Layout = {
    **_uniform_layout(ID, "desynpuf_id", "clm_id"),
    **_uniform_layout(DATE, "clm_from_dt", "clm_thru_dt"),
    **_uniform_layout(TEXT, *numbered_columns("icd9_dgns_cd", 8)),
    **{
        name: field_type
        for prefix, field_type in CARRIER_LINE.items()
        for name in numbered_columns(prefix, CARRIER_LINE_COUNT)
    },
}

PRESCRIPTION: Layout = {
    **_uniform_layout(ID, "desynpuf_id", "pde_id"),
    "srvc_dt": DATE,
    "prod_srvc_id": TEXT,
    "qty_dspnsd_num": QUANTITY,
    "days_suply_num": INTEGER,
    **_uniform_layout(AMOUNT, "ptnt_pay_amt", "tot_rx_cst_amt"),
}

ENCOUNTER: Layout = {
    "name": TEXT,
    "age": INTEGER,
    **_uniform_layout(TEXT, "gender", "blood_type", "medical_condition"),
    "date_of_admission": ISO_DATE,
    **_uniform_layout(TEXT, "doctor", "hospital", "insurance_provider"),
    "billing_amount": AMOUNT,
    "room_number": INTEGER,
    "admission_type": TEXT,
    "discharge_date": ISO_DATE,
    **_uniform_layout(TEXT, "medication", "test_results"),
}

STAGING_LAYOUTS: dict[str, Layout] = {
    **{f"beneficiary_{year}": BENEFICIARY for year in SUMMARY_YEARS},
    "inpatient_claims": INPATIENT,
    "outpatient_claims": OUTPATIENT,
    "carrier_claims": CARRIER,
    "prescription_drug_events": PRESCRIPTION,
    "hospital_encounters": ENCOUNTER,
}

# Resent files containing corrections and new records for a staging table.
RESENT_LAYOUTS: dict[str, Layout] = {
    "inpatient_resent": INPATIENT,
    "prescription_resent": PRESCRIPTION,
    "carrier_resent": CARRIER,
}


def text_schema(layout: Layout) -> str:
    """Return the all-string DDL schema used to ingest a layout."""
    return ", ".join(f"{name} string" for name in layout)


def columns_of(layout: Layout, field_type: FieldType) -> list[str]:
    """Return the names of the layout's columns with the given field type."""
    return [name for name, column_type in layout.items() if column_type is field_type]
