"""Definitions of the six source feeds: their keys, hashes, validation rules and silver columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from claimstrata.functions.parsing import Expression, FieldType, verbatim
from claimstrata.operators.frames import union_all
from claimstrata.sources import layouts
from claimstrata.sources.layouts import Layout

StagingReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class RejectionRule:
    """A condition on silver columns that rejects a row, and the rejection reason to record."""

    reason: str
    template: str
    columns: tuple[str, ...]

    def breached(self, column_expr: Expression = verbatim) -> str:
        """Return the condition as SQL, using ``column_expr`` to build each column's expression."""
        return self.template.format(*map(column_expr, self.columns))


def ends_before_start(end: str, start: str) -> RejectionRule:
    """Build a rule that rejects rows whose end date precedes the start date. Null dates pass."""
    return RejectionRule(f"{end} < {start}", "{} < {}", (end, start))


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for transforming one source's raw rows into a silver table.

    ``scalars`` lists the silver columns in order; the layout's numbered column groups follow them.
    ``renames`` maps each renamed silver column to its raw column. ``hashed`` lists the raw
    columns of ``_row_hash``; their order must not change, or existing hashes will no longer match.
    ``yearly`` feeds land in one staging table per year, and ``strict_dates`` rejects rows with an
    unparseable date instead of storing null.
    """

    name: str
    layout: Layout
    scalars: tuple[str, ...]
    key: tuple[str, ...]
    hashed: tuple[str, ...]
    rule: RejectionRule
    renames: Mapping[str, str] = field(default_factory=dict)
    yearly: bool = False
    strict_dates: bool = False

    @property
    def columns(self) -> dict[str, str]:
        """The SQL type of each silver column."""
        names = [*self.scalars, *(name for name in self.layout if name[-1].isdigit())]
        return {name: self.layout[self.raw_name(name)].sql_type for name in names}

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that identify a row and its beneficiary."""
        return tuple(dict.fromkeys([*self.key, "desynpuf_id"])) if self.key else ()

    @property
    def source_label(self) -> str:
        """The source table name recorded on quarantined rows."""
        return f"staging.{self.name}{'_*' if self.yearly else ''}"

    def raw_name(self, column: str) -> str:
        """Return the raw column name for a silver column."""
        return self.renames.get(column, column)

    def typed(self, column: str) -> str:
        """Return the SQL expression that parses a silver column from its raw column."""
        raw_column = self.raw_name(column)
        return self.layout[raw_column].typed(raw_column)

    def staged(self, read_staging: StagingReader) -> DataFrame:
        """Return all raw rows of the feed, using ``read_staging`` to read each table by name."""
        if not self.yearly:
            return read_staging(self.name)
        return union_all(
            read_staging(f"{self.name}_{year}").selectExpr("*", f"{year}S AS year")
            for year in layouts.SUMMARY_YEARS
        )


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


_CLAIM_PERIOD_RULE = ends_before_start("clm_thru_dt", "clm_from_dt")
_DECODED_COLUMN_NAMES = {"bene_sex_ident_cd": "bene_sex", "bene_race_cd": "bene_race"}
_SUMMARY_LAYOUT: Layout = {
    "desynpuf_id": layouts.BENEFICIARY["desynpuf_id"],
    "year": FieldType("smallint", verbatim),
    **layouts.BENEFICIARY,
}

BENEFICIARY = Feed(
    name="beneficiary",
    layout=_SUMMARY_LAYOUT,
    scalars=tuple(_DECODED_COLUMN_NAMES.get(name, name) for name in _SUMMARY_LAYOUT),
    renames={silver: raw for raw, silver in _DECODED_COLUMN_NAMES.items()},
    key=("desynpuf_id", "year"),
    hashed=tuple(
        name for name in _SUMMARY_LAYOUT if name not in layouts.COVERAGE_MONTHS
    ),
    rule=ends_before_start("bene_death_dt", "bene_birth_dt"),
    yearly=True,
)

INPATIENT = Feed(
    name="inpatient_claims",
    layout=layouts.INPATIENT,
    scalars=_split_names(
        """clm_id desynpuf_id segment clm_from_dt clm_thru_dt clm_admsn_dt nch_bene_dschrg_dt
        prvdr_num at_physn_npi op_physn_npi ot_physn_npi clm_pmt_amt nch_prmry_pyr_clm_pd_amt
        clm_pass_thru_per_diem_amt nch_bene_ip_ddctbl_amt nch_bene_pta_coinsrnc_lblty_am
        nch_bene_blood_ddctbl_lblty_am clm_utlztn_day_cnt clm_drg_cd admtng_icd9_dgns_cd"""
    ),
    key=("clm_id", "segment"),
    hashed=_split_names(
        """clm_id desynpuf_id segment clm_from_dt clm_thru_dt clm_admsn_dt prvdr_num clm_pmt_amt
        clm_utlztn_day_cnt clm_drg_cd admtng_icd9_dgns_cd icd9_dgns_cd_1"""
    ),
    rule=_CLAIM_PERIOD_RULE,
)

OUTPATIENT = Feed(
    name="outpatient_claims",
    layout=layouts.OUTPATIENT,
    scalars=_split_names(
        """clm_id desynpuf_id segment clm_from_dt clm_thru_dt prvdr_num at_physn_npi op_physn_npi
        ot_physn_npi clm_pmt_amt nch_prmry_pyr_clm_pd_amt nch_bene_blood_ddctbl_lblty_am
        nch_bene_ptb_ddctbl_amt nch_bene_ptb_coinsrnc_amt"""
    ),
    key=("clm_id", "segment"),
    hashed=_split_names(
        "clm_id desynpuf_id segment clm_from_dt clm_thru_dt prvdr_num clm_pmt_amt icd9_dgns_cd_1"
    ),
    rule=_CLAIM_PERIOD_RULE,
)

CARRIER = Feed(
    name="carrier_claims",
    layout=layouts.CARRIER,
    scalars=_split_names("clm_id desynpuf_id clm_from_dt clm_thru_dt"),
    key=("clm_id",),
    hashed=_split_names(
        """clm_id desynpuf_id clm_from_dt clm_thru_dt icd9_dgns_cd_1 hcpcs_cd_1
        line_nch_pmt_amt_1 line_nch_pmt_amt_2"""
    ),
    rule=_CLAIM_PERIOD_RULE,
)

PRESCRIPTIONS = Feed(
    name="prescription_drug_events",
    layout=layouts.PRESCRIPTION,
    scalars=_split_names(
        "pde_id desynpuf_id srvc_dt ndc qty_dispensed days_supply ptnt_pay_amt tot_rx_cst_amt"
    ),
    renames={
        "ndc": "prod_srvc_id",
        "qty_dispensed": "qty_dspnsd_num",
        "days_supply": "days_suply_num",
    },
    key=("pde_id",),
    hashed=tuple(dict.fromkeys(["pde_id", *layouts.PRESCRIPTION])),
    rule=RejectionRule(
        "negative cost amount", "{} < 0 OR {} < 0", ("ptnt_pay_amt", "tot_rx_cst_amt")
    ),
)

ENCOUNTERS = Feed(
    name="hospital_encounters",
    layout=layouts.ENCOUNTER,
    scalars=_split_names(
        """patient_name patient_age patient_gender blood_type medical_condition admission_dt
        discharge_dt admission_type room_number doctor hospital insurance_provider billing_amt
        medication test_results"""
    ),
    renames={
        "patient_name": "name",
        "patient_age": "age",
        "patient_gender": "gender",
        "admission_dt": "date_of_admission",
        "discharge_dt": "discharge_date",
        "billing_amt": "billing_amount",
    },
    key=(),
    hashed=_split_names(
        "name age gender date_of_admission discharge_date medical_condition hospital billing_amount"
    ),
    rule=ends_before_start("discharge_dt", "admission_dt"),
    strict_dates=True,
)

FEEDS = (BENEFICIARY, INPATIENT, OUTPATIENT, CARRIER, PRESCRIPTIONS, ENCOUNTERS)
CLAIM_FEEDS = {"inpatient": INPATIENT, "outpatient": OUTPATIENT, "carrier": CARRIER}
SERVICE_DATES = {
    **dict.fromkeys(CLAIM_FEEDS.values(), "clm_from_dt"),
    PRESCRIPTIONS: "srvc_dt",
}
