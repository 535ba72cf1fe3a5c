"""Build the star schema's dimensions and facts from silver. Surrogate keys are added on write."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    months_between,
    struct,
    when,
)

from claimstrata.model.feeds import BENEFICIARY, CLAIM_FEEDS, PRESCRIPTIONS, Feed
from claimstrata.operators.frames import union_all
from claimstrata.operators.joins import lookup_join

SilverReader = Callable[[Feed, Sequence[str]], DataFrame]

FIRST_DAY = date(2008, 1, 1)
LAST_DAY = date(2010, 12, 31)
CALENDAR_YEARS = range(FIRST_DAY.year, LAST_DAY.year + 1)

CLAIM_KEY = ("claim_type", "claim_id", "segment")

# Maps each chronic condition to its summary flag column. "ami" covers all ischaemic heart disease.
CONDITIONS = {
    "diabetes": "sp_diabetes",
    "heart_failure": "sp_chf",
    "copd": "sp_copd",
    "ami": "sp_ischmcht",
    "stroke": "sp_strketia",
    "cancer": "sp_cncr",
    "depression": "sp_depressn",
    "ckd": "sp_chrnkidn",
}
DEMOGRAPHICS = (
    "bene_birth_dt",
    "bene_sex",
    "bene_race",
    "sp_state_code",
    "bene_county_cd",
)

# Maps each claim fact column to a silver column or sum of columns. Carrier (physician) claims are
# represented by their first service line.
_COMMON_CLAIM_SOURCES = {
    "beneficiary_id": "desynpuf_id",
    "claim_id": "clm_id",
    "service_date": "clm_from_dt",
    "claim_from_date": "clm_from_dt",
    "claim_thru_date": "clm_thru_dt",
    "primary_diagnosis_code": "icd9_dgns_cd_1",
    "secondary_diagnosis_code": "icd9_dgns_cd_2",
}
_OUTPATIENT_CLAIM_SOURCES = {
    **_COMMON_CLAIM_SOURCES,
    "segment": "segment",
    "billing_provider_id": "prvdr_num",
    "procedure_code_1": "icd9_prcdr_cd_1",
    "procedure_code_2": "icd9_prcdr_cd_2",
    "total_charge_amount": "clm_pmt_amt",
    "total_allowed_amount": "clm_pmt_amt",
    "total_payment_amount": "clm_pmt_amt",
}
CLAIM_SOURCES = {
    "inpatient": {**_OUTPATIENT_CLAIM_SOURCES, "days_of_stay": "clm_utlztn_day_cnt"},
    "outpatient": _OUTPATIENT_CLAIM_SOURCES,
    "carrier": {
        **_COMMON_CLAIM_SOURCES,
        "billing_provider_id": "prf_physn_npi_1",
        "procedure_code_1": "hcpcs_cd_1",
        "total_charge_amount": "line_alowd_chrg_amt_1",
        "total_allowed_amount": "line_alowd_chrg_amt_1",
        "total_payment_amount": "line_nch_pmt_amt_1",
        "beneficiary_responsibility": "line_bene_ptb_ddctbl_amt_1 + line_coinsrnc_amt_1",
    },
}

CLAIM_COLUMNS = tuple(
    {name: None for sources in CLAIM_SOURCES.values() for name in sources}
)
PROVIDER_COLUMNS = ("billing_provider_id",)
DIAGNOSIS_COLUMNS = ("primary_diagnosis_code", "secondary_diagnosis_code")

# Maps each prescription fact column to its silver column.
FILL_SOURCES = {
    "beneficiary_id": "desynpuf_id",
    "pde_id": "pde_id",
    "ndc": "ndc",
    "service_date": "srvc_dt",
    "fill_date": "srvc_dt",
    "quantity_dispensed": "qty_dispensed",
    "days_supply": "days_supply",
    "total_cost_amount": "tot_rx_cst_amt",
    "patient_cost_amount": "ptnt_pay_amt",
}


def build_calendar(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build one row per day, with keys from 1. Sunday is day 0, and weeks follow ISO 8601."""
    dates_df = spark.range((end - start).days + 1, numPartitions=1).selectExpr(
        "int(id + 1) AS time_key", f"date_add(DATE '{start}', int(id)) AS full_date"
    )
    return dates_df.selectExpr(
        "*",
        "smallint(year(full_date)) AS year",
        "smallint(month(full_date)) AS month",
        "smallint(quarter(full_date)) AS quarter",
        "smallint(dayofweek(full_date) - 1) AS day_of_week",
        "smallint(weekofyear(full_date)) AS week_of_year",
    )


def in_calendar(date_expr: str) -> Column:
    """Return whether a SQL date expression is in the calendar range, or null for a null date."""
    return F.expr(f"{date_expr} BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'")


def age_on(as_of_date: Column, birth_date: Column | str) -> Column:
    """Return the age in whole years on ``as_of_date``, truncated toward zero."""
    return (months_between(as_of_date, birth_date) / 12).cast("smallint")


def beneficiaries(read_silver: SilverReader) -> DataFrame:
    """Build one row per beneficiary with the latest demographics and conditions from any year.

    ``chronic_condition_count`` counts the years with at least one condition, as existing reports
    expect; ``condition_count`` counts the conditions themselves.
    """
    summaries_df = read_silver(
        BENEFICIARY, ["desynpuf_id", "year", *DEMOGRAPHICS, *CONDITIONS.values()]
    )
    beneficiaries_df = summaries_df.groupBy(
        col("desynpuf_id").alias("beneficiary_id")
    ).agg(
        max_by(struct(*DEMOGRAPHICS), "year").alias("latest"),
        F.expr(
            f"smallint(count_if({' OR '.join(CONDITIONS.values())})) chronic_condition_count"
        ),
        *(
            F.expr(f"count_if({flag}) > 0 AS has_{name}")
            for name, flag in CONDITIONS.items()
        ),
    )
    return beneficiaries_df.withColumns(
        {
            "date_of_birth": col("latest.bene_birth_dt"),
            "age_2008": age_on(lit(FIRST_DAY), "latest.bene_birth_dt"),
            "gender": col("latest.bene_sex"),
            "race": col("latest.bene_race"),
            "state_code": F.expr("left(string(latest.sp_state_code), 2)"),
            "county_code": F.expr("left(string(latest.bene_county_cd), 3)"),
            "has_hypertension": F.expr("boolean(NULL)"),
            "has_hyperlipidemia": F.expr("boolean(NULL)"),
            "condition_count": F.expr(
                " + ".join(f"int(has_{name})" for name in CONDITIONS)
            ),
        }
    ).drop("latest")


def claims(read_silver: SilverReader, columns: Sequence[str] = ()) -> DataFrame:
    """Union all silver claims into one schema: the claim key, beneficiary ID and given columns."""
    return _conform_claims(read_silver, {*CLAIM_KEY, "beneficiary_id", *columns})


def claim_keys(read_silver: SilverReader) -> DataFrame:
    """Return the fact table's natural key for each silver claim."""
    return _conform_claims(read_silver, set(CLAIM_KEY))


def _conform_claims(read_silver: SilverReader, columns: set[str]) -> DataFrame:
    claim_dfs = []
    for claim_type, sources in CLAIM_SOURCES.items():
        mapping = {name: source for name, source in sources.items() if name in columns}
        source_columns = dict.fromkeys(
            name for source in mapping.values() for name in source.split(" + ")
        )
        exprs = {"claim_type": f"'{claim_type}'", "segment": "1S", **mapping}
        silver_df = read_silver(CLAIM_FEEDS[claim_type], list(source_columns))
        claim_dfs.append(
            silver_df.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))
        )
    return union_all(claim_dfs)


def fills(read_silver: SilverReader) -> DataFrame:
    """Return all silver prescription fills with the fact table's column names."""
    projection = (f"{source} AS {name}" for name, source in FILL_SOURCES.items())
    prescriptions_df = read_silver(PRESCRIPTIONS, list(PRESCRIPTIONS.columns))
    return prescriptions_df.selectExpr(*projection, "string(NULL) AS drug_name")


def providers(claims_df: DataFrame) -> DataFrame:
    """Build one row per facility or physician, with its alphabetically first claim type."""
    # Boolean flags allow a hash aggregate, whereas min() on a string would force a sort aggregate.
    first_type = coalesce(
        *(
            when(bool_or(col("claim_type") == name), name)
            for name in sorted(CLAIM_FEEDS)
        )
    )
    return (
        claims_df.filter("billing_provider_id IS NOT NULL")
        .groupBy(col("billing_provider_id").alias("provider_id"))
        .agg(first_type.alias("provider_type"))
    )


def diagnoses(claims_df: DataFrame) -> DataFrame:
    """Return the distinct, non-null primary and secondary diagnosis codes."""
    codes_df = claims_df.select(explode(array(*DIAGNOSIS_COLUMNS)).alias("icd9_code"))
    return codes_df.dropna().distinct()


def filter_enrolled(
    events_df: DataFrame,
    beneficiaries_df: DataFrame,
    id_column: str,
    census: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Keep the claims or fills that match ``beneficiaries_df``, adding its other columns."""
    return lookup_join(
        events_df,
        beneficiaries_df,
        ["beneficiary_id"],
        spread_by=[id_column],
        census=census,
        strategy=strategy,
    )


def build_fill_facts(
    fills_df: DataFrame,
    beneficiaries_df: DataFrame,
    census: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Build prescription facts from the fills that have an NDC and a matching beneficiary."""
    return filter_enrolled(
        fills_df.filter("ndc IS NOT NULL"), beneficiaries_df, "pde_id", census, strategy
    )


def with_providers(
    claims_df: DataFrame,
    providers_df: DataFrame,
    census: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Left join claims to ``providers_df`` on billing provider ID and claim type.

    Because the types must match, outpatient claims from a hospital that also has inpatient claims
    get a null ``provider_id``; their ``billing_provider_id`` still identifies the hospital.
    """
    lookup_df = providers_df.selectExpr(
        "*", "provider_id AS billing_provider_id", "provider_type AS claim_type"
    )
    join_keys = ["billing_provider_id", "claim_type"]
    return lookup_join(
        claims_df,
        lookup_df,
        join_keys,
        "left",
        spread_by=["claim_id"],
        census=census,
        strategy=strategy,
    )
