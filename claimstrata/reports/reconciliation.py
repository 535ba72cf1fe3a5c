"""Reconcile row counts and amounts across layers, summaries and a legacy warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
)

from claimstrata.functions.measures import TOTAL_TYPE, zero_if_null, total
from claimstrata.model import rollups, star
from claimstrata.model.access import open_model
from claimstrata.model.catalog import AGG_BENEFICIARY_YEAR
from claimstrata.model.feeds import BENEFICIARY, CLAIM_FEEDS, PRESCRIPTIONS
from claimstrata.operators.frames import create_local_frame, union_all
from claimstrata.reports.carrier import over_all_lines

SOURCES = {**CLAIM_FEEDS, "prescription": PRESCRIPTIONS}

# Per claim type: the summary's yearly total column and the claim columns that should sum to it.
REIMBURSEMENTS = {
    "inpatient": ("medreimb_ip", ["clm_pmt_amt"]),
    "outpatient": ("medreimb_op", ["clm_pmt_amt"]),
    "carrier": ("medreimb_car", over_all_lines("line_nch_pmt_amt")),
}


def dq_orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with claims or fills but no silver summary, flagging those in quarantine."""
    model = open_model(spark, data_dir)
    references = union_all(
        model.silver(feed, ["desynpuf_id"]).withColumn("source_name", lit(name))
        for name, feed in SOURCES.items()
    )
    summaries = union_all(
        [
            model.silver(BENEFICIARY, ["desynpuf_id"]).withColumn("valid", lit(True)),
            model.quarantine(BENEFICIARY, ["desynpuf_id"]).withColumn(
                "valid", lit(False)
            ),
        ]
    )
    beneficiaries = summaries.groupBy("desynpuf_id").agg(
        bool_or("valid").alias("valid")
    )
    return (
        references.groupBy("source_name", "desynpuf_id")
        .agg(count("*").alias("record_count"))
        .join(beneficiaries, "desynpuf_id", "left")
        .filter("valid IS NOT TRUE")
        .selectExpr(
            "source_name",
            "desynpuf_id",
            "record_count",
            "valid IS FALSE AS in_quarantine",
        )
    )


def _with_has_date_key(facts: DataFrame) -> DataFrame:
    """Add ``has_date_key`` from the stored key, or from the date for facts derived on the fly."""
    if "service_date_key" in facts.columns:
        return facts.withColumn("has_date_key", col("service_date_key").isNotNull())
    return facts.withColumn("has_date_key", star.in_calendar("service_date"))


def dq_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver and fact counts and amounts, reporting dropped rows and unresolved keys."""
    model = open_model(spark, data_dir)
    claim_facts = model.attributed_claims(["service_date", "total_payment_amount"])
    claim_exprs = ("claim_type AS source_name", "total_payment_amount AS amount")
    fill_exprs = ("'prescription' AS source_name", "total_cost_amount AS amount")

    claims = model.all_claims(["total_payment_amount"])
    fills = star.fills(model.silver)
    silver = union_all(
        [
            claims.selectExpr(*claim_exprs, "beneficiary_id"),
            fills.selectExpr(*fill_exprs, "beneficiary_id", "ndc IS NULL AS no_ndc"),
        ]
    )
    silver_metrics = (
        silver.groupBy("source_name", "beneficiary_id")
        .agg(
            count("*").alias("silver_rows"),
            count_if("no_ndc").alias("no_ndc"),
            F.sum("amount").alias("silver_amount"),
        )
        .join(model.enrolled().withColumn("known", lit(True)), "beneficiary_id", "left")
        .selectExpr(
            "*",
            "IF(known, 0, silver_rows) AS unknown_beneficiary",
            "IF(known, no_ndc, 0) AS missing_ndc",
        )
    )
    facts = union_all(
        [
            _with_has_date_key(claim_facts).selectExpr(
                *claim_exprs, "has_date_key", "provider_id IS NULL AS no_provider"
            ),
            _with_has_date_key(model.fills()).selectExpr(*fill_exprs, "has_date_key"),
        ]
    )
    fact_metrics = facts.select(
        "source_name",
        lit(1).alias("fact_rows"),
        col("no_provider").cast("int").alias("without_provider"),
        when(col("has_date_key"), 0).otherwise(1).alias("without_date_key"),
        col("amount").alias("fact_amount"),
    )
    all_sources = create_local_frame(
        spark, [(name,) for name in SOURCES], "source_name string"
    )
    count_columns = ["silver_rows", "unknown_beneficiary", "missing_ndc"]
    count_columns += ["fact_rows", "without_provider", "without_date_key"]
    return (
        union_all([all_sources, silver_metrics, fact_metrics])
        .groupBy("source_name")
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in count_columns),
            *(total(name).alias(name) for name in ("silver_amount", "fact_amount")),
        )
    )


def reimbursement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient-years whose summary reimbursement differs from their total claim payments."""
    model = open_model(spark, data_dir)
    summary_amounts = [
        col(column).alias(name) for name, (column, _) in REIMBURSEMENTS.items()
    ]
    summaries = model.silver(
        BENEFICIARY,
        ["desynpuf_id", "year", *(column for column, _ in REIMBURSEMENTS.values())],
    ).unpivot(["desynpuf_id", "year"], summary_amounts, "claim_type", "stated")
    claims = (
        model.silver(
            CLAIM_FEEDS[name], ["desynpuf_id", "clm_from_dt", *payments]
        ).selectExpr(
            "desynpuf_id",
            "smallint(year(clm_from_dt)) AS year",
            f"'{name}' AS claim_type",
            f"CAST({' + '.join(payments)} AS {TOTAL_TYPE}) AS paid",
        )
        for name, (_, payments) in REIMBURSEMENTS.items()
    )
    return (
        union_all([summaries, *claims])
        .groupBy("desynpuf_id", "year", "claim_type")
        .agg(
            count("paid").alias("claim_count"),
            F.max("stated").cast(TOTAL_TYPE).alias("summary_paid"),
            total("paid").alias("claims_paid"),
        )
        .withColumn("difference", expr("summary_paid - claims_paid").cast(TOTAL_TYPE))
        .filter("difference <> 0")
    )


def agg_beneficiary_year_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce legacy patient-year totals inflated by the fan-out of joining claims to fills.

    Use only to verify a migration. Each claim-fill pair takes the claim's year, or the fill's if
    the claim is undated. Weights replace the actual join: a year's dated claims each count once
    per fill for the patient, and undated claims count once per fill in that year.
    """
    model = open_model(spark, data_dir)
    claims = model.claims(rollups.BENEFICIARY_YEAR_INPUT)
    patient_years = rollups.beneficiary_years(claims, model.fills(), keep_undated=True)
    patient_window = Window.partitionBy("beneficiary_id")

    def sum_all_years(name: str) -> Column:
        return F.sum(name).over(patient_window)

    def get_undated(name: str) -> Column:
        return zero_if_null(
            F.max(when(col("year").isNull(), col(name))).over(patient_window)
        )

    claim_count = col("total_claim_count")
    fill_count = col("pde_count")
    joined_claims = claim_count + when(
        fill_count > 0, get_undated("total_claim_count")
    ).otherwise(0)
    joined_fills = when(claim_count > 0, sum_all_years("pde_count")).otherwise(
        fill_count
    )
    # In its own year, a fill counts once per undated claim, or once if the patient has no claims.
    fill_weight = when(
        sum_all_years("total_claim_count") > 0, get_undated("total_claim_count")
    ).otherwise(1)

    types = dict(list(AGG_BENEFICIARY_YEAR.columns.items())[2:])
    measures = {
        name: col(name) * greatest(sum_all_years("pde_count"), lit(1))
        + get_undated(name) * fill_count
        for name in types
    }
    fill_cost = claim_count * sum_all_years("pde_total_cost") + fill_weight * col(
        "pde_total_cost"
    )
    measures |= {
        "total_claim_count": joined_claims,
        "total_cost": when(joined_claims > 0, measures["total_cost"]),
        "total_paid": when(joined_claims > 0, measures["total_paid"]),
        "pde_count": joined_fills,
        "pde_total_cost": when(joined_fills > 0, fill_cost),
    }
    return (
        patient_years.select(
            "beneficiary_id",
            "year",
            *(measure.alias(name) for name, measure in measures.items()),
            ((claim_count > 0) | (fill_weight > 0)).alias("has_pairs"),
        )
        .filter("year IS NOT NULL AND has_pairs")
        .select(
            "beneficiary_id", "year", *(col(name).cast(types[name]) for name in types)
        )
    )
