"""Utilization and cost reports by claim type, month, state, condition count and patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    datediff,
    dayofmonth,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    trunc,
)

from claimstrata.functions.measures import TOTAL_TYPE, zero_if_null, ratio, total
from claimstrata.model import star
from claimstrata.model.access import open_model
from claimstrata.model.feeds import BENEFICIARY, CLAIM_FEEDS, ENCOUNTERS
from claimstrata.operators.frames import union_all
from claimstrata.operators.ordering import with_running_totals
from claimstrata.sources.scratch import materialize

SERVICE_TYPES = (*CLAIM_FEEDS, "prescription")
HIGH_COST_PERCENT = 1


def claims_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claim facts by type as a sanity check on a gold load."""
    claims = open_model(spark, data_dir).claims()
    return (
        claims.groupBy("claim_type")
        .agg(count("*").alias("claim_count"))
        .orderBy("claim_type")
    )


def monthly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, patients and spend by month and service type, zero-filling empty months."""
    model = open_model(spark, data_dir)
    claims = model.claims(["service_date", "total_payment_amount"]).selectExpr(
        "claim_type AS service_type",
        "beneficiary_id",
        "service_date",
        "total_payment_amount spend",
    )
    fills = model.fills().selectExpr(
        "'prescription'", "beneficiary_id", "service_date", "total_cost_amount"
    )
    monthly_totals = (
        claims.union(fills)
        .groupBy(trunc("service_date", "month").alias("full_date"), "service_type")
        .agg(
            count("*").alias("record_count"),
            count_distinct("beneficiary_id").alias("beneficiary_count"),
            total("spend").alias("spend"),
        )
    )
    months = star.build_calendar(spark).filter(dayofmonth("full_date") == 1)
    date_spine = months.withColumn("service_type", explode(lit(list(SERVICE_TYPES))))
    ytd_window = Window.partitionBy("year", "service_type").orderBy("month")
    return date_spine.join(
        monthly_totals, ["full_date", "service_type"], "left"
    ).select(
        "year",
        "month",
        "quarter",
        "service_type",
        *(
            zero_if_null(name).alias(name)
            for name in ("record_count", "beneficiary_count", "spend")
        ),
        zero_if_null(F.sum("spend").over(ytd_window))
        .cast(TOTAL_TYPE)
        .alias("spend_year_to_date"),
    )


def cost_per_member_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim and drug spend per hospital coverage month, by state of residence and year."""
    model = open_model(spark, data_dir)
    members = model.silver(
        BENEFICIARY, ["desynpuf_id", "year", "sp_state_code", "bene_hi_cvrage_tot_mons"]
    ).toDF("beneficiary_id", "year", "sp_state_code", "months")
    spend = col("claims_paid") + col("drug_cost")
    return (
        members.join(model.beneficiary_years(), ["beneficiary_id", "year"], "left")
        .groupBy("year", "sp_state_code")
        .agg(
            count("*").alias("beneficiary_count"),
            expr("sum(IF(months BETWEEN 0 AND 12, months, 0)) AS member_months"),
            total("total_paid").alias("claims_paid"),
            total("pde_total_cost").alias("drug_cost"),
        )
        .withColumn("cost_per_month", ratio(spend, "member_months", 18, 2))
    )


def cost_by_condition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims, inpatient days and cost by the patient's number of chronic conditions."""
    model = open_model(spark, data_dir)
    measures = (
        "total_claim_count",
        "inpatient_days_of_stay",
        "total_paid",
        "pde_total_cost",
    )
    per_patient = model.beneficiary_years().groupBy("beneficiary_id")
    lifetime_totals = per_patient.agg(*(F.sum(name).alias(name) for name in measures))
    return (
        model.beneficiaries()
        .join(lifetime_totals, "beneficiary_id", "left")
        .groupBy("condition_count")
        .agg(
            count("*").alias("beneficiary_count"),
            zero_if_null(F.sum("total_claim_count")).alias("claim_count"),
            zero_if_null(F.sum("inpatient_days_of_stay")).alias("inpatient_days"),
            total("total_paid").alias("claims_paid"),
            total("pde_total_cost").alias("drug_cost"),
        )
        .withColumn(
            "paid_per_beneficiary", ratio("claims_paid", "beneficiary_count", 18, 2)
        )
    )


def high_cost_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's top 1% of patients by spend, with their cumulative share of total spend.

    An approximate percentile sets a spend threshold that retains the entire top 1%, since its
    rank error is a tenth of the safety margin. Only patients who meet it are sorted exactly.
    """
    spend = (col("total_paid") + col("pde_total_cost")).cast(TOTAL_TYPE).alias("spend")
    patient_years = open_model(spark, data_dir).beneficiary_years()
    spending = materialize(patient_years.select("year", "beneficiary_id", spend))
    # Safe to broadcast: one row per calendar year, so at most 9,999 rows.
    yearly_stats = broadcast(
        spending.groupBy("year").agg(
            expr(f"(count(*) * {HIGH_COST_PERCENT} + 99) div 100 AS places"),
            F.sum("spend").alias("year_spend"),
            percentile_approx("spend", 1 - HIGH_COST_PERCENT / 50, 1000).alias(
                "entry_spend"
            ),
        )
    )
    ranked = with_running_totals(
        spending.join(yearly_stats, "year").filter("spend >= entry_spend"),
        ["year"],
        [desc("spend"), "beneficiary_id"],
        {"rank_no": lit(1), "cumulative_spend": col("spend")},
    )
    return ranked.filter("rank_no <= places").selectExpr(
        "year",
        "beneficiary_id",
        "rank_no",
        "spend",
        f"CAST(cumulative_spend AS {TOTAL_TYPE}) AS cumulative_spend",
        "try_divide(double(cumulative_spend), double(year_spend)) AS cumulative_share",
    )


def diagnosis_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims and distinct patients per diagnosis code across all claim-level positions."""
    model = open_model(spark, data_dir)
    claim_diagnoses = []
    for feed in CLAIM_FEEDS.values():
        code_columns = [
            name for name in feed.columns if name.startswith("icd9_dgns_cd_")
        ]
        claim_diagnoses.append(
            model.silver(feed, ["desynpuf_id", *code_columns]).selectExpr(
                "desynpuf_id",
                "icd9_dgns_cd_1",
                f"explode(array_distinct(array({', '.join(code_columns)}))) AS icd9_code",
            )
        )
    return (
        union_all(claim_diagnoses)
        .filter("icd9_code IS NOT NULL")
        .groupBy("icd9_code")
        .agg(
            count("*").alias("claim_count"),
            expr("count_if(icd9_code = icd9_dgns_cd_1) AS primary_count"),
            count_distinct("desynpuf_id").alias("beneficiary_count"),
        )
    )


def encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize encounter length of stay and billing by condition, admission type and insurer."""
    group_columns = ["medical_condition", "admission_type", "insurance_provider"]
    encounters = open_model(spark, data_dir).silver(
        ENCOUNTERS, [*group_columns, "admission_dt", "discharge_dt", "billing_amt"]
    )
    stay_days = datediff("discharge_dt", "admission_dt")
    return encounters.groupBy(*group_columns).agg(
        count("*").alias("encounter_count"),
        count(stay_days).alias("dated_count"),
        ratio(F.sum(stay_days), count(stay_days), 18, 2).alias("avg_stay_days"),
        total("billing_amt").alias("total_billed"),
        ratio(F.sum("billing_amt"), count("*"), 18, 2).alias("avg_billed"),
    )
