"""Outcome reports: condition incidence, next-year cost, and hospital case mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    struct,
    try_divide,
)

from claimstrata.functions.measures import zero_if_null, percent, ratio, total, year_of
from claimstrata.model.access import open_model
from claimstrata.model.feeds import BENEFICIARY, INPATIENT
from claimstrata.model.star import CALENDAR_YEARS
from claimstrata.operators.joins import lookup_join
from claimstrata.sources.layouts import CONDITION_FLAGS
from claimstrata.sources.scratch import materialize


def hospital_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's yearly payments and days with those expected for its case mix.

    A stay's expected cost and length are the means for its diagnosis-related group (DRG) and
    discharge year. Stays are pre-aggregated by hospital and DRG to avoid a stay-level join.
    """
    required = ["prvdr_num", "clm_drg_cd", "nch_bene_dschrg_dt"]
    columns = [*required, "clm_pmt_amt", "clm_utlztn_day_cnt"]
    stays = (
        open_model(spark, data_dir).silver(INPATIENT, columns).dropna(subset=required)
    )
    case_mix = materialize(
        stays.groupBy(
            *required[:2], year_of("nch_bene_dschrg_dt").alias("discharge_year")
        ).agg(
            count("*").alias("stays"),
            F.sum("clm_pmt_amt").alias("paid"),
            zero_if_null(F.sum("clm_utlztn_day_cnt")).alias("days"),
        )
    )
    drg_keys = ["clm_drg_cd", "discharge_year"]
    mean_paid = "double(sum(paid)) / sum(stays)"
    drg_means = case_mix.groupBy(*drg_keys).agg(
        expr(mean_paid).alias("usual_paid"),
        expr("sum(days) / sum(stays) AS usual_days"),
    )
    # Safe to broadcast: there are at most 9,999 years.
    yearly_means = broadcast(
        case_mix.groupBy("discharge_year").agg(expr(mean_paid).alias("year_paid"))
    )
    expected_paid = F.sum(col("stays") * col("usual_paid"))
    return (
        lookup_join(case_mix, drg_means, drg_keys, spread_by=["prvdr_num"])
        .join(yearly_means, "discharge_year")
        .groupBy("prvdr_num", "discharge_year")
        .agg(
            F.sum("stays").alias("stay_count"),
            total("paid").alias("total_paid"),
            F.sum("days").alias("total_days"),
            expected_paid.alias("expected_paid"),
            expr("sum(stays * usual_days) AS expected_days"),
            try_divide(F.sum("paid"), expected_paid).alias("payment_ratio"),
            try_divide(expected_paid / F.sum("stays"), F.max("year_paid")).alias(
                "case_mix_index"
            ),
        )
    )


def condition_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases, deaths among cases, and new cases among at-risk patients per year and condition.

    A patient is at risk if they were enrolled the previous year and never had the condition before.
    """
    columns = ["desynpuf_id", "year", "bene_death_dt", *CONDITION_FLAGS]
    summaries = open_model(spark, data_dir).silver(BENEFICIARY, columns)
    patient_window = Window.partitionBy("desynpuf_id").orderBy("year")
    year = col("year")
    history_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    enrolled_prior_year = lag(year).over(patient_window) == year - 1
    conditions = (
        struct(
            lit(flag).alias("condition_flag"),
            col(flag).alias("is_case"),
            (enrolled_prior_year & (count_if(flag).over(history_window) == 0)).alias(
                "at_risk"
            ),
        )
        for flag in CONDITION_FLAGS
    )
    return (
        summaries.withColumn("conditions", array(*conditions))
        .select(
            year, (F.year("bene_death_dt") == year).alias("died"), inline("conditions")
        )
        .groupBy("year", "condition_flag")
        .agg(
            count_if("is_case").alias("case_count"),
            expr("count_if(is_case AND died) AS death_count"),
            count_if("at_risk").alias("at_risk_count"),
            expr("count_if(is_case AND at_risk) AS new_case_count"),
        )
        .withColumn("incidence_pct", percent("new_case_count", "at_risk_count"))
        .withColumn("death_pct", percent("death_count", "case_count"))
    )


def adherence_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare next-year stays and spending of adherent and non-adherent patients per drug and year.

    Only patients still enrolled the next year are included. A patient on multiple drugs is counted
    in full under each.
    """
    model = open_model(spark, data_dir)
    join_keys = ["beneficiary_id", "year"]
    enrolled = model.silver(BENEFICIARY, ["desynpuf_id", "year"]).toDF(*join_keys)
    measures = [
        "inpatient_claim_count",
        "inpatient_days_of_stay",
        "total_paid",
        "pde_total_cost",
    ]
    outcomes = enrolled.join(model.beneficiary_years(), join_keys, "left").selectExpr(
        "beneficiary_id", "smallint(year - 1) AS year", *measures
    )
    adherence = model.adherence().filter(col("year").isin(*CALENDAR_YEARS[:-1]))
    adherence = materialize(adherence.select(*join_keys, "ndc", "is_adherent"))
    admitted_count = expr("count_if(inpatient_claim_count > 0)")
    return (
        lookup_join(adherence, outcomes, join_keys, spread_by=["ndc"])
        .groupBy("ndc", "year", "is_adherent")
        .agg(
            count("*").alias("patient_count"),
            admitted_count.alias("admitted_count"),
            percent(admitted_count, count("*")).alias("admitted_pct"),
            zero_if_null(F.sum("inpatient_days_of_stay")).alias("inpatient_days"),
            total("total_paid").alias("claims_paid"),
            total("pde_total_cost").alias("drug_cost"),
        )
        .withColumn(
            "cost_per_patient",
            ratio(expr("claims_paid + drug_cost"), "patient_count", 18, 2),
        )
    )
