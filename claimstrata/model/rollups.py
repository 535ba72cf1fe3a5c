"""Yearly aggregates of the fact tables. Dimension keys are preserved when present in the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, greatest, least, lit

from claimstrata.functions.measures import (
    TOTAL_TYPE,
    zero_if_null,
    ratio,
    total,
    year_of,
)
from claimstrata.model.feeds import CLAIM_FEEDS
from claimstrata.operators.frames import union_all

ADHERENCE_THRESHOLD_PERCENT = 80
DAYS_PER_YEAR = 365

# The claim columns that each aggregate reads.
BENEFICIARY_YEAR_INPUT = (
    "service_date",
    "days_of_stay",
    "total_charge_amount",
    "total_payment_amount",
)
PROVIDER_YEAR_INPUT = (
    "service_date",
    "total_charge_amount",
    "total_allowed_amount",
    "total_payment_amount",
)


def _existing_columns(df: DataFrame, *names: str) -> list[str]:
    return [name for name in names if name in df.columns]


def filter_dated_facts(facts_df: DataFrame) -> DataFrame:
    """Keep the facts that have a service date and add its ``year``."""
    return facts_df.filter("service_date IS NOT NULL").withColumn(
        "year", year_of("service_date")
    )


def beneficiary_years(
    claims: DataFrame, fills: DataFrame, keep_undated: bool = False
) -> DataFrame:
    """Aggregate claims, inpatient days and drug costs by beneficiary and year.

    The two fact tables are unioned rather than joined, so each fact is counted once and a single
    partially aggregated shuffle suffices. ``keep_undated`` groups undated facts under a null year.
    """
    beneficiary_columns = _existing_columns(claims, "beneficiary_key", "beneficiary_id")
    events_df = union_all(
        [
            claims.select(*beneficiary_columns, "claim_type", *BENEFICIARY_YEAR_INPUT),
            fills.select(*beneficiary_columns, "service_date", "total_cost_amount"),
        ]
    )
    if not keep_undated:
        events_df = events_df.filter("service_date IS NOT NULL")

    def sum_amount(column: str, condition: str = "true") -> str:
        return f"CAST(coalesce(sum({column}) FILTER (WHERE {condition}), 0) AS {TOTAL_TYPE})"

    measures = {}
    for name in CLAIM_FEEDS:
        type_condition = f"claim_type = '{name}'"
        measures[f"{name}_claim_count"] = f"count_if({type_condition})"
        measures[f"{name}_total_cost"] = sum_amount(
            "total_charge_amount", type_condition
        )
        measures[f"{name}_total_paid"] = sum_amount(
            "total_payment_amount", type_condition
        )
        if name == "inpatient":
            measures["inpatient_days_of_stay"] = "coalesce(sum(days_of_stay), 0)"
    measures |= {
        "total_claim_count": "count(claim_type)",
        "total_cost": sum_amount("total_charge_amount"),
        "total_paid": sum_amount("total_payment_amount"),
        "pde_count": "count_if(claim_type IS NULL)",
        "pde_total_cost": sum_amount("total_cost_amount"),
    }
    return events_df.groupBy(
        *beneficiary_columns, year_of("service_date").alias("year")
    ).agg(*(expr(f"{measure} AS {name}") for name, measure in measures.items()))


def provider_years(claims: DataFrame, *more: Column) -> DataFrame:
    """Aggregate claim counts, costs and exact distinct beneficiaries by provider and year.

    ``more`` supplies additional aggregate expressions. Spark counts distinct values by first
    grouping on them too, which spreads a very large provider over up to one task per beneficiary.
    """
    provider_columns = _existing_columns(
        claims, "provider_key", "provider_id", "provider_type"
    )
    return (
        filter_dated_facts(claims.filter("provider_id IS NOT NULL"))
        .groupBy(*provider_columns, "year")
        .agg(
            count("*").alias("claim_count"),
            total("total_charge_amount").alias("total_charge_amount"),
            total("total_allowed_amount").alias("total_allowed_amount"),
            total("total_payment_amount").alias("total_paid_amount"),
            count_distinct("beneficiary_id").alias("unique_beneficiary_count"),
            *more,
        )
    )


def adherence_columns(days_covered: Column, days_in_year: Column) -> dict[str, Column]:
    """Return ``pdc`` (proportion of days covered) and ``is_adherent``, evaluated before rounding."""
    clamped_days = greatest(lit(0), least(days_covered, days_in_year))
    return {
        "pdc": ratio(clamped_days, days_in_year, 5, 4),
        "is_adherent": days_covered * 100 >= days_in_year * ADHERENCE_THRESHOLD_PERCENT,
    }


def adherence(fills: DataFrame) -> DataFrame:
    """Compute adherence by beneficiary, drug and fill year as days supplied out of 365."""
    beneficiary_columns = _existing_columns(fills, "beneficiary_key", "beneficiary_id")
    return (
        filter_dated_facts(fills)
        .groupBy(*beneficiary_columns, "ndc", "drug_name", "year")
        .agg(
            count("*").alias("pde_count"),
            zero_if_null(F.sum("days_supply")).alias("total_days_supply"),
            F.sum("quantity_dispensed").alias("total_quantity"),
            total("total_cost_amount").alias("total_cost"),
        )
        .withColumns(adherence_columns(col("total_days_supply"), lit(DAYS_PER_YEAR)))
    )
