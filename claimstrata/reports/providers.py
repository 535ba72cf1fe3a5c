"""Provider rankings and patient counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    when,
)

from claimstrata.functions.measures import total
from claimstrata.model import rollups, star
from claimstrata.model.access import open_model
from claimstrata.model.feeds import CLAIM_FEEDS
from claimstrata.operators.ordering import top_k

TOP_PROVIDERS = 10


def top_providers_by(
    provider_years: DataFrame, measure: str, k: int = TOP_PROVIDERS
) -> DataFrame:
    """Return the top ``k`` providers by a measure summed over years, breaking ties by lowest ID."""
    totals = provider_years.groupBy("provider_id", "provider_type").agg(
        F.sum("unique_beneficiary_count").alias("unique_patients"),
        F.sum("claim_count").alias("total_claims"),
        total("total_paid_amount").alias("total_reimbursement"),
    )
    return top_k(totals, [desc(measure), "provider_id"], k)


def top_providers_by_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten providers by patient count, counting each patient once per year seen."""
    return top_providers_by(
        open_model(spark, data_dir).provider_years(), "unique_patients"
    )


def top_providers_by_reimbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten providers by total reimbursement."""
    return top_providers_by(
        open_model(spark, data_dir).provider_years(), "total_reimbursement"
    )


def top_providers_by_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten providers by claim count, including undated claims."""
    claims = (
        open_model(spark, data_dir)
        .attributed_claims()
        .filter("provider_id IS NOT NULL")
    )
    claim_counts = claims.groupBy("provider_id").agg(count("*").alias("claim_count"))
    return top_k(claim_counts, [desc("claim_count"), "provider_id"], TOP_PROVIDERS)


def provider_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's distinct patient count with the summed yearly counts reports use."""
    claims = open_model(spark, data_dir).attributed_claims(["service_date"])
    return (
        rollups.filter_dated_facts(claims.filter("provider_id IS NOT NULL"))
        .groupBy("provider_id", "provider_type", "beneficiary_id")
        .agg(count_distinct("year").alias("years"))
        .groupBy("provider_id", "provider_type")
        .agg(
            count("*").alias("distinct_patients"),
            F.sum("years").alias("patient_years"),
            count_if(col("years") > 1).alias("returning_patients"),
        )
    )


def agg_provider_year_all_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims by provider and year, including those billed under another provider type.

    Claims are aggregated before the dimension join to avoid skew from high-volume providers.
    The provider type is not yet known then, so other-type claims are counted for every type.
    """
    model = open_model(spark, data_dir)
    claims = model.claims(
        [*star.PROVIDER_COLUMNS, *rollups.PROVIDER_YEAR_INPUT], reused=True
    )
    yearly_totals = rollups.provider_years(
        claims.withColumnRenamed("billing_provider_id", "provider_id"),
        *(
            count_if(col("claim_type") != name).alias(f"not_{name}")
            for name in CLAIM_FEEDS
        ),
    )
    other_counts = (
        when(col("provider_type") == n, col(f"not_{n}")) for n in CLAIM_FEEDS
    )
    return yearly_totals.join(model.providers(), "provider_id").select(
        "provider_id",
        "provider_type",
        *(name for name in yearly_totals.columns[1:] if not name.startswith("not_")),
        coalesce(*other_counts).alias("other_type_claim_count"),
    )
