"""Approximate aggregates from fixed-size sketches, for when exact results need a costly shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    xxhash64,
)

from claimstrata.functions.measures import year_of
from claimstrata.model import rollups
from claimstrata.model.access import open_model
from claimstrata.model.catalog import Warehouse
from claimstrata.model.feeds import PRESCRIPTIONS
from claimstrata.sources.tables import TableSpec

# 2**14 registers give a standard error of 0.8%; small providers use a sparse, near-exact form.
PATIENT_SKETCH_BITS = 14
# A KLL sketch of size k is exact for up to k claims. Above that, this size gives a rank error under
# 0.02% with 99% confidence, a fifth of the report's tolerance.
PERCENTILE_SKETCH_SIZE = 2**14
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The frequent-items sketch's error is under 0.04% of the fills, so a 0.4% threshold always keeps
# drugs with a 0.5% share and excludes those with 0.3%. At most 1 / 0.3% drugs can pass it.
MAX_TRACKED_DRUGS = 10_000
DRUG_SHARE_THRESHOLD = 0.004
MAX_LISTED_DRUGS = 334
# Per-task sketches are first merged into this many buckets, so no single task merges them all.
MERGE_BUCKETS = 256

PROVIDER_PATIENT_SKETCHES = TableSpec(
    "sketches",
    "provider_patients",
    {
        "provider_id": "string",
        "year": "smallint",
        "claim_count": "bigint",
        "patients": "binary",
    },
)


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % MERGE_BUCKETS)


def approx_provider_patients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients per provider, by year and over ``all`` years, with HyperLogLog.

    Summing yearly counts would double-count patients, so the stored sketches are merged instead.
    """
    claims = open_model(spark, data_dir).attributed_claims(["service_date"])
    table = Warehouse(spark, warehouse_dir).table(PROVIDER_PATIENT_SKETCHES)
    # Hash the id first because the sketch ignores empty strings.
    patient_sketch = hll_sketch_agg(xxhash64("beneficiary_id"), PATIENT_SKETCH_BITS)
    table.replace(
        rollups.filter_dated_facts(claims.filter("provider_id IS NOT NULL"))
        .groupBy("provider_id", "year")
        .agg(count("*").alias("claim_count"), patient_sketch.alias("patients"))
    )
    return (
        table.read()
        .withColumn("period_name", explode(expr("array(string(year), 'all')")))
        .groupBy("provider_id", "period_name")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def approx_payment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 claim payments per claim type and year, within 0.1% rank error."""
    claims = open_model(spark, data_dir).claims(
        ["service_date", "total_payment_amount"]
    )
    cents = (col("total_payment_amount") * 100).cast("long")

    def estimate_quantile(rank: float) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast(
            "decimal(20,0)"
        )
        return (quantile_cents / 100).cast(
            claims.schema["total_payment_amount"].dataType
        )

    return (
        _with_merge_bucket(rollups.filter_dated_facts(claims))
        .groupBy("claim_type", "year", "lane")
        .agg(
            count("*").alias("claim_count"),
            kll_sketch_agg_bigint(cents, PERCENTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("claim_type", "year")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            kll_merge_agg_bigint("sketch", PERCENTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumns(
            {name: estimate_quantile(rank) for name, rank in PERCENTILES.items()}
        )
        .drop("sketch")
    )


def approx_frequent_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's top drugs: all with at least 0.5% of fills, and none under 0.3%."""
    fills = (
        open_model(spark, data_dir).silver(PRESCRIPTIONS, ["ndc", "srvc_dt"]).dropna()
    )
    return (
        _with_merge_bucket(fills)
        .groupBy(year_of("srvc_dt").alias("year"), "lane")
        .agg(
            count("*").alias("fills"),
            expr(f"approx_top_k_accumulate(ndc, {MAX_TRACKED_DRUGS}) AS sketch"),
        )
        .groupBy("year")
        .agg(
            F.sum("fills").alias("year_fills"),
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch), {MAX_LISTED_DRUGS}) AS drugs"
            ),
        )
        .selectExpr("year", "inline(drugs) AS (ndc, approx_fills)", "year_fills")
        .filter(col("approx_fills") >= col("year_fills") * DRUG_SHARE_THRESHOLD)
    )
