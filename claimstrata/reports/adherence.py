"""Medication adherence reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, least, unix_date

from claimstrata.functions.measures import percent, ratio, total
from claimstrata.model.access import open_model
from claimstrata.model.rollups import adherence_columns
from claimstrata.model.star import CALENDAR_YEARS


def adherence_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adherence rate and mean proportion of days covered (PDC) per drug and year."""
    patient_count = count("*")
    adherent_count = count_if("is_adherent")
    return (
        open_model(spark, data_dir)
        .adherence()
        .groupBy("ndc", "year")
        .agg(
            patient_count.alias("patient_count"),
            adherent_count.alias("adherent_count"),
            percent(adherent_count, patient_count).alias("adherent_pct"),
            ratio(F.sum("pdc"), patient_count, 5, 4).alias("avg_pdc"),
            F.sum("pde_count").alias("fill_count"),
            total("total_cost").alias("total_cost"),
        )
    )


def coverage_intervals(fills: DataFrame) -> DataFrame:
    """Return each fill date's ``[start, end)`` coverage in epoch days, shifted for early refills.

    Coverage starts on the fill date or when the previous supply runs out, whichever is later. In
    closed form, it ends at the cumulative supply plus the running maximum of fill day minus prior
    supply, so two window aggregates replace a loop. Fills are summed per day first, so a window
    holds at most one row per calendar day.
    """
    daily_supply = (
        fills.filter("service_date IS NOT NULL AND days_supply > 0")
        .groupBy("beneficiary_id", "ndc", unix_date("service_date").alias("day"))
        .agg(F.sum("days_supply").alias("supply"))
    )
    patient_drug_window = Window.partitionBy("beneficiary_id", "ndc").orderBy("day")
    running_window = patient_drug_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start_offset = col("day") - (col("supplied") - col("supply"))
    return (
        daily_supply.withColumn("supplied", F.sum("supply").over(running_window))
        .withColumn("end", col("supplied") + F.max(start_offset).over(running_window))
        .selectExpr("beneficiary_id", "ndc", "end - supply AS start", "end")
    )


def adherence_covered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adherence from covered calendar days, carrying supply forward across years."""
    year_bounds = ", ".join(
        f"struct({year}S, unix_date(DATE '{year}-01-01'), unix_date(DATE '{year + 1}-01-01'))"
        for year in CALENDAR_YEARS
    )
    return (
        coverage_intervals(open_model(spark, data_dir).fills())
        .selectExpr("*", f"inline(array({year_bounds})) AS (year, new_year, next_year)")
        .withColumn("days", least("end", "next_year") - greatest("start", "new_year"))
        .filter("days > 0")
        .groupBy(
            "beneficiary_id", "ndc", "year", expr("next_year - new_year AS year_days")
        )
        .agg(F.sum("days").cast("int").alias("covered_days"))
        .withColumns(adherence_columns(col("covered_days"), col("year_days")))
        .drop("year_days")
    )
