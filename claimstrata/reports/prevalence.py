"""Chronic condition prevalence by gender and age, with gender gap and age trend summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    when,
)

from claimstrata.functions.measures import percent
from claimstrata.model.access import open_model
from claimstrata.model.star import CONDITIONS
from claimstrata.operators.frames import create_local_frame
from claimstrata.operators.ordering import is_max

# Maps each age group label to its minimum age.
AGE_GROUPS = {
    "Under 65": 0,
    "65–69": 65,
    "70–74": 70,
    "75–79": 75,
    "80–84": 80,
    "85+": 85,
}
UNKNOWN_AGE = "Unknown"
AGE_CONDITIONS = tuple(name for name in CONDITIONS if name != "cancer")


def prevalence(
    beneficiaries: DataFrame,
    group_by: Column | str,
    conditions: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each group's size, condition percentages as ``pct_<name>``, and ``extra_aggs``."""
    size = count("*")
    rates = (
        percent(count_if(f"has_{c}"), size, scale=1).alias(f"pct_{c}")
        for c in conditions
    )
    return beneficiaries.groupBy(group_by).agg(
        *extra_aggs, size.alias("beneficiary_count"), *rates
    )


def age_group(age_col: str) -> Column:
    """Map an age to its age group label. Negative ages (not yet born) map to unknown."""
    cases = [
        when(col(age_col) >= min_age, name) for name, min_age in AGE_GROUPS.items()
    ]
    return coalesce(*reversed(cases), lit(UNKNOWN_AGE))


def by_gender(beneficiaries: DataFrame) -> DataFrame:
    """Compute :func:`prevalence_by_gender` for the given beneficiaries."""
    return prevalence(
        beneficiaries.filter("gender IS NOT NULL"), "gender", list(CONDITIONS)
    )


def by_age_group(beneficiaries: DataFrame) -> DataFrame:
    """Compute :func:`prevalence_by_age_group` for the given beneficiaries."""
    groups = prevalence(
        beneficiaries.filter("age_2008 IS NOT NULL"),
        age_group("age_2008").alias("age_group"),
        AGE_CONDITIONS,
        F.min("age_2008").alias("sort_order"),
    )
    return groups.withColumn(
        "sort_order", row_number().over(Window.orderBy("sort_order"))
    )


def by_known_age_group(beneficiaries: DataFrame) -> DataFrame:
    """Compute :func:`by_age_group`, excluding unknown ages, which cannot be plotted as a trend."""
    return by_age_group(beneficiaries).filter(col("age_group") != UNKNOWN_AGE)


def unpivot_conditions(rates: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot a prevalence table's ``pct_`` columns into rows of ``condition_name`` and ``pct``."""
    values = [
        col(c).alias(c.removeprefix("pct_"))
        for c in rates.columns
        if c.startswith("pct_")
    ]
    return rates.unpivot(list(id_cols), values, "condition_name", "pct")


def _ensure_all_conditions(conditions: Sequence[str], df: DataFrame) -> DataFrame:
    """Return one row per condition, even when there are no patients."""
    names = [(name,) for name in conditions]
    all_conditions = create_local_frame(df.sparkSession, names, "condition_name string")
    return all_conditions.join(df, "condition_name", "left")


def prevalence_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of women and of men who had each of eight conditions in any year."""
    return by_gender(open_model(spark, data_dir).beneficiaries()).orderBy("gender")


def prevalence_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prevalence of seven conditions by age on 1 January 2008, youngest group first."""
    return by_age_group(open_model(spark, data_dir).beneficiaries())


def prevalence_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each condition's gender gap in prevalence, flagging the largest gap and exact parity."""
    rates = unpivot_conditions(
        by_gender(open_model(spark, data_dir).beneficiaries()), "gender"
    )
    pivoted = rates.groupBy("condition_name").agg(
        expr("max(pct) FILTER (WHERE gender = 'Female') AS female_pct"),
        expr("max(pct) FILTER (WHERE gender = 'Male') AS male_pct"),
    )
    gap = F.abs(col("female_pct") - col("male_pct")).cast("decimal(4,1)")
    return _ensure_all_conditions(list(CONDITIONS), pivoted).withColumns(
        {"gap_pp": gap, "is_largest_gap": is_max(gap), "is_parity": gap.eqNullSafe(0)}
    )


def prevalence_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each condition's youngest-to-oldest prevalence change and its peak and lowest groups."""
    groups = by_known_age_group(open_model(spark, data_dir).beneficiaries())
    rates = unpivot_conditions(groups, "age_group", "sort_order")
    youngest_pct, *_, oldest_pct = (
        F.max(when(col("age_group") == name, col("pct"))) for name in AGE_GROUPS
    )
    trends = rates.groupBy("condition_name").agg(
        youngest_pct.alias("youngest_pct"),
        oldest_pct.alias("oldest_pct"),
        (oldest_pct - youngest_pct).cast("decimal(4,1)").alias("rise_pp"),
        F.max("pct").alias("peak_pct"),
        expr("min_by(age_group, struct(-pct, sort_order)) AS peak_group"),
        expr("min_by(age_group, struct(pct, sort_order)) AS low_group"),
    )
    return _ensure_all_conditions(AGE_CONDITIONS, trends).withColumns(
        {
            "is_fastest_rising": is_max(col("rise_pp")),
            "is_highest_overall": is_max(col("peak_pct")),
        }
    )
