"""Year-over-year changes in patient demographics and residence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lag, lead, struct

from claimstrata.model.access import open_model
from claimstrata.model.feeds import BENEFICIARY
from claimstrata.model.star import DEMOGRAPHICS


def beneficiary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one SCD Type 2 version per patient and run of consecutive years with equal demographics.

    Silver has one row per patient and year, so every window partition is small.
    """
    columns = ["desynpuf_id", "year", *DEMOGRAPHICS]
    summaries = open_model(spark, data_dir).silver(BENEFICIARY, columns)
    window = Window.partitionBy("desynpuf_id").orderBy("year")
    values = struct(*DEMOGRAPHICS)
    year = col("year")
    same_version = (lag(values).over(window) == values) & (
        lag(year).over(window) == year - 1
    )
    return (
        summaries.withColumns(
            {
                "is_new": ~same_version.eqNullSafe(True),
                "is_last": lead(year).over(window).isNull(),
            }
        )
        .withColumn("version_no", count_if("is_new").over(window).cast("int"))
        .groupBy("desynpuf_id", "version_no", *DEMOGRAPHICS)
        .agg(
            F.min(year).alias("from_year"),
            F.max(year).alias("thru_year"),
            bool_or("is_last").alias("is_latest"),
        )
        .select(
            "desynpuf_id",
            "version_no",
            "from_year",
            "thru_year",
            *DEMOGRAPHICS,
            "is_latest",
        )
    )
