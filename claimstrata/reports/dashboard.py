"""Export the analytics dashboard data as JSON files that a web page can load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimstrata.functions.measures import TOTAL_TYPE
from claimstrata.model.access import Model, open_model
from claimstrata.model.catalog import Warehouse, columns_with_type
from claimstrata.model.star import CALENDAR_YEARS
from claimstrata.operators.frames import row_counts, union_all
from claimstrata.reports import prevalence, providers, readmissions
from claimstrata.sources.scratch import scratch_scope
from claimstrata.sources.tables import Partitioning, TableSpec

DASHBOARD = TableSpec(
    "exports",
    "dashboard",
    {**columns_with_type("string", "chart series label"), "point_value": TOTAL_TYPE},
    partition_by=Partitioning("chart"),
    file_format="json",
)


def chart_points(model: Model) -> DataFrame:
    """Return one row per data point, with ``chart``, ``series``, ``label`` and ``point_value``."""
    beneficiaries = model.beneficiaries()
    top_providers = providers.top_providers_by(
        model.provider_years(), "total_reimbursement"
    )
    counts = row_counts(
        {
            "beneficiaries": beneficiaries,
            "claims": model.claims(reused=True),
            "prescription_events": model.fills(),
        }
    )
    age_prevalence = prevalence.unpivot_conditions(
        prevalence.by_known_age_group(beneficiaries), "age_group"
    )
    readmission_rates = readmissions.rates_by_diagnosis(model).filter(
        col("stay_year").isin(*CALENDAR_YEARS)
    )
    charts = {
        "headline": counts.select(lit("count"), "table_name", "row_count"),
        "gender": prevalence.unpivot_conditions(
            prevalence.by_gender(beneficiaries), "gender"
        ),
        "age": age_prevalence.select("condition_name", "age_group", "pct"),
        "providers": top_providers.select(
            "provider_type", "provider_id", "total_reimbursement"
        ),
        "readmission": readmission_rates.selectExpr(
            "dx_code", "string(stay_year)", "readmission_rate_pct"
        ),
    }
    return union_all(
        DASHBOARD.conform(points.select(lit(chart), "*").toDF(*DASHBOARD.columns))
        for chart, points in charts.items()
    )


def dashboard_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the headline counts and four charts, partitioned by chart, and return the rows.

    All charts read from the same warehouse release and replace the previous export atomically,
    so readers always see a consistent snapshot.
    """
    table = Warehouse(spark, warehouse_dir).table(DASHBOARD)
    with scratch_scope():
        table.replace(chart_points(open_model(spark, data_dir, as_released=True)))
    return table.content()
