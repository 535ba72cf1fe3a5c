"""Look up claims and fills by date range or patient without a full table scan.

Silver and fact tables are partitioned by service year, and each file is sorted by patient, so date
filters benefit from partition pruning and patient filters from Parquet page skipping.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from claimstrata.model import catalog, star
from claimstrata.model.access import StoredModel
from claimstrata.model.catalog import SERVICE_YEAR, Warehouse
from claimstrata.model.feeds import CLAIM_FEEDS, INPATIENT, PRESCRIPTIONS
from claimstrata.operators.frames import union_all
from claimstrata.plans import gold
from claimstrata.plans.refresh import GOLD_FEEDS, run_initial_build

TOP_ADMITTED_PATIENTS = 10

_PRESCRIPTION_TYPE_SQL = "'prescription'"

# Maps each lookup output column to its source fact column.
_CLAIM_COLUMN_MAP = {
    "record_id": "claim_id",
    "segment": "segment",
    "beneficiary_id": "beneficiary_id",
    "service_date": "service_date",
    "code": "primary_diagnosis_code",
    "amount": "total_payment_amount",
}
_FILL_COLUMN_MAP = _CLAIM_COLUMN_MAP | {
    "record_id": "pde_id",
    "code": "ndc",
    "amount": "total_cost_amount",
}


def _to_lookup_schema(
    rows: DataFrame, layer: str, service_type_sql: str, column_overrides: dict[str, str]
) -> DataFrame:
    """Project to the lookup schema; ``column_overrides`` maps fact columns to input columns."""
    column_map = (
        _FILL_COLUMN_MAP
        if service_type_sql == _PRESCRIPTION_TYPE_SQL
        else _CLAIM_COLUMN_MAP
    )
    source_exprs = column_overrides | (
        {} if "segment" in rows.columns else {"segment": "1S"}
    )
    return rows.selectExpr(
        f"'{layer}' AS layer",
        f"{service_type_sql} AS service_type",
        *(
            f"{source_exprs.get(source, source)} AS {name}"
            for name, source in column_map.items()
        ),
        SERVICE_YEAR,
    )


def _read_services(warehouse: Warehouse) -> DataFrame:
    """Union silver and gold claims and fills in the lookup schema, keeping the partition column."""
    model = StoredModel(warehouse)
    fills = warehouse.silver(PRESCRIPTIONS).read()
    claims = (
        _to_lookup_schema(
            warehouse.silver(feed).read(),
            "silver",
            f"'{name}'",
            star.CLAIM_SOURCES[name],
        )
        for name, feed in CLAIM_FEEDS.items()
    )
    return union_all(
        [
            *claims,
            _to_lookup_schema(
                fills, "silver", _PRESCRIPTION_TYPE_SQL, star.FILL_SOURCES
            ),
            _to_lookup_schema(model.attributed_claims(), "gold", "claim_type", {}),
            _to_lookup_schema(model.fills(), "gold", _PRESCRIPTION_TYPE_SQL, {}),
        ]
    )


def services_between(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Return the silver and fact rows with a service date in the given inclusive range."""
    years = set(range(start_date.year, end_date.year + 1))
    partition_col = col(SERVICE_YEAR)
    exceeds_calendar = lit(not years.issubset(star.CALENDAR_YEARS))
    return (
        _read_services(warehouse)
        .filter(
            partition_col.between(start_date.year, end_date.year)
            | (partition_col.isNull() & exceeds_calendar)
        )
        .filter(col("service_date").between(start_date, end_date))
        .drop(SERVICE_YEAR)
    )


def services_for_patients(warehouse: Warehouse, patients: Collection[str]) -> DataFrame:
    """Return the silver and fact rows for these exact patient IDs, including undated rows."""
    return (
        _read_services(warehouse)
        .filter(col("beneficiary_id").isin(*patients))
        .drop(SERVICE_YEAR)
    )


def service_lookup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    period: tuple[date, date] = (date(2009, 1, 1), date(2009, 12, 31)),
    patients: Collection[str] | None = None,
) -> DataFrame:
    """Build silver and facts, then query by period and by patients (default: the most admitted)."""
    warehouse = Warehouse(spark, warehouse_dir)
    tables = [*gold.GOLD_DEPENDENCIES[catalog.FCT_CLAIMS], *catalog.FACTS]
    run_initial_build(warehouse, data_dir, GOLD_FEEDS, tables)
    if patients is None:
        admission_counts = (
            warehouse.silver(INPATIENT).read().groupBy("desynpuf_id").count()
        )
        top_patients = admission_counts.orderBy(desc("count"), "desynpuf_id").take(
            TOP_ADMITTED_PATIENTS
        )
        patients = [row.desynpuf_id for row in top_patients]
    results = {
        "period": services_between(warehouse, *period),
        "patient": services_for_patients(warehouse, patients),
    }
    return union_all(
        rows.selectExpr(f"'{name}' AS lookup", "*") for name, rows in results.items()
    )
