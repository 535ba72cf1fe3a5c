"""Table definitions and storage locations for the warehouse."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import SparkSession

from claimstrata.functions.measures import AMOUNT_TYPE, TOTAL_TYPE
from claimstrata.model.cleaning import FINGERPRINT, REASON, ROW_HASH, SOURCE
from claimstrata.model.feeds import FEEDS, SERVICE_DATES, Feed
from claimstrata.model.star import CALENDAR_YEARS, CLAIM_KEY
from claimstrata.sources.layouts import STAGING_LAYOUTS
from claimstrata.sources.location import Location
from claimstrata.sources.scratch import ScratchFolder
from claimstrata.sources.tables import Partitioning, Table, TableSpec

ENCOUNTER_ID = "encounter_id"
SERVICE_YEAR = "service_year"


def columns_with_type(sql_type: str, names: str) -> dict[str, str]:
    """Map each space-separated column name to the given SQL type."""
    return dict.fromkeys(names.split(), sql_type)


def _partition_by_year(year_expr: str, sort_by: str, spec: TableSpec) -> TableSpec:
    """Return the spec partitioned by calendar year, with each file sorted by one column.

    Years outside the calendar share the null partition, so bad dates cannot inflate the file count.
    """
    in_calendar = f"{year_expr} BETWEEN {CALENDAR_YEARS[0]} AND {CALENDAR_YEARS[-1]}"
    return replace(
        spec,
        extra_columns={**spec.extra_columns, SERVICE_YEAR: "smallint"},
        partition_by=Partitioning(
            SERVICE_YEAR, f"IF({in_calendar}, {year_expr}, NULL)"
        ),
        sort_by=(sort_by,),
    )


STAGING = {
    name: TableSpec(
        "staging", name, dict.fromkeys(layout, "string"), {"_source_path": "string"}
    )
    for name, layout in STAGING_LAYOUTS.items()
}


def _cleaned_columns(feed: Feed) -> dict[str, str]:
    generated_id = {} if feed.key else {ENCOUNTER_ID: "bigint"}
    return {**generated_id, **feed.columns, ROW_HASH: "string"}


# _first_delivery is the delivery that inserted the key; _delivery supplied the current values.
SILVER = {
    feed: TableSpec(
        "silver",
        feed.name,
        _cleaned_columns(feed),
        columns_with_type("int", "_first_delivery _delivery")
        | ({} if feed.key else {FINGERPRINT: "string"}),
        stamps=("_loaded_at",),
        key=feed.key or (ENCOUNTER_ID,),
        required=(*(feed.required or [ENCOUNTER_ID]), ROW_HASH),
        forbidden=(feed.rule.breached(),),
    )
    for feed in FEEDS
}
SILVER |= {
    f: _partition_by_year(f"year({date_col})", "desynpuf_id", SILVER[f])
    for f, date_col in SERVICE_DATES.items()
}

QUARANTINE = {
    feed: TableSpec(
        "quarantine",
        feed.name,
        {**_cleaned_columns(feed), REASON: "string", SOURCE: "string"},
        {FINGERPRINT: "string", "_delivery": "int", "_recovered_at": "timestamp"},
        stamps=("_loaded_at", "_rejected_at"),
        key=(FINGERPRINT,),
    )
    for feed in FEEDS
}

DIM_TIME = TableSpec(
    "gold",
    "dim_time",
    {
        "time_key": "int",
        "full_date": "date",
        **columns_with_type("smallint", "year month quarter day_of_week week_of_year"),
    },
    stamps=("created_at",),
    key=("full_date",),
    surrogate="time_key",
    required=("year", "month", "quarter"),
)

DIM_BENEFICIARY = TableSpec(
    "gold",
    "dim_beneficiary",
    {
        "beneficiary_key": "bigint",
        "beneficiary_id": "string",
        "date_of_birth": "date",
        "age_2008": "smallint",
        **columns_with_type("string", "gender race state_code county_code"),
        **columns_with_type(
            "boolean", "has_diabetes has_heart_failure has_copd has_ami has_stroke"
        ),
        **columns_with_type(
            "boolean", "has_cancer has_hypertension has_hyperlipidemia"
        ),
        **columns_with_type("boolean", "has_depression has_ckd"),
        "chronic_condition_count": "smallint",
    },
    {"condition_count": "int"},
    stamps=("created_at", "updated_at"),
    key=("beneficiary_id",),
    surrogate="beneficiary_key",
)

DIM_PROVIDER = TableSpec(
    "gold",
    "dim_provider",
    {
        "provider_key": "bigint",
        **columns_with_type("string", "provider_id provider_type state_code"),
    },
    stamps=("created_at",),
    key=("provider_id",),
    surrogate="provider_key",
)

DIM_DIAGNOSIS = TableSpec(
    "gold",
    "dim_diagnosis",
    {
        "diagnosis_key": "bigint",
        **columns_with_type("string", "icd9_code description category"),
    },
    stamps=("created_at",),
    key=("icd9_code",),
    surrogate="diagnosis_key",
)

FCT_CLAIMS = TableSpec(
    "gold",
    "fct_claims",
    {
        **columns_with_type("bigint", "claim_key beneficiary_key provider_key"),
        "service_date_key": "int",
        **columns_with_type("string", "beneficiary_id provider_id claim_id"),
        "segment": "smallint",
        "claim_type": "string",
        **columns_with_type("date", "service_date claim_from_date claim_thru_date"),
        **columns_with_type(
            "string", "primary_diagnosis_code secondary_diagnosis_code"
        ),
        **columns_with_type("string", "procedure_code_1 procedure_code_2"),
        "days_of_stay": "smallint",
        "quantity_dispensed": "decimal(8,2)",
        **columns_with_type(
            AMOUNT_TYPE, "total_charge_amount total_allowed_amount total_payment_amount"
        ),
        "beneficiary_responsibility": TOTAL_TYPE,
    },
    columns_with_type("string", "provider_type billing_provider_id"),
    stamps=("loaded_at",),
    key=CLAIM_KEY,
    surrogate="claim_key",
    required=("beneficiary_key",),
    references={
        "beneficiary_key": DIM_BENEFICIARY,
        "provider_key": DIM_PROVIDER,
        "service_date_key": DIM_TIME,
    },
)

FCT_PRESCRIPTION_EVENTS = TableSpec(
    "gold",
    "fct_prescription_events",
    {
        **columns_with_type("bigint", "pde_key beneficiary_key"),
        "service_date_key": "int",
        **columns_with_type("string", "beneficiary_id pde_id ndc drug_name"),
        **columns_with_type("date", "service_date fill_date"),
        "quantity_dispensed": "decimal(8,2)",
        "days_supply": "smallint",
        **columns_with_type(AMOUNT_TYPE, "total_cost_amount patient_cost_amount"),
    },
    stamps=("loaded_at",),
    key=("pde_id",),
    surrogate="pde_key",
    required=("beneficiary_key", "ndc"),
    references={"beneficiary_key": DIM_BENEFICIARY, "service_date_key": DIM_TIME},
)


def _claim_measure_columns(claim_type: str) -> dict[str, str]:
    amount_columns = columns_with_type(
        TOTAL_TYPE, f"{claim_type}_total_cost {claim_type}_total_paid"
    )
    return {f"{claim_type}_claim_count": "bigint", **amount_columns}


AGG_BENEFICIARY_YEAR = TableSpec(
    "gold",
    "agg_beneficiary_year",
    {
        "beneficiary_id": "string",
        "year": "smallint",
        **_claim_measure_columns("inpatient"),
        "inpatient_days_of_stay": "bigint",
        **_claim_measure_columns("outpatient"),
        **_claim_measure_columns("carrier"),
        "total_claim_count": "bigint",
        **columns_with_type(TOTAL_TYPE, "total_cost total_paid"),
        "pde_count": "bigint",
        "pde_total_cost": TOTAL_TYPE,
    },
    {"beneficiary_key": "bigint"},
    stamps=("created_at",),
    key=("beneficiary_key", "year"),
    references={"beneficiary_key": DIM_BENEFICIARY},
)

AGG_PROVIDER_YEAR = TableSpec(
    "gold",
    "agg_provider_year",
    {
        "provider_id": "string",
        "year": "smallint",
        "claim_count": "bigint",
        **columns_with_type(
            TOTAL_TYPE, "total_charge_amount total_allowed_amount total_paid_amount"
        ),
        "unique_beneficiary_count": "bigint",
    },
    {"provider_key": "bigint", "provider_type": "string"},
    stamps=("created_at",),
    key=("provider_key", "year"),
    references={"provider_key": DIM_PROVIDER},
)

AGG_MEDICATION_ADHERENCE = TableSpec(
    "gold",
    "agg_medication_adherence",
    {
        **columns_with_type("string", "beneficiary_id ndc drug_name"),
        "year": "smallint",
        **columns_with_type("bigint", "pde_count total_days_supply"),
        "total_quantity": TOTAL_TYPE,
        "pdc": "decimal(5,4)",
        "is_adherent": "boolean",
        "total_cost": TOTAL_TYPE,
    },
    {"beneficiary_key": "bigint"},
    stamps=("created_at",),
    key=("beneficiary_key", "ndc", "year"),
    forbidden=("pdc NOT BETWEEN 0 AND 1",),
    references={"beneficiary_key": DIM_BENEFICIARY},
)

FCT_CLAIMS = _partition_by_year("year(service_date)", "beneficiary_id", FCT_CLAIMS)
FCT_PRESCRIPTION_EVENTS = _partition_by_year(
    "year(service_date)", "beneficiary_id", FCT_PRESCRIPTION_EVENTS
)
AGG_BENEFICIARY_YEAR = _partition_by_year(
    "year", "beneficiary_id", AGG_BENEFICIARY_YEAR
)
AGG_PROVIDER_YEAR = _partition_by_year("year", "provider_id", AGG_PROVIDER_YEAR)
AGG_MEDICATION_ADHERENCE = _partition_by_year(
    "year", "beneficiary_id", AGG_MEDICATION_ADHERENCE
)

DIMENSIONS = (DIM_TIME, DIM_BENEFICIARY, DIM_PROVIDER, DIM_DIAGNOSIS)
FACTS = (FCT_CLAIMS, FCT_PRESCRIPTION_EVENTS)
AGGREGATES = (AGG_BENEFICIARY_YEAR, AGG_PROVIDER_YEAR, AGG_MEDICATION_ADHERENCE)
GOLD = (*DIMENSIONS, *FACTS, *AGGREGATES)
BUILT_TABLES = (*SILVER.values(), *QUARANTINE.values(), *GOLD)


class Warehouse:
    """Provides access to the tables under one root directory.

    Without a root, the warehouse uses a temporary directory under ``spark.checkpoint.dir`` that
    exists for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root) if root else ScratchFolder(spark)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for a spec, whether or not it has been written yet."""
        return Table(self.root, spec)

    def staging(self, name: str) -> Table:
        """Return the named staging table, whose columns are all strings."""
        return self.table(STAGING[name])

    def silver(self, feed: Feed) -> Table:
        """Return the silver table that stores a feed's valid rows."""
        return self.table(SILVER[feed])

    def quarantine(self, feed: Feed) -> Table:
        """Return the quarantine table that stores a feed's rejected rows."""
        return self.table(QUARANTINE[feed])

    def release(self) -> None:
        """Atomically publish the current versions of the gold tables to readers.

        A release records the version of every built table, so it also identifies the silver rows
        that gold was built from.
        """
        versions = {spec.full_name: self.table(spec).version() for spec in BUILT_TABLES}
        (self._releases / str(self._last_release() + 1)).publish_text(
            json.dumps(versions)
        )

    def released(self) -> dict[TableSpec, int]:
        """Return each built table's version in the latest release, or 0 (empty) if unreleased."""
        last_release = self._last_release()
        versions = (
            json.loads((self._releases / str(last_release)).read_text())
            if last_release
            else {}
        )
        return {spec: versions.get(spec.full_name, 0) for spec in BUILT_TABLES}

    def unused_paths(self) -> list[str]:
        """List the directories that readers and refreshes no longer need, for a retention job."""
        pinned_versions = [self.table(spec).snapshot().sources for spec in GOLD]
        pinned_versions.append(
            {spec.full_name: version for spec, version in self.released().items()}
        )
        return [
            path
            for spec in (*STAGING.values(), *BUILT_TABLES)
            for path in self.table(spec).unused_paths(
                versions.get(spec.full_name, 0) for versions in pinned_versions
            )
        ]

    @property
    def _releases(self) -> Location:
        return self.root / "control" / "releases"

    def _last_release(self) -> int:
        return max(map(int, filter(str.isdigit, self._releases.names())), default=0)
