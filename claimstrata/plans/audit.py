"""Validate newly written rows against their table's declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimstrata.model.catalog import Warehouse
from claimstrata.operators.constraints import ConstraintReport, check_constraints
from claimstrata.sources.tables import TableSpec


def audit(warehouse: Warehouse, spec: TableSpec, rows: DataFrame) -> ConstraintReport:
    """Validate unique, not-null, check and foreign key constraints; raise on any violation."""
    unique_keys = [spec.key, *([(spec.surrogate,)] if spec.surrogate else [])]
    report = check_constraints(
        rows,
        unique=unique_keys,
        required=[*spec.required, *(name for key in unique_keys for name in key)],
        forbidden=spec.forbidden,
        references={
            column: warehouse.table(dimension).read().select(dimension.surrogate)
            for column, dimension in spec.references.items()
        },
    )
    return report.enforce(spec.full_name)
