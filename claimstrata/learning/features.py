"""Patient features derived from the yearly beneficiary summaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstrata.model.access import Model
from claimstrata.model.feeds import BENEFICIARY
from claimstrata.sources.layouts import CONDITION_FLAGS

HEALTH_FLAGS = (*CONDITION_FLAGS, "bene_esrd_ind")
DEFAULT_AGE = 72
MAX_AGE = 125


def build_yearly_health_features(model: Model) -> DataFrame:
    """Return ``age``, 0/1 health flags and their sum (``burden``) per beneficiary and year.

    Missing or out-of-range ages are imputed with ``DEFAULT_AGE``.
    """
    summaries_df = model.silver(
        BENEFICIARY, ["desynpuf_id", "year", "bene_birth_dt", *HEALTH_FLAGS]
    )
    flag_exprs = {flag: f"int({flag} IS TRUE)" for flag in HEALTH_FLAGS}
    age = "year - year(bene_birth_dt)"
    return summaries_df.selectExpr(
        "desynpuf_id AS beneficiary_id",
        "year",
        f"IF({age} BETWEEN 0 AND {MAX_AGE}, {age}, {DEFAULT_AGE}) AS age",
        f"{' + '.join(flag_exprs.values())} AS burden",
        *(f"{expr} AS {flag}" for flag, expr in flag_exprs.items()),
    )


def with_features(df: DataFrame, feature_exprs: Mapping[str, str]) -> DataFrame:
    """Assemble named SQL expressions into a ``features`` vector column, replacing nulls with 0."""
    values = ", ".join(
        f"coalesce(double({expr}), 0D)" for expr in feature_exprs.values()
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({values})")))
