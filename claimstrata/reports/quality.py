"""Data quality reports on raw and cleaned data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, md5

from claimstrata.functions import hashing
from claimstrata.functions.measures import percent
from claimstrata.functions.parsing import FieldType, verbatim
from claimstrata.model import feeds, star
from claimstrata.model.access import Model, open_model
from claimstrata.model.cleaning import REASON, SOURCE, has_key
from claimstrata.model.feeds import BENEFICIARY, FEEDS, Feed
from claimstrata.operators.frames import row_counts, create_local_frame, union_all
from claimstrata.operators.profiles import profile_columns
from claimstrata.sources.layouts import STAGING_LAYOUTS, columns_of

# Raw columns required by the silver or gold layer.
REQUIRED_COLUMNS = (
    "desynpuf_id",
    "clm_id",
    "pde_id",
    "segment",
    "prod_srvc_id",
    "srvc_dt",
)

# Maximum string column lengths declared by relational consumers of the gold tables.
DECLARED_LENGTHS = {
    "dim_beneficiary": {"beneficiary_id": 20, "state_code": 2, "county_code": 3},
    "dim_provider": {"provider_id": 50},
    "dim_diagnosis": {"icd9_code": 10},
    "fct_claims": {
        "primary_diagnosis_code": 10,
        "secondary_diagnosis_code": 10,
        "procedure_code_1": 10,
        "procedure_code_2": 10,
    },
}

DATE_ORDER_CHECKS = {
    **{feed: [feed.rule] for feed in FEEDS if feed is not feeds.PRESCRIPTIONS},
    feeds.INPATIENT: [
        feeds.INPATIENT.rule,
        feeds.ends_before_start("nch_bene_dschrg_dt", "clm_admsn_dt"),
    ],
}


def _staging_name(feed: Feed) -> str:
    """Return a SQL expression for a raw row's staging table name."""
    name_expr = f"concat('{feed.name}_', year)" if feed.yearly else f"'{feed.name}'"
    return f"{name_expr} AS table_name"


def row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's serialized text and its change-detection hash."""
    model = open_model(spark, data_dir)
    serialized_rows = union_all(
        model.staged(feed).selectExpr(
            _staging_name(feed), f"{hashing.serialize_row(feed.hashed)} AS row_text"
        )
        for feed in FEEDS
    )
    return serialized_rows.withColumn("row_hash", md5("row_text"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each source's raw rows rejected by each rule."""
    model = open_model(spark, data_dir)
    staged_counts = row_counts(
        {feed.source_label: model.staged(feed) for feed in FEEDS}
    )
    return (
        union_all(model.quarantine(feed, [SOURCE]) for feed in FEEDS)
        .groupBy(
            col(SOURCE).alias("source_table"), col(REASON).alias("rejection_reason")
        )
        .agg(count("*").alias("rejected_rows"))
        .join(staged_counts.toDF("source_table", "staged_rows"), "source_table")
        .withColumn("rejected_pct", percent("rejected_rows", "staged_rows"))
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate staging keys with their row counts and distinct version counts.

    Versions are compared by hash to avoid shuffling wide rows.
    """
    model = open_model(spark, data_dir)
    hashed_rows = union_all(
        model.staged(feed)
        .filter(has_key(feed))
        .selectExpr(
            _staging_name(feed),
            f"{feed.key[0]} AS record_id",
            f"{feed.typed('segment') if 'segment' in feed.key else '1S'} AS segment",
            f"unhex({hashing.fingerprint(feed.layout)}) AS content",
        )
        for feed in FEEDS
        if feed.key
    )
    return (
        hashed_rows.groupBy("table_name", "record_id", "segment")
        .agg(count("*").alias("copies"), count_distinct("content").alias("versions"))
        .filter("copies > 1")
    )


def dq_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks and missing required values for every staging column."""
    model = open_model(spark, data_dir)
    tables = {name: model.staging(name) for name in STAGING_LAYOUTS}
    required_values = {
        name: tables[name].selectExpr(
            *(
                f"string({layout[c].typed(c)}) AS {c}"
                for c in REQUIRED_COLUMNS
                if c in layout
            )
        )
        for name, layout in STAGING_LAYOUTS.items()
    }
    missing_metrics = {
        "null_count": "int(value IS NULL)",
        "blank_count": "int(trim(value) = '')",
    }
    profile = profile_columns(tables, {"row_count": "1", **missing_metrics})
    violations = profile_columns(required_values, {"violations": "int(value IS NULL)"})
    return profile.join(violations, ["table_name", "column_name"], "left").selectExpr(
        *profile.columns,
        "violations IS NOT NULL AS is_required",
        "coalesce(violations, 0) AS violation_count",
    )


def _find_cast_losses(model: Model, field_type: FieldType) -> DataFrame:
    """Return staged ``field_type`` values that fail to cast, with the reason in ``problem``."""
    problem_expr = f"""CASE WHEN value IS NULL OR value = '0.00' OR trim(value) = '' THEN NULL
                       WHEN {field_type.unreadable("value")} THEN 'unreadable'
                       WHEN {field_type.typed("value")} IS NULL THEN 'oversized' END"""
    cast_losses = []
    for name, layout in STAGING_LAYOUTS.items():
        if columns := columns_of(layout, field_type):
            explode_expr = f"posexplode(array({', '.join(columns)})) AS (place, value)"
            cast_losses.append(
                model.staging(name)
                .selectExpr(explode_expr)
                .filter(f"{problem_expr} IS NOT NULL")
                .selectExpr(
                    f"'{name}' AS table_name",
                    f"array({', '.join(map(repr, columns))})[place] AS column_name",
                    "trim(value) AS bad_value",
                    f"{problem_expr} AS problem",
                )
            )
    return union_all(cast_losses)


def dq_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw dates and numbers that casting would silently convert to null or zero."""
    model = open_model(spark, data_dir)
    field_types = dict.fromkeys(
        t for layout in STAGING_LAYOUTS.values() for t in layout.values()
    )
    cast_losses = union_all(
        _find_cast_losses(model, t) for t in field_types if t.unreadable
    )
    return cast_losses.groupBy(*cast_losses.columns).agg(count("*").alias("row_count"))


def dq_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count date ranges that end before they start, in both staging and silver.

    Cleaning does not reject a discharge before admission, so silver may still fail that check.
    """
    model = open_model(spark, data_dir)
    results, check_keys = [], []
    for feed, rules in DATE_ORDER_CHECKS.items():
        checks = {rule.breached(feed.raw_name): rule for rule in rules}
        check_keys += [(feed.name, name) for name in checks]
        date_columns = [column for rule in rules for column in rule.columns]
        for layer, df, column_expr in (
            ("staged", model.staged(feed), feed.typed),
            ("silver", model.silver(feed, date_columns), verbatim),
        ):
            pairs = (
                f"'{name}', {rule.breached(column_expr)}"
                for name, rule in checks.items()
            )
            stack_expr = (
                f"stack({len(checks)}, {', '.join(pairs)}) AS (check_name, {layer})"
            )
            results.append(df.selectExpr(f"'{feed.name}' AS table_name", stack_expr))
    all_checks = create_local_frame(
        spark, check_keys, "table_name string, check_name string"
    )
    return (
        union_all([all_checks, *results])
        .groupBy("table_name", "check_name")
        .agg(
            count("staged").alias("staged_checked"),
            count_if("staged").alias("staged_violations"),
            count("silver").alias("silver_checked"),
            count_if("silver").alias("silver_violations"),
        )
    )


def dq_decode_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver summaries by decoded sex and race; null means a missing or unknown code."""
    decoded = open_model(spark, data_dir).silver(BENEFICIARY, ["bene_sex", "bene_race"])
    return decoded.groupBy(*decoded.columns).agg(count("*").alias("row_count"))


def dq_declared_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold values over their declared length, checking state and county before truncation."""
    model = open_model(spark, data_dir)
    locations = model.silver(
        BENEFICIARY, ["desynpuf_id", "year", "sp_state_code", "bene_county_cd"]
    )
    claim_columns = [*star.PROVIDER_COLUMNS, *DECLARED_LENGTHS["fct_claims"]]
    tables = {
        "fct_claims": model.claims(claim_columns, reused=True),
        "dim_provider": model.providers(),
        "dim_diagnosis": model.diagnoses(),
        "dim_beneficiary": locations.groupBy(
            col("desynpuf_id").alias("beneficiary_id")
        ).agg(
            expr("string(max_by(sp_state_code, year)) AS state_code"),
            expr("string(max_by(bene_county_cd, year)) AS county_code"),
        ),
    }
    declared, lengths = [], []
    for name, limits in DECLARED_LENGTHS.items():
        declared += [(name, column, limit) for column, limit in limits.items()]
        args = (
            f"'{column}', {limit}, length({column})" for column, limit in limits.items()
        )
        stack_expr = f"stack({len(limits)}, {', '.join(args)}) AS (column_name, max_length, length)"
        lengths.append(tables[name].selectExpr(f"'{name}' AS table_name", stack_expr))
    all_limits = create_local_frame(
        spark, declared, "table_name string, column_name string, max_length int"
    )
    return (
        union_all([all_limits, *lengths])
        .groupBy("table_name", "column_name", "max_length")
        .agg(
            count("length").alias("checked_rows"),
            expr("count_if(length > max_length) AS too_long_rows"),
            F.max("length").alias("longest"),
        )
    )
