"""Predict the risk of readmission after each hospital discharge."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit

from claimstrata.learning.features import (
    HEALTH_FLAGS,
    DEFAULT_AGE,
    with_features,
    build_yearly_health_features,
)
from claimstrata.model.access import Model, open_model
from claimstrata.model.catalog import Warehouse
from claimstrata.model.feeds import INPATIENT
from claimstrata.operators.joins import lookup_join
from claimstrata.operators.ordering import with_running_totals
from claimstrata.plans.running import write_report
from claimstrata.reports import readmissions
from claimstrata.reports.readmissions import ADMITTED, DISCHARGED
from claimstrata.sources.scratch import materialize

# Both periods end 30 days before year end, so every outcome is observable within that year.
TRAINING_FILTER = f"{DISCHARGED} <= DATE '2009-12-01'"
SCORING_FILTER = f"{DISCHARGED} BETWEEN DATE '2010-01-01' AND DATE '2010-12-01'"
LAST_SUMMARY_YEAR = 2009

# Smoothing prior: a diagnosis needs about this many stays before its rate outweighs the base rate.
DIAGNOSIS_PRIOR_STAYS = 100
REGULARIZATION = 0.02
RISK_DIGITS = 5

_YEARS_OBSERVED = f"(1 + greatest(0, datediff({ADMITTED}, DATE '2008-01-01')) / 365)"
FEATURES = {
    "length of stay": f"log1p(greatest(0, datediff({DISCHARGED}, {ADMITTED})))",
    "is itself a readmission": "int(is_readmission)",
    "earlier stays per year": f"ln(1 + (stay_no - 1) / {_YEARS_OBSERVED})",
    "share of readmissions so far": "readmissions_so_far / (stay_no + 2)",
    "excess rate of the diagnosis": "diagnosis_excess",
    "has no summary": "int(burden IS NULL)",
    "age": f"age - {DEFAULT_AGE}",
    "number of conditions": "burden",
    **{flag: flag for flag in HEALTH_FLAGS},
}


def build_labelled_stays(model: Model) -> DataFrame:
    """Return each stay with its readmission label, running totals and pre-2010 health features."""
    stays_df = readmissions.select_valid_stays(
        model.silver(INPATIENT, readmissions.STAY_COLUMNS)
    )
    label = readmissions.is_followed_by_readmission()
    history_df = with_running_totals(
        readmissions.flag_readmissions(stays_df)
        .withColumn("readmitted", label)
        .drop("next"),
        ["desynpuf_id"],
        readmissions.STAY_ORDER,
        {"stay_no": lit(1), "readmissions_so_far": col("is_readmission").cast("int")},
    )
    health_df = (
        build_yearly_health_features(model)
        .filter(col("year") <= LAST_SUMMARY_YEAR)
        .groupBy(col("beneficiary_id").alias("desynpuf_id"))
        .agg(*(avg(name).alias(name) for name in ("age", "burden", *HEALTH_FLAGS)))
    )
    return lookup_join(
        history_df, health_df, ["desynpuf_id"], "left", spread_by=["clm_id"]
    )


def _with_diagnosis_target_encoding(stays_df: DataFrame, base_rate: float) -> DataFrame:
    """Add ``diagnosis_excess``: the diagnosis's smoothed training rate minus the base rate.

    Training rows use leave-one-out encoding to prevent overfitting from target leakage.
    """
    residual = col("label") - base_rate
    diagnosis_stats_df = (
        stays_df.filter(TRAINING_FILTER)
        .groupBy("dx_code")
        .agg(count("*").alias("dx_stays"), F.sum("label").alias("dx_readmitted"))
    )
    is_training = expr(TRAINING_FILTER).cast("int")
    leave_one_out_excess = (
        col("dx_readmitted") - col("dx_stays") * base_rate - is_training * residual
    )
    return lookup_join(
        stays_df, diagnosis_stats_df, ["dx_code"], "left", spread_by=["clm_id"]
    ).withColumn(
        "diagnosis_excess",
        leave_one_out_excess / (col("dx_stays") - is_training + DIAGNOSIS_PRIOR_STAYS),
    )


def score_stays(stays_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on earlier :func:`build_labelled_stays` rows and score 2010 stays.

    Falls back to the smoothed base rate unless the training data contains both classes.
    """
    stays_df = materialize(
        stays_df.withColumn("label", col("readmitted").cast("double"))
    )
    num_stays, num_readmitted = (
        stays_df.filter(TRAINING_FILTER).agg(count("*"), count_if("readmitted")).first()
    )
    base_rate = (num_readmitted + 1) / (num_stays + 2)
    features_df = with_features(
        _with_diagnosis_target_encoding(stays_df, base_rate), FEATURES
    )
    scoring_df = features_df.filter(SCORING_FILTER)
    risk = lit(base_rate)
    if 0 < num_readmitted < num_stays:
        lr_model = LogisticRegression(regParam=REGULARIZATION).fit(
            features_df.filter(TRAINING_FILTER)
        )
        scoring_df = lr_model.transform(scoring_df)
        risk = vector_to_array("probability")[1]
    return scoring_df.select(
        "clm_id",
        "segment",
        "desynpuf_id",
        "readmitted",
        F.round(risk, RISK_DIGITS).alias("risk"),
    )


def evaluate_risk_scores(scored_df: DataFrame) -> DataFrame:
    """Return one row with the observed and predicted readmission rates and the exact ROC AUC.

    Risk scores are rounded, so the unpartitioned window covers at most 100,001 distinct values.
    """
    class_counts_df = scored_df.groupBy("risk").agg(
        count_if("readmitted").alias("yes"), count_if(~col("readmitted")).alias("no")
    )
    negatives_below = F.sum("no").over(Window.orderBy("risk")) - col("no") / 2
    return class_counts_df.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(yes + no), 0) AS stays",
        "sum(yes) / sum(yes + no) AS observed_rate",
        "sum(risk * (yes + no)) / sum(yes + no) AS predicted_rate",
        "try_divide(sum(yes * outranked), double(sum(yes)) * sum(no)) AS auc",
    )


def readmission_risk_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the readmission risk of each 2010 discharge.

    Also writes the ``readmission_risk_quality`` report.
    """
    scored_df = score_stays(build_labelled_stays(open_model(spark, data_dir)))
    write_report(
        Warehouse(spark, warehouse_dir),
        "readmission_risk_quality",
        evaluate_risk_scores(scored_df),
    )
    return scored_df
