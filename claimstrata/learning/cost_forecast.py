"""Forecast each patient's claim costs for the next year."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit, stddev_pop, try_divide

from claimstrata.learning.features import with_features, build_yearly_health_features
from claimstrata.model.access import Model, open_model
from claimstrata.model.catalog import Warehouse
from claimstrata.plans.running import write_report
from claimstrata.sources.scratch import materialize

TRAINING_YEAR, SCORING_YEAR = 2008, 2009

# Ridge penalty, relative to the standard deviation of the payments.
REGULARIZATION = 0.05


def _log_transform(column: str) -> str:
    """Log-transform a column so that outliers such as catch-all accounts do not distort the fit."""
    return f"log1p(greatest(0, {column}))"


FEATURES = {
    "age": "age",
    "number of conditions": "burden",
    "compounding of conditions": "burden * burden",
    "end-stage renal disease": "bene_esrd_ind",
    "hospital stays": _log_transform("inpatient_claim_count"),
    "facility visits": _log_transform("outpatient_claim_count"),
    "physician claims": _log_transform("carrier_claim_count"),
    "prescription fills": _log_transform("pde_count"),
    "all claims": f"pow({_log_transform('total_claim_count')}, 2)",
    "payments": _log_transform("total_paid"),
    "high payments": f"pow({_log_transform('total_paid')}, 2)",
}


def build_year_pairs(model: Model) -> DataFrame:
    """Join each patient's yearly health and utilization features to next year's ``actual_paid``."""
    join_keys = ["beneficiary_id", "year"]
    yearly_df = materialize(
        build_yearly_health_features(model).join(
            model.beneficiary_years(), join_keys, "left"
        )
    )
    labels_df = yearly_df.selectExpr(
        "beneficiary_id", "year - 1 AS year", "coalesce(total_paid, 0) AS actual_paid"
    )
    return yearly_df.join(labels_df, join_keys)


def forecast(year_pairs_df: DataFrame) -> DataFrame:
    """Fit a ridge regression on the 2008 rows of :func:`build_year_pairs` and score the 2009 rows.

    ``baseline_paid`` is the mean training label, also used as the prediction if labels are constant.
    """
    features_df = with_features(year_pairs_df, FEATURES).withColumn(
        "label", expr("double(actual_paid)")
    )
    training_df, scoring_df = (
        features_df.filter(col("year") == y) for y in (TRAINING_YEAR, SCORING_YEAR)
    )
    mean, stddev = training_df.agg(avg("label"), stddev_pop("label")).first()
    prediction = baseline = lit(mean or 0.0)
    if stddev:
        lr_model = LinearRegression(
            regParam=REGULARIZATION * stddev, solver="normal"
        ).fit(training_df)
        scoring_df = lr_model.transform(scoring_df)
        prediction = col("prediction")
    return scoring_df.select(
        "beneficiary_id",
        "actual_paid",
        F.round(greatest(prediction, lit(0.0)), 2).alias("predicted_paid"),
        baseline.alias("baseline_paid"),
    )


def evaluate_forecast(predictions_df: DataFrame) -> DataFrame:
    """Return one row comparing the mean squared error of the model and the baseline."""
    return predictions_df.selectExpr(
        "count(*) AS patients",
        "avg(pow(predicted_paid - actual_paid, 2)) AS model_mse",
        "avg(pow(baseline_paid - actual_paid, 2)) AS baseline_mse",
    ).withColumn("mse_ratio", try_divide("model_mse", "baseline_mse"))


def next_year_cost_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each patient's predicted and actual 2010 payments.

    Also writes the ``cost_forecast_quality`` report.
    """
    predictions_df = forecast(build_year_pairs(open_model(spark, data_dir)))
    write_report(
        Warehouse(spark, warehouse_dir),
        "cost_forecast_quality",
        evaluate_forecast(predictions_df),
    )
    return predictions_df.drop("baseline_paid")
