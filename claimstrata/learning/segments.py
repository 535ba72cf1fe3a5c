"""Segment patients by service utilization with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from claimstrata.learning.features import with_features
from claimstrata.model.access import Model, open_model
from claimstrata.model.feeds import CLAIM_FEEDS
from claimstrata.operators.frames import union_all
from claimstrata.plans.running import map_concurrently
from claimstrata.sources.scratch import materialize

NUM_SEGMENTS = 6
SEEDS = (1, 2, 3)
COUNT_COLUMNS = {f"{service}_count": service for service in (*CLAIM_FEEDS, "fill")}
FEATURES = {name: f"ln(1 + {name})" for name in COUNT_COLUMNS}


def count_services(model: Model) -> DataFrame:
    """Count claims of each type and prescription fills for every known patient."""
    events_df = union_all(
        [
            model.enrolled(),
            model.claims().selectExpr("beneficiary_id", "claim_type AS service"),
            model.fills().selectExpr("beneficiary_id", "'fill' AS service"),
        ]
    )
    return events_df.groupBy("beneficiary_id").agg(
        *(
            count_if(col("service") == service).alias(name)
            for name, service in COUNT_COLUMNS.items()
        )
    )


def segment(patients_df: DataFrame) -> DataFrame:
    """Add ``segment_no`` to :func:`count_services` output using the best k-means run on log counts.

    There are far fewer distinct count combinations than patients, so k-means trains on those,
    weighted by patient count. This minimises the same objective as training on every patient.
    """
    patients_df = materialize(patients_df)
    combinations_df = materialize(patients_df.groupBy(*COUNT_COLUMNS).count())
    if combinations_df.isEmpty():
        return patients_df.withColumn("segment_no", lit(0))

    training_df = with_features(combinations_df, FEATURES)

    def fit_kmeans(seed: int) -> KMeansModel:
        options = {
            "weightCol": "count",
            "predictionCol": "segment_no",
            "tol": 0.01,
            "maxIter": 50,
        }
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        return KMeans(k=NUM_SEGMENTS, seed=seed, solver="row", **options).fit(
            training_df
        )

    best_model = min(
        map_concurrently(patients_df.sparkSession, fit_kmeans, SEEDS),
        key=lambda m: m.summary.trainingCost,
    )
    return best_model.transform(with_features(patients_df, FEATURES)).drop("features")


def beneficiary_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to one of six segments by stay, visit, physician claim and fill counts."""
    return segment(count_services(open_model(spark, data_dir)))
