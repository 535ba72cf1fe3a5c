"""Provider network analysis: billing groups and patient flow between providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from claimstrata.functions.measures import total
from claimstrata.model.access import open_model
from claimstrata.model.star import CLAIM_KEY
from claimstrata.operators.graphs import connected_components, pagerank
from claimstrata.operators.joins import lookup_join
from claimstrata.operators.ordering import with_adjacent_rows
from claimstrata.reports.carrier import service_lines
from claimstrata.sources.scratch import materialize


def physician_billing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group physicians into organisations using connected components of shared tax numbers.

    Only physicians with multiple tax numbers link components, so the graph needs only edges
    between tax numbers. Each physician is assigned the component of their minimum tax number.
    """
    billing = materialize(
        service_lines(
            open_model(spark, data_dir),
            ["prf_physn_npi", "tax_num", "line_nch_pmt_amt"],
        )
        .filter("prf_physn_npi IS NOT NULL")
        .groupBy(col("prf_physn_npi").alias("npi"), "tax_num")
        .agg(F.sum("line_nch_pmt_amt").alias("paid"))
    )
    physicians = billing.groupBy("npi").agg(
        F.min("tax_num").alias("node"), F.sum("paid").alias("paid")
    )
    edges = lookup_join(
        billing, physicians.drop("paid"), ["npi"], spread_by=["tax_num"]
    )
    components = connected_components(edges.select("node", "tax_num"))

    assignments = lookup_join(
        physicians, components, ["node"], "left", spread_by=["npi"]
    )
    practice_expr = (
        "coalesce('tax ' || coalesce(component, node), 'npi ' || npi) AS practice"
    )
    members = materialize(assignments.selectExpr("npi", "paid", practice_expr))
    groups = members.groupBy("practice").agg(
        F.min("npi").alias("group_id"),
        count("*").alias("group_size"),
        total("paid").alias("group_paid"),
    )
    return lookup_join(members, groups, ["practice"], spread_by=["npi"]).drop(
        "practice", "paid"
    )


def provider_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by PageRank over patient transitions between providers."""
    claims = open_model(spark, data_dir).attributed_claims(["service_date"])
    order_by = ["service_date", *CLAIM_KEY]
    visits = claims.select("beneficiary_id", *order_by, "provider_id").dropna()
    edges = materialize(
        with_adjacent_rows(visits, ["beneficiary_id"], order_by, ["provider_id"])
        .selectExpr("previous.provider_id AS source", "provider_id AS target")
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, came, went)"
        )
        .groupBy("node")
        .agg(F.sum("came").alias("moves_in"), F.sum("went").alias("moves_out"))
        .join(pagerank(edges), "node")
        .withColumnRenamed("node", "provider_id")
    )
