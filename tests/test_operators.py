"""Tests that skew-safe operators match their naive versions and split hot keys across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from claimstrata.operators import ordering
from claimstrata.operators.constraints import (
    ConstraintViolation,
    ConstraintReport,
    check_constraints,
)
from claimstrata.operators.dedup import least_per_key
from claimstrata.operators.frames import repeat_rows, row_counts, create_local_frame
from claimstrata.operators.graphs import connected_components, pagerank
from claimstrata.operators.joins import lookup_join
from claimstrata.operators.profiles import profile_columns
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted,
    exact_pagerank,
)

ROW_COUNT = 900


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which key 0 and the null key each hold a third of the rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 END AS key"
    return spark.range(ROW_COUNT, numPartitions=6).selectExpr(
        "id", key_expr, "id * 7 % 11 - 5 AS value"
    )


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_dedup_keeps_smallest_row_with_nulls_last(spark):
    rows = [
        ("k", None, "a"),
        ("k", "b", None),
        ("k", "b", "z"),
        ("k", "b", "z"),
        ("j", None, ""),
    ]
    df = create_local_frame(spark, rows, "key string, a string, b string").repartition(
        3
    )
    assert collect_sorted(least_per_key(df, ["key"], ["a", "b"])) == [
        ("j", None, ""),
        ("k", "b", "z"),
    ]


def test_dedup_applies_partial_group_limit_before_shuffle(skewed):
    post_shuffle, pre_shuffle = physical_plan(
        least_per_key(skewed, ["key"], ["id"])
    ).split("Exchange")
    assert (
        "Final" in post_shuffle
        and "WindowGroupLimit" in pre_shuffle
        and "Partial" in pre_shuffle
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 200, 2).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert "_salt" in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys(spark, skewed, as_if_large):
    lookup_df = spark.range(200).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(skewed, lookup_df, ["key"], "left", spread_by=["id"])
    assert max_partition_size(skewed.join(lookup_df, "key", "left")) >= ROW_COUNT / 3
    assert max_partition_size(joined_df) < ROW_COUNT / 4


def test_small_lookup_is_broadcast_without_salting(spark, skewed):
    joined_df = lookup_join(
        skewed, spark.range(5).toDF("key"), ["key"], spread_by=["id"]
    )
    assert "BroadcastHashJoin" in physical_plan(
        joined_df
    ) and "_salt" not in physical_plan(joined_df)


def test_row_numbers_are_consecutive_and_ordered(skewed, as_if_large):
    order_by = [desc("key"), "id"]
    expected_df = skewed.withColumn(
        "n", row_number().over(Window.orderBy(*order_by)).cast("long") + 9
    )
    assert_same_rows(ordering.number_rows(skewed, order_by, "n", start=10), expected_df)
    assert ordering.number_rows(skewed.filter("id < 0"), order_by, "n").isEmpty()


def test_duplicate_rows_are_numbered_in_parallel(spark, as_if_large):
    duplicates_df = spark.range(ROW_COUNT, numPartitions=6).selectExpr("id * 0 AS same")
    numbered_df = ordering.number_rows(duplicates_df, ["same"], "n")
    assert collect_sorted(numbered_df, "n") == [(n,) for n in range(1, ROW_COUNT + 1)]
    assert len(numbered_df.inputFiles()) >= 4


def test_adjacent_rows_match_lag_and_lead(skewed, as_if_large):
    window = Window.partitionBy("key").orderBy("value", "id")
    expected_df = skewed.withColumns(
        {
            "previous": lag(struct("id")).over(window),
            "next": lead(struct("id")).over(window),
        }
    )
    actual_df = ordering.with_adjacent_rows(skewed, ["key"], ["value", "id"], ["id"])
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert max_partition_size(actual_df.filter("previous IS NOT NULL")) < ROW_COUNT / 4


def test_running_totals_match_window_sums(skewed, as_if_large):
    df = skewed.dropna()
    window = Window.partitionBy("key").orderBy(desc("id"))
    amounts = {"rank": lit(1), "so_far": col("value")}
    expected_df = df.withColumns(
        {name: F.sum(x).over(window) for name, x in amounts.items()}
    )
    assert_same_rows(
        ordering.with_running_totals(df, ["key"], [desc("id")], amounts), expected_df
    )


def test_rows_repeat_across_chunks(spark, as_if_large):
    counts = [("a", 1), ("b", 3), ("c", 4), ("d", 10)]
    repeated_df = repeat_rows(
        create_local_frame(spark, counts, "name string, times bigint"), "times"
    )
    assert collect_sorted(repeated_df.groupBy("name").count()) == counts


def test_row_counts_and_profiles_are_zero_for_empty_tables(spark):
    tables = {"some": create_local_frame(spark, [("ab",), (None,)], "x string")}
    tables["none"] = tables["some"].limit(0)
    assert collect_sorted(row_counts(tables)) == [("none", 0), ("some", 2)]
    profile_df = profile_columns(tables, {"cells": "1", "letters": "length(value)"})
    assert collect_sorted(profile_df) == [("none", "x", 0, 0), ("some", "x", 2, 2)]


def test_counts_each_type_of_constraint_violation(spark):
    rows = [(1, 7), (1, 8), (1, 8), (2, None), (None, 0), (-3, 0)]
    report = check_constraints(
        create_local_frame(spark, rows, "id bigint, parent bigint"),
        unique=[["id"]],
        required=["id"],
        forbidden=["id < 0"],
        references={"parent": spark.range(8)},
    )
    assert report == ConstraintReport(
        6, 1, orphan_rows=2, incomplete_rows=1, forbidden_rows=1
    )
    with pytest.raises(ConstraintViolation, match="2 orphan_rows"):
        report.enforce("children")


def test_connected_components_handles_long_chains_and_hubs(spark):
    node_ids = [f"n{i}" for i in random.Random(1).sample(range(1000), 400)]
    chain = node_ids[:300]
    star = node_ids[300:398]
    pair = node_ids[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    edges += [("alone", "alone"), ("alone", None)]
    components_df = connected_components(
        create_local_frame(spark, edges, "a string, b string")
    )
    groups = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in groups) == sorted(
        map(sorted, (chain, star, pair))
    )


HUB_EDGES = [
    *(("hub", f"n{i}", 1 + i % 3) for i in range(30)),
    *((f"n{i}", "hub", 2) for i in range(5)),
]


def check_pagerank(spark, edges):
    scores_df = pagerank(
        create_local_frame(spark, edges, "source string, target string, weight bigint")
    )
    assert dict(scores_df.collect()) == pytest.approx(exact_pagerank(edges), rel=1e-3)


def test_pagerank_with_salted_hub_and_sinks(spark, as_if_large):
    check_pagerank(spark, HUB_EDGES)


def test_pagerank_with_slowly_converging_closed_cycle(spark):
    check_pagerank(spark, [*HUB_EDGES, ("n0", "x", 1), ("x", "y", 1), ("y", "x", 5)])
