"""Incrementally maintain the silver and quarantine tables from a stream of prescription fills."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from claimstrata.model.access import open_model
from claimstrata.model.catalog import Warehouse
from claimstrata.model.cleaning import IS_REJECTED, IS_VALID, NULL_KEY, REASON
from claimstrata.model.feeds import PRESCRIPTIONS, Feed
from claimstrata.operators.frames import repeat_rows
from claimstrata.plans.running import run_concurrently
from claimstrata.plans.silver import with_delivery_metadata
from claimstrata.streaming.backfill import backfill
from claimstrata.streaming.survivors import (
    IS_CORRECTION,
    DUPLICATE_COUNT,
    apply_changes,
    deduplicate_stream,
)


def silver_stream(warehouse: Warehouse, feed: Feed, raw: DataFrame) -> DataStreamWriter:
    """Clean a keyed feed's raw stream and merge it into its silver and quarantine tables.

    After each micro-batch, both tables match a batch load of all rows received so far. A correction
    deletes the superseded row from whichever table holds it. The silver table is never read.
    """
    silver = warehouse.silver(feed).create()
    quarantine = warehouse.quarantine(feed).create()
    key_columns = list(feed.key)

    def merge_batch(changes: DataFrame, commit_label: str) -> None:
        df = with_delivery_metadata(changes, 1)
        corrected_keys = changes.filter(IS_CORRECTION).select(*key_columns)
        rejected = repeat_rows(df.filter(IS_REJECTED), DUPLICATE_COUNT)
        quarantined = quarantine.read().filter(f"{REASON} <> '{NULL_KEY}'")
        superseded = quarantined.join(corrected_keys, key_columns, "semi")
        run_concurrently(
            warehouse.spark,
            partial(silver.merge, df.filter(IS_VALID), corrected_keys, commit_label),
            partial(quarantine.merge, rejected, superseded, commit_label),
        )

    return apply_changes(deduplicate_stream(feed, raw), silver, merge_batch)


def stream_silver_prescriptions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream raw fills, including late and conflicting duplicates, and return the silver table."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw = open_model(spark, data_dir).staged(PRESCRIPTIONS)
    table = warehouse.silver(PRESCRIPTIONS)
    backfill(
        raw, table.location / "inbox", partial(silver_stream, warehouse, PRESCRIPTIONS)
    )
    return table.content()
