"""Deduplicate a stream of raw rows using the same survivorship rule as the batch load."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from claimstrata.functions.hashing import sort_key
from claimstrata.model import cleaning
from claimstrata.model.feeds import Feed
from claimstrata.session import ROCKSDB_STATE_SETTINGS
from claimstrata.sources.scratch import materialize, scratch_scope
from claimstrata.sources.tables import Table

IS_CORRECTION = "_is_correction"
DUPLICATE_COUNT = "_repeats"


def deduplicate_stream(
    feed: Feed, raw: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Emit each key's new surviving row per micro-batch, with its rejection reason if any.

    The state store holds one row per key, the one with the lowest sort key so far. State never
    expires because a preferred duplicate may arrive years later. Duplicates are partially
    aggregated before the shuffle, and non-surviving ones are not emitted. ``_is_correction`` marks
    a row that supersedes one from an earlier batch.

    With all columns (the default), null-key rows are also emitted, for quarantine. Each distinct
    one appears once per batch, with its duplicate count in ``_repeats``.
    """
    has_key = cleaning.has_key(feed)
    annotated = raw.filter(has_key if columns else "true").selectExpr(
        "*",
        f"{sort_key(cleaning.get_required_raw_columns(feed, columns))} AS _order",
        "current_timestamp() AS _batch_time",
    )
    validated = cleaning.with_rejection_reason(
        feed, annotated, columns, kept=["_order", "_batch_time"]
    )
    ordering = struct("_order", "_batch_time")
    has_null_key = col(cleaning.REASON) == cleaning.NULL_KEY
    deduplicated = validated.groupBy(
        *feed.key, when(has_null_key, ordering).alias("keyless")
    ).agg(
        min_by(struct(*validated.drop("_order").columns), ordering).alias("survivor"),
        (F.min("_batch_time") != F.max("_batch_time")).alias(IS_CORRECTION),
        count("*").alias("copies"),
    )
    return (
        deduplicated.filter("survivor._batch_time = current_timestamp()")
        .selectExpr(
            "survivor.*",
            IS_CORRECTION,
            f"IF(keyless IS NULL, 1, copies) AS {DUPLICATE_COUNT}",
        )
        .drop("_batch_time")
    )


def get_superseded_rows(table: Table, corrected_keys: DataFrame) -> DataFrame:
    """Return stored rows matching ``corrected_keys``, skipping the scan if there are no keys."""
    if corrected_keys.isEmpty():
        return table.read(partitions=())
    return materialize(
        table.read().join(corrected_keys, corrected_keys.columns, "semi")
    )


def apply_changes(
    changes: DataFrame, target: Table, merge_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a stream writer that calls ``merge_batch(batch, commit_label)`` on each micro-batch.

    The checkpoint is stored under the ``target`` table's location. A batch replayed after a restart
    has the same label, so tables skip writes they have already committed. The state store is
    RocksDB unless the session already configures a provider.
    """
    for name, value in ROCKSDB_STATE_SETTINGS.items():
        if target.spark.conf.get(name, None) is None:
            target.spark.conf.set(name, value)
    checkpoint = target.location / "stream"
    if target.commits() and not checkpoint.exists():
        raise ValueError(
            f"{target.location.path} holds rows that this stream has never seen"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            merge_batch(materialize(batch), f"batch-{batch_id}")

    writer = changes.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint.path
    )
    return writer.foreachBatch(process_batch)
