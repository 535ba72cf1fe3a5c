"""Replay historical rows through a stream to initialise its state before processing live files."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from claimstrata.sources.extracts import file_stream
from claimstrata.sources.location import Location

BACKFILL_BATCHES = 3


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    rows: DataFrame,
    input_dir: Location,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = BACKFILL_BATCHES,
) -> None:
    """Split ``rows`` into batches and run the query after moving each one into ``input_dir``.

    An input directory is backfilled only once. Later calls resume with the pending batches and
    any Parquet files added to the directory since.
    """
    pending_dir = Location(input_dir.spark, f"{input_dir.path}-backfill")
    if not pending_dir.exists():
        temp_dir = Location(input_dir.spark, f"{pending_dir.path}-{uuid.uuid4().hex}")
        batch_no = monotonically_increasing_id() % num_batches
        rows.withColumn("instalment", batch_no).write.partitionBy("instalment").parquet(
            temp_dir.path
        )
        temp_dir.move_to(pending_dir)

    input_dir.make_folder()
    reader = file_stream(input_dir.spark).schema(rows.schema)
    writer = build_writer(reader.parquet(input_dir.path, recursiveFileLookup=True))
    if input_dir.names():
        run_available_now(writer)
    for name in pending_dir.names():
        if name.startswith("instalment="):
            (pending_dir / name).move_to(input_dir / name)
            run_available_now(writer)
