"""Ingest CSV files continuously as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from claimstrata.model.catalog import Warehouse
from claimstrata.plans.bronze import ingest, staged_file_stats
from claimstrata.sources.extracts import read_extract
from claimstrata.sources.landing import LandingFolder, Selection, sample_no
from claimstrata.sources.layouts import STAGING_LAYOUTS
from claimstrata.sources.line_archive import ArchivedDelivery
from claimstrata.sources.scratch import scratch_scope
from claimstrata.streaming.backfill import BACKFILL_BATCHES, run_available_now


def ingest_stream(
    warehouse: Warehouse, folder: LandingFolder, selection: Selection = Selection()
) -> DataStreamWriter:
    """Watch a landing folder and append each well-formed file to its staging table exactly once.

    The stream contains the names of new files. Each micro-batch validates and reads them like a
    batch load, so one stream handles all eight layouts and a malformed file is rejected in full.
    """
    for table_name in STAGING_LAYOUTS:
        warehouse.staging(table_name).create()

    def ingest_batch(new_files: DataFrame, _: int) -> None:
        ingest(warehouse, folder, folder.announced(new_files, selection))

    checkpoint = warehouse.root / "control" / "streams" / "landing"
    writer = folder.arrivals().writeStream.option("checkpointLocation", checkpoint.path)
    return writer.foreachBatch(ingest_batch)


def stream_landing_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the archived delivery and return file, row and null counts per table and sample."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = read_extract(spark, data_dir, "landing_lines")
    with scratch_scope():
        delivery = ArchivedDelivery(lines, instalments=BACKFILL_BATCHES)
        stream = ingest_stream(warehouse, delivery)
        for batch_index in range(BACKFILL_BATCHES):
            delivery.land(batch_index)
            run_available_now(stream)
    return (
        staged_file_stats(warehouse)
        .groupBy("table_name", sample_no("path").alias("sample_no"))
        .agg(
            count("*").alias("file_count"),
            F.sum("staged_rows").alias("row_count"),
            F.sum("null_count").alias("null_fields"),
        )
    )
