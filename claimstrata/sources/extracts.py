"""Read an extract directory that stores each raw table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from claimstrata.sources.layouts import RESENT_LAYOUTS, STAGING_LAYOUTS, text_schema

BYTES_PER_BATCH = 256 * 2**30

EXTRACT_SCHEMAS = {
    **{
        name: text_schema(layout)
        for name, layout in (STAGING_LAYOUTS | RESENT_LAYOUTS).items()
    },
    "landing_lines": "path string, line_no bigint, line string",
}


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, without schema inference."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a streaming file reader with a bounded micro-batch size.

    By default Spark skips files more than a week older than the newest one. Source files keep
    their original timestamps and may arrive years late, so ``maxFileAge`` is effectively disabled.
    """
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=BYTES_PER_BATCH
    )
