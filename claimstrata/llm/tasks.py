"""Run numpy and Arrow code inside Spark tasks, on slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from claimstrata.sources.scratch import ScratchFolder

SLICE_BYTES = 2**19
BATCH_BYTES = 2**22

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on every executor, including those that join later."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    target = ScratchFolder(spark, lasting=True) / f"{package_dir.name}-tasks.zip"
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
    _shipped_contexts.add(spark.sparkContext)


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to executors, and cap the Arrow batch size unless already configured."""
    _ship_library(spark)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of strings or lists, each at most ``SLICE_BYTES`` plus one value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def sliced_udf[Model](
    spark: SparkSession,
    compute: Callable[[Model, pa.Array], pa.Array],
    model: Model,
    result_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``compute(model, values)`` on one slice at a time.

    ``model`` is broadcast, so its size must not depend on the corpus.
    """
    prepare_tasks(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch):
                yield compute(broadcast_model.value, values)

    apply.__name__ = compute.__name__
    # The UDF is deterministic, but is marked otherwise so Spark does not rerun it for every filter.
    return arrow_udf(apply, result_type).asNondeterministic()
