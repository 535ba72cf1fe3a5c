"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimstrata.sources.location import Location

_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only local mode may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimstrata-"))
    return sc.getCheckpointDir()


class ScratchFolder(Location):
    """A new, uniquely named directory under the shared scratch root.

    These are the only directories that the library deletes. Cleanup happens when the enclosing
    :func:`scratch_scope` exits, or at application exit if there is no scope or ``lasting`` is set.
    """

    def __init__(self, spark: SparkSession, lasting: bool = False):
        super().__init__(
            spark,
            f"{get_scratch_root(spark).rstrip('/')}/claimstrata-{uuid.uuid4().hex}",
        )
        self.make_folder()
        scope = _scope.get()
        if scope is None or lasting:
            self._file_system.deleteOnExit(self._handle)
        else:
            scope.append(self)

    def discard(self) -> None:
        """Delete the directory immediately. Call only when nothing will read it again."""
        self._file_system.delete(self._handle, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` here as Parquet and return a DataFrame that reads them back."""
        path = (self / "rows").path
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long jobs do not accumulate them."""
    folders: list[ScratchFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage.

    Unlike ``checkpoint()``, a Parquet copy allows downstream column pruning and gives the optimizer
    accurate size statistics.
    """
    return ScratchFolder(rows.sparkSession).keep(rows)
