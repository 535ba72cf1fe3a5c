"""Read corpus tables and join to documents, avoiding shuffles of document text where possible."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, expr

from claimstrata.llm.columns import beside
from claimstrata.operators.bloom import KeyBloomFilter
from claimstrata.operators.joins import lookup_join
from claimstrata.sources.scratch import ScratchFolder, materialize

MAX_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id``, broadcasting ``ids`` if its row count is small enough.

    Otherwise, only the rows that pass a Bloom filter of the ids are shuffled.
    """
    ids_df = ids.select(
        col("doc_id").cast(dict(docs.dtypes)["doc_id"]).alias("listed_id")
    )
    join_condition = docs["doc_id"] == ids_df["listed_id"]
    if ids_df.count() <= MAX_BROADCAST_IDS:
        return docs.join(broadcast(ids_df), join_condition, how)
    bloom = KeyBloomFilter(ids_df.toDF("doc_id"))
    keyed_df = beside(docs, "doc_id")
    joined = bloom.passing(keyed_df).join(ids_df, expr("doc_id = listed_id"), how)
    return (
        joined if how == "left_semi" else joined.union(bloom.others(keyed_df))
    ).select("doc.*")


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``. Rows with a null id are dropped."""
    return _filter_by_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``. Rows with a null id are kept."""
    return _filter_by_ids(docs, ids, "left_anti")


def with_lookup_column(
    docs: DataFrame, key: Column | str, table: DataFrame, name: str
) -> DataFrame:
    """Left join a key-value ``table`` with unique keys, adding its value as the column ``name``.

    The table is broadcast if it is small; otherwise the rows are shuffled, with hot keys salted.
    """
    keyed_df = (
        beside(docs, key)
        .toDF("key", "doc")
        .withColumn("salt", expr("xxhash64(string(doc))"))
    )
    lookup_df = materialize(table.toDF("key", "value"))
    joined = lookup_join(keyed_df, lookup_df, ["key"], "left", spread_by=["salt"])
    return joined.select(col("doc").withField(name, col("value")).alias("doc")).select(
        "doc.*"
    )


def apply_in_passes(
    docs: DataFrame, n_passes: int, transform: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Chain ``transform(df, pass_idx)`` calls when tasks can hold only one model shard at a time.

    Rows are written to scratch storage between passes. At most two copies exist at once, and a
    single pass writes none.
    """
    docs, previous_folder = transform(docs, 0), None
    for pass_idx in range(1, n_passes):
        folder = ScratchFolder(docs.sparkSession)
        docs = transform(folder.keep(docs), pass_idx)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs
