"""Write flat token files, and count the tokens per document in them without an index.

A flat file contains only token ids, with an end-of-document id after each document. Tasks scan
fixed-size blocks for that id, and a prefix scan over the blocks resolves documents that cross
block boundaries. Tasks open the files with ``pyarrow.fs``, so the folder may be on a
shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, substr, zeroifnull

from claimstrata.llm.bpe import Tokenizer
from claimstrata.llm.columns import sanitized_text
from claimstrata.llm.tasks import prepare_tasks, iter_slices
from claimstrata.sources.location import Location
from claimstrata.sources.scratch import materialize

BLOCK_TOKENS = 2**22
BLOCKS_PER_SPAN = 4_096


@dataclass(frozen=True)
class TokenFormat:
    """The end-of-document token id and the numpy dtype used to store token ids."""

    separator: int
    id_type: str = "<u2"

    @property
    def width(self) -> int:
        """The size of one token id in bytes."""
        return np.dtype(self.id_type).itemsize


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped, Hadoop-style folder URI to a file system and path."""
    return FileSystem.from_uri(quote(folder, safe="/:@"))


def _commit_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rename each temporary ``draft`` to its final ``file``, unless an earlier attempt did so."""
    fs, path = _resolve_filesystem(folder)
    for batch in batches:
        for temp_name, file_name in zip(
            batch["draft"].to_pylist(), batch["file"].to_pylist()
        ):
            if not fs.get_file_info(f"{path}/{file_name}").is_file:
                fs.move(f"{path}/{temp_name}", f"{path}/{file_name}")
        yield batch


def write_token_files(
    docs: DataFrame, tokenizer: Tokenizer, folder: str, layout: TokenFormat
) -> DataFrame:
    """Tokenise all texts and write one file per partition to a new or empty ``folder``.

    Returns each row's ``doc_id``, its ``file`` and its ``doc_no`` within that file. A null or empty
    text is written as just a separator. A literal separator string in a text is encoded as plain text.

    Each task attempt writes its own hidden temporary file. Only files from attempts whose rows
    Spark committed are published, so a lost executor that keeps writing, possibly in a different
    order, cannot make a file inconsistent with the returned positions.
    """
    spark = docs.sparkSession
    target = Location(docs.sparkSession, folder)
    if max(len(tokenizer.labels) - 1, layout.separator) > np.iinfo(layout.id_type).max:
        raise ValueError(f"the ids do not fit the type {layout.id_type}")
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    prepare_tasks(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    target_uri = target.qualified_path()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, path = _resolve_filesystem(target_uri)
        file_name = f"tokens-{TaskContext.get().partitionId():06}.bin"
        doc_count = 0
        temp_name = f".{file_name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(f"{path}/{temp_name}") as output:
            for batch in chain([first_batch], batches):
                for texts in iter_slices(batch["text"]):
                    ids = tokenizer_bc.value.encode(texts, specials=False)
                    flat_ids = np.insert(
                        ids.values, ids.offsets.to_numpy()[1:], layout.separator
                    )
                    output.write(flat_ids.astype(layout.id_type))
                doc_numbers, doc_count = doc_count + np.arange(
                    len(batch)
                ), doc_count + len(batch)
                positions = {
                    "file": pa.repeat(file_name, len(batch)),
                    "doc_no": doc_numbers,
                }
                temp_names = pa.repeat(temp_name, len(batch))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **positions, "draft": temp_names}
                )

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, file string, doc_no long, draft string"
    manifest = materialize(texts.mapInArrow(write_partition, schema))
    files_to_commit = manifest.filter("doc_no = 0").select("draft", "file")
    files_to_commit.mapInArrow(
        partial(_commit_files, target_uri), files_to_commit.schema
    ).count()
    return manifest.drop("draft")


def _blocks(folder: Location, layout: TokenFormat, block_tokens: int) -> DataFrame:
    """List the blocks of every file under ``folder`` without opening the files."""
    listing = folder.spark.read.load(
        folder.path, "binaryFile", recursiveFileLookup=True
    )
    name = substr("path", lit(len(folder.qualified_path()) + 2))
    files = listing.select(
        name.alias("file"), expr(f"length div {layout.width} AS file_tokens")
    )
    block_numbers = expr(f"explode(sequence(0, (file_tokens - 1) div {block_tokens}))")
    return files.filter("file_tokens > 0").withColumn("block", block_numbers)


def _find_document_ends(
    folder: str,
    layout: TokenFormat,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``ends``, the file-relative token offsets at which documents end in each block."""
    fs, path = _resolve_filesystem(folder)
    for batch in batches:
        for i, block in enumerate(batch.to_pylist()):
            start = block["block"] * block_tokens
            size = min(block_tokens, block["file_tokens"] - start)
            with fs.open_input_file(f"{path}/{block['file']}") as source:
                content = source.read_at(size * layout.width, start * layout.width)
            ids = np.frombuffer(content, layout.id_type, size)
            ends = start + np.flatnonzero(ids == layout.separator)
            if start + size == block["file_tokens"] and ids[-1] != layout.separator:
                ends = np.append(ends, start + size)
            yield batch.slice(i, 1).append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """For each block, count the ``documents`` ending earlier in its file and find the ``last_end``.

    The prefix scan runs within spans of blocks and then across spans, so no single task has to
    process a whole file.
    """
    block_stats = blocks.selectExpr(
        "file",
        "block",
        f"block div {BLOCKS_PER_SPAN} AS span",
        "size(ends) AS documents",
        "try_element_at(ends, -1) AS last_end",
    )
    preceding_rows = (Window.unboundedPreceding, -1)
    span_window = (
        Window.partitionBy("file", "span").orderBy("block").rowsBetween(*preceding_rows)
    )
    file_window = (
        Window.partitionBy("file").orderBy("span").rowsBetween(*preceding_rows)
    )
    span_offsets = block_stats.groupBy("file", "span").agg(
        F.sum(F.sum("documents")).over(file_window).alias("span_documents"),
        F.max(F.max("last_end")).over(file_window).alias("span_end"),
    )
    doc_offset = zeroifnull(F.sum("documents").over(span_window)) + zeroifnull(
        "span_documents"
    )
    last_end = greatest(F.max("last_end").over(span_window), "span_end", lit(-1))
    return block_stats.join(span_offsets, ["file", "span"]).select(
        "file", "block", doc_offset.alias("documents"), last_end.alias("last_end")
    )


def count_tokens(
    spark: SparkSession,
    folder: str,
    layout: TokenFormat,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``file``, ``doc_no``, ``first_token``, ``n_tokens`` and ``terminated`` per document.

    Separators are not counted, and two consecutive separators delimit an empty document. Tokens
    after a file's last separator form a document that is not ``terminated``; a truncated id is
    ignored. Empty files and folders yield no documents. Following Spark's convention, files whose
    names start with ``.`` or ``_`` are skipped as temporary files or metadata.
    """
    prepare_tasks(spark)
    source = Location(spark, folder)
    splits = materialize(_blocks(source, layout, block_tokens))
    # Each block is a tiny row but expensive to scan, so Spark must not coalesce these partitions.
    n_tasks = min(
        max(splits.count(), 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    find_ends = partial(
        _find_document_ends, source.qualified_path(), layout, block_tokens
    )
    schema = "file string, file_tokens long, block long, ends array<long>"
    blocks = materialize(
        splits.repartition(n_tasks, "file", "block").mapInArrow(find_ends, schema)
    )

    prev_ends_sql = "slice(array_prepend(ends, last_end), 1, size(ends))"
    return (
        blocks.join(_compute_block_offsets(blocks), ["file", "block"])
        .selectExpr(
            "file", "file_tokens", "documents", f"{prev_ends_sql} AS previous", "ends"
        )
        .selectExpr(
            "file", "file_tokens", "documents", "posexplode(arrays_zip(previous, ends))"
        )
        .selectExpr(
            "file",
            "documents + pos AS doc_no",
            "col.previous + 1 AS first_token",
            "col.ends - col.previous - 1 AS n_tokens",
            "col.ends < file_tokens AS terminated",
        )
    )
