"""Group near-duplicates by their 64-bit SimHash fingerprints, with an exact binary trie self-join.

A single trie over all fingerprints would not fit in a task, so a shuffle replaces its upper levels.
The bits are split into blocks, and near-duplicates differ in at most ``max_distance`` of them
(Manku et al., 2007). Each combination of matching blocks is the prefix of one trie, whose subtrees
can be joined independently. Tasks emit spanning edges rather than all pairs, and no text is moved
after the first scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from claimstrata.llm.columns import beside
from claimstrata.llm.corpus import keep_ids, exclude_ids
from claimstrata.llm.hamming_trie import link_close_keys, union_groups
from claimstrata.llm.tasks import prepare_tasks, sliced_udf
from claimstrata.operators.dedup import least_per_key
from claimstrata.operators.graphs import connected_components
from claimstrata.operators.joins import lookup_join
from claimstrata.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

SHINGLES_PER_BLOCK = 2**16
MEAN_SUBTREE_KEYS = 1_000
MAX_PIECE_KEYS = 50_000
LINKS_PER_STEP = 1_000_000


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    votes = np.zeros(64, np.int64)
    for block in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), SHINGLES_PER_BLOCK
    ):
        bits = np.unpackbits(np.array(block, ">u8").view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(block)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_fingerprint(t or b"", shingle_words) for t in texts.to_pylist()], pa.int64()
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a long with each bit that is set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``shingle_words`` words forms a single shingle, and a null or blank text has fingerprint 0.
    """
    fingerprint_udf = sliced_udf(
        docs.sparkSession, _fingerprints, shingle_words, "long"
    )
    return docs.withColumn("fingerprint", fingerprint_udf(col("text").cast("binary")))


def prefix_masks(num_keys: int, max_distance: int) -> list[int]:
    """Return the smallest trie prefix masks, targeting ``MEAN_SUBTREE_KEYS`` keys per subtree."""
    for num_blocks in range(max_distance + 1, max_distance + 5):
        num_matching = num_blocks - max_distance
        if num_keys <= MEAN_SUBTREE_KEYS * 2 ** (64 * num_matching / num_blocks):
            break
    bit_ranges = pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    masks = map(
        sum,
        combinations([2**end - 2**start for start, end in bit_ranges], num_matching),
    )
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]


def _assign_cells(keys: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``cell`` that could contain a near-duplicate.

    A cell is a subtree. A subtree too large for one task is hash-partitioned into pieces, and each
    pair of pieces forms a cell, so no edge is lost. Cells whose hashes collide just share a trie.
    """
    masks = ", ".join(f"{mask}L" for mask in prefix_masks(keys.count(), max_distance))
    subtree_keys = keys.selectExpr(
        "fingerprint", f"explode(array({masks})) AS mask"
    ).selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) AS subtree")
    skewed_subtrees = materialize(
        subtree_keys.groupBy("subtree")
        .agg(ceil(count("*") / MAX_PIECE_KEYS).alias("pieces"))
        .filter("pieces > 2")
    )
    return (
        lookup_join(
            subtree_keys,
            skewed_subtrees,
            ["subtree"],
            "left",
            spread_by=["fingerprint"],
        )
        .selectExpr("*", "pmod(xxhash64(fingerprint), pieces) AS own")
        .selectExpr(
            "*", "explode_outer(array_remove(sequence(0, pieces - 1), own)) AS other"
        )
        .selectExpr(
            "xxhash64(subtree, least(own, other), greatest(own, other)) AS cell",
            "fingerprint",
        )
    )


def _as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([column.to_numpy() for column in batch.columns])


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by cell so that no cell is split across batches."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.concatenate([buffer, _as_matrix(batch)], axis=1)
        if buffer.size and (last_cell_start := buffer[0].searchsorted(buffer[0, -1])):
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    if buffer.size:
        yield buffer


def _join_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Within each cell, link every near-duplicate fingerprint to the minimum of its component."""
    for rows in _rebatch_by_cell(batches):
        rows = rows[:, np.lexsort((rows[1].view(np.uint64), rows[0]))]
        cells, keys = rows[
            :, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))
        ]
        offsets = np.flatnonzero(
            np.concatenate([[True], cells[1:] != cells[:-1], [True]])
        )
        roots = keys[link_close_keys(keys.view(np.uint64), offsets, max_distance)]
        yield pa.record_batch(
            {"root": roots[roots != keys], "node": keys[roots != keys]}
        )


def _merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of about ``LINKS_PER_STEP`` edges and yield its nodes' roots."""
    for batch in batches:
        edges, num_edges = [_as_matrix(batch)], len(batch)
        while num_edges < LINKS_PER_STEP and (batch := next(batches, None)) is not None:
            edges.append(_as_matrix(batch))
            num_edges += len(batch)
        nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
        roots = np.arange(len(nodes))
        union_groups(roots, *endpoints.reshape(2, -1))
        yield pa.record_batch({"root": nodes[roots], "node": nodes})


def link_fingerprints(keys: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return ``fingerprint`` and ``cluster`` for the distinct ``keys`` that have a near-duplicate.

    A cluster is a connected component whose edges join keys within Hamming distance
    ``max_distance``. Most are resolved in a single task; those that span tasks are merged by
    distributed graph contraction.
    """
    prepare_tasks(keys.sparkSession)
    schema = "root long, node long"
    cells = (
        _assign_cells(keys, max_distance)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    edges = materialize(cells.mapInArrow(partial(_join_cells, max_distance), schema))
    sorted_edges = edges.repartitionByRange("root", "node").sortWithinPartitions("root")
    local_roots = materialize(sorted_edges.mapInArrow(_merge_links, schema))
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("leader"))
    global_components = connected_components(
        local_roots.join(min_roots, "node").select("root", "leader")
    )
    joined = lookup_join(
        min_roots,
        global_components.toDF("leader", "cluster"),
        ["leader"],
        "left",
        spread_by=["node"],
    )
    return joined.selectExpr(
        "node AS fingerprint", "coalesce(cluster, leader) AS cluster"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) per row.

    Identical fingerprints are deduplicated before the join. Texts without words form a group like
    any other. Rows with a null id can connect a group, but are ignored when choosing its id.
    """
    fingerprints = materialize(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint")
    )
    keys = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    clustered = materialize(
        link_fingerprints(keys, max_distance).join(keys, "fingerprint")
    )
    cluster_ids = clustered.groupBy("cluster").agg(
        F.min("first_id").alias("cluster_id")
    )
    assignments = lookup_join(
        clustered.drop("first_id"), cluster_ids, ["cluster"], spread_by=["fingerprint"]
    )
    components = keys.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(cluster_id, first_id) AS component_id"
    )
    grouped = lookup_join(
        fingerprints, components, ["fingerprint"], spread_by=["doc_id"]
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum id in each group from :func:`find_near_duplicate_groups`.

    Null ids sort last. Rows with the same id but different text are separate documents, and rows
    with the same id and text are deduplicated.
    """
    composite_key = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    keyed_docs = beside(docs, composite_key.alias("doc_id"))
    groups = find_near_duplicate_groups(
        keyed_docs.select("doc_id", "doc.text"), shingle_words, max_distance
    )
    key_counts = groups.groupBy(
        "doc_id", expr("doc_id = component_id AS leads")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    tied_docs = keep_ids(keyed_docs, duplicate_keys.filter("leads"))
    deduplicated = least_per_key(tied_docs, ["doc_id"], ["string(doc)"])
    return exclude_ids(keyed_docs, duplicate_keys).union(deduplicated).select("doc.*")
