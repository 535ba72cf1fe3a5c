"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from claimstrata.llm import corpus, hamming_trie, queries, simhash
from claimstrata.operators.frames import create_local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_unchanged,
    collect_sorted_by_id,
    documents,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted, sample_dir


def fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_components(keys, max_distance=4):
    """Label each key with the lowest index in its connected component.

    Two keys are linked if their Hamming distance is at most ``max_distance``.
    """
    keys, labels = np.array(keys, np.uint64), np.full(len(keys), -1)
    for start in range(len(keys)):
        stack = [start]
        while stack:
            if labels[node := stack.pop()] < 0:
                labels[node] = start
                is_neighbour = np.bitwise_count(keys ^ keys[node]) <= max_distance
                stack.extend(np.flatnonzero(is_neighbour & (labels < 0)))
    return labels.tolist()


def clustered_keys(seed, n_clusters, cluster_size):
    """Generate keys from random walks with steps near the Hamming limit, plus one dense cluster."""
    rng = random.Random(seed)
    keys = {0, 2**63, 2**64 - 1}

    def flip_bits(key, n_bits):
        return key ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    for _ in range(n_clusters):
        key = rng.getrandbits(64)
        keys.update(
            key := flip_bits(key, rng.choice([2, 4, 4, 5])) for _ in range(cluster_size)
        )
    return sorted(
        keys
        | {
            flip_bits(key, rng.randrange(5))
            for _ in range(n_clusters * cluster_size // 2)
        }
    )


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_trie_components_match_reference(budget, monkeypatch):
    monkeypatch.setattr(hamming_trie, "PAIRS_PER_STEP", 500)
    first_keys = clustered_keys(1, 40, 20)
    second_keys = clustered_keys(1, 5, 20)
    keys = np.array([*first_keys, 7, *second_keys], np.uint64)
    bounds = np.array([0, len(first_keys), len(first_keys) + 1, len(keys)])
    second_labels = [
        len(first_keys) + 1 + label
        for label in reference_components(second_keys, budget)
    ]
    expected = [
        *reference_components(first_keys, budget),
        len(first_keys),
        *second_labels,
    ]
    assert hamming_trie.link_close_keys(keys, bounds, budget).tolist() == expected


@pytest.mark.parametrize(
    ("keys", "tries"), [(0, 5), (10**8, 15), (10**11, 35), (10**15, 70)]
)
def test_near_duplicate_keys_share_a_prefix_at_every_scale(keys, tries):
    masks = simhash.prefix_masks(keys, 4)
    assert len(masks) == tries
    for bits in combinations(range(0, 64, 3), 4):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_preserves_links_in_oversized_subtrees_and_across_tasks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(simhash, "MAX_PIECE_KEYS", 20)
    keys = clustered_keys(2, 30, 30)
    signed_keys = np.array(keys, np.uint64).view(np.int64).tolist()
    components_df = simhash.link_fingerprints(
        create_local_frame(spark, [(k,) for k in signed_keys], "fingerprint long")
    )
    component_by_key = dict(components_df.collect())
    first_index = {}
    actual = [
        first_index.setdefault(component_by_key.get(key, key), i)
        for i, key in enumerate(signed_keys)
    ]
    assert actual == reference_components(keys)


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1].upper() + " more", "ONE", "ONE"]
    docs = documents(spark, texts, doc_id=[*range(len(texts) - 2), 50, 50])
    rows = collect_sorted_by_id(
        simhash.find_near_duplicate_groups(with_clashing_columns(docs, "fingerprint"))
    )
    assert [row["fingerprint"] % 2**64 for row in rows] == list(map(fingerprint, texts))
    assert [row["component_id"] for row in rows] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 8, 3, 3]


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", broadcast_ids)
    text = random_text(1, 3_000)
    texts = [text, f"{text} end", text, "b", "b", "a", "no id", None, ""]
    docs = documents(spark, texts, doc_id=[3, 2, None, 5, 5, 5, None, 6, 7])
    rows = collect_sorted_by_id(
        simhash.drop_near_duplicates(with_clashing_columns(docs))
    )
    expected = {(2, texts[1]), (5, "a"), (5, "b"), (None, "no id"), (6, None)}
    assert (
        len(rows) == len(expected)
        and {(row["doc_id"], row["text"]) for row in rows} == expected
    )
    assert_clashing_columns_unchanged(rows)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_corpus_components_match_reference(spark):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in sample_rows("sf0.01", "documents")
    )
    keys = [fingerprint(text) for _, text in docs]
    expected = [
        (doc_id, f"{key:016x}", docs[root_index][0])
        for (doc_id, _), key, root_index in zip(docs, keys, reference_components(keys))
    ]
    assert (
        collect_sorted(queries.simhash_components(spark, sample_dir("sf0.01")))
        == expected
    )
