"""Tests comparing the BPE automaton with naive merging and the tokenizers library."""

from __future__ import annotations

import json
import os
import random
import struct
from bisect import bisect_right
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers

from claimstrata.llm import queries
from claimstrata.llm.bpe import Tokenizer, decode_ids, encode_texts, load_tokenizer
from claimstrata.llm.bpe_automaton import TokenAutomaton
from claimstrata.operators.frames import create_local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_unchanged,
    collect_sorted_by_id,
    documents,
    sample_rows,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_sorted, sample_dir

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"


def load_reference_tokenizer(filename):
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename)
    )


def reference_bpe_merge(word, merges):
    tokens = list(word)
    for left, right, token in merges:
        pos = 0
        while pos < len(tokens):
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [token]
            pos += 1
    return tokens


@pytest.mark.parametrize("seed", range(15))
def test_automaton_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 12:
        left, right = (min(rng.choices(range(len(vocab)), k=2)) for _ in range(2))
        if (merged := vocab[left] + vocab[right]) not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(merged)
    automaton = TokenAutomaton.compile({0: 0, 1: 1}, merges)
    for word in product((0, 1), repeat=9):
        assert automaton.path(word) == reference_bpe_merge(word, merges)
    for first, second in product(range(len(vocab)), repeat=2):
        has_arc = (
            bisect_right(automaton.target[first], automaton.column[second]) % 2 == 0
        )
        assert has_arc == (
            reference_bpe_merge(vocab[first] + vocab[second], merges) == [first, second]
        )


@pytest.mark.parametrize("name", [queries.VOCABULARY_FILE, BYTE_LEVEL_TOKENIZER_FILE])
def test_unicode_encoding_and_decoding_match_reference_tokenizer(name):
    rng = random.Random(0)
    reference = load_reference_tokenizer(name)
    tokenizer = load_tokenizer(name)
    fragments = [
        *map(
            chr,
            [*range(0x500), *range(0x2000, 0x2070), 0x3000, 0xFEFF, 0x1F600, 0x6F22],
        )
    ]
    fragments += [
        " ",
        "\n",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "aa",
    ] * 60
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)]
    texts += ["", "ΟΔΟΣ ΟΔΟΣ.", "ab" * 20_000, " " * 999 + "x", "!" * 999]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [
        e.ids for e in reference.encode_batch(texts, add_special_tokens=False)
    ]
    decoded = reference.decode_batch(ids.to_pylist(), skip_special_tokens=False)
    assert tokenizer.decode(ids[5:]).to_pylist() == decoded[5:]


def test_edge_case_texts_round_trip(spark):
    tokenizer = load_tokenizer(BYTE_LEVEL_TOKENIZER_FILE)
    texts = [*EDGE_CASE_TEXTS * 2, "<|endoftext|>"]
    docs = with_clashing_columns(documents(spark, texts), "ids", "decoded")
    rows = collect_sorted_by_id(
        decode_ids(encode_texts(docs, tokenizer, specials=False), tokenizer)
    )
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]
    assert (
        all(row["n_tokens"] == len(row["ids"]) for row in rows)
        and rows[-1]["n_tokens"] > 1
    )
    assert_clashing_columns_unchanged(rows)
    assert encode_texts(docs.limit(0), tokenizer).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_local_frame(
        spark, [(None,), ([64, None, -1, 10**9, 65],), ([127],)], "ids array<long>"
    )
    decoded = decode_ids(df, load_tokenizer(BYTE_LEVEL_TOKENIZER_FILE))
    assert collect_sorted(decoded, "decoded") == [("",), ("ab",), ("�",)]


def test_rejects_out_of_order_merges_and_unsupported_decoder():
    with pytest.raises(ValueError, match="earlier"):
        TokenAutomaton.compile({0: 0}, [(1, 0, 2), (0, 0, 1)])
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_TOKENIZER_FILE).read_bytes()
    )
    with pytest.raises(ValueError, match="supported"):
        Tokenizer.from_spec(spec | {"decoder": {"type": "WordPiece"}})


def test_sample_corpus_matches_reference_tokenizer(spark):
    tokenizer = load_reference_tokenizer(queries.VOCABULARY_FILE)
    expected = []
    for doc in sample_rows("sf0.01", "documents"):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (doc["doc_id"], len(ids), *(sha256(c).hexdigest() for c in contents))
        )
    digests = queries.token_digests(spark, sample_dir("sf0.01"))
    assert collect_sorted(digests) == sorted(expected)
    assert physical_plan(digests).count("ArrowEvalPython") == 1
