"""Test that block-wise reads of token files find the same documents as a sequential scan."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from claimstrata.llm import queries, token_files
from claimstrata.llm.bpe import encode_texts, load_tokenizer
from claimstrata.llm.token_files import TokenFormat, count_tokens, write_token_files
from claimstrata.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import collect_sorted


def expected_document_spans(file_name, token_ids, separator):
    spans, start = [], 0
    for pos, token in enumerate(token_ids):
        if token == separator:
            spans.append((file_name, len(spans), start, pos - start, True))
            start = pos + 1
    return spans + [(file_name, len(spans), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(("id_type", "block_tokens"), [("<u2", 1), (">u4", 7)])
def test_merges_document_spans_across_blocks(
    spark, tmp_path, monkeypatch, id_type, block_tokens
):
    monkeypatch.setattr(token_files, "BLOCKS_PER_SPAN", 3)
    # Token 256 followed by token 1 contains the separator's bytes, but not on a token boundary.
    separator = 257
    token_dir = tmp_path / "token files 100%"
    files = {
        "random.bin": np.random.default_rng(0)
        .choice([256, 1, 1, 256, separator], 500)
        .tolist(),
        "one long.bin": [5] * 100 + [separator],
        "deeper/separators.bin": [separator] * 8,
        "unfinished.bin": [separator, *[9] * 13],
        "empty.bin": [],
    }
    for name, ids in files.items():
        (token_dir / name).parent.mkdir(exist_ok=True)
        (token_dir / name).write_bytes(
            np.array(ids, id_type).tobytes() + b"\x01" * (len(ids) == 14)
        )
    counts_df = count_tokens(
        spark, str(token_dir), TokenFormat(separator, id_type), block_tokens
    )
    expected = [
        row
        for name, ids in files.items()
        for row in expected_document_spans(name, ids, separator)
    ]
    assert collect_sorted(counts_df) == sorted(expected)


def test_round_trip_preserves_token_counts(spark, tmp_path):
    tokenizer = load_tokenizer(queries.VOCABULARY_FILE)
    token_format = TokenFormat(tokenizer.special_ids["<|endoftext|>"])
    token_dir = str(tmp_path / "tokens")
    texts = [*EDGE_CASE_TEXTS, "a <|endoftext|> b", "twice", "twice"]
    docs = documents(spark, texts, doc_id=[None, *range(len(texts) - 3), 99, 99])
    locations_df = write_token_files(
        with_clashing_columns(docs, "file"), tokenizer, token_dir, token_format
    )
    counts_df = count_tokens(spark, token_dir, token_format).join(
        locations_df, ["file", "doc_no"], "full"
    )
    encoded_df = encode_texts(docs, tokenizer, specials=False)
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == collect_sorted(
        encoded_df, "doc_id", "n_tokens"
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, tokenizer, token_dir, token_format)
    with pytest.raises(ValueError, match="do not fit"):
        write_token_files(docs, tokenizer, token_dir, TokenFormat(0, "<i2"))


def test_task_rerun_with_different_row_order_does_not_overwrite_files(
    spark, tmp_path, monkeypatch
):
    def materialize_and_rerun(df):
        committed_df = materialize(df)
        df.collect()
        return committed_df

    tokenizer = load_tokenizer(queries.VOCABULARY_FILE)
    token_format = TokenFormat(65_535)
    docs = documents(spark, ["word " * size for size in range(20)]).coalesce(1)
    shuffled_docs = docs.sortWithinPartitions(
        expr("reflect('java.lang.Math', 'random')")
    )
    with monkeypatch.context() as patch:
        patch.setattr(token_files, "materialize", materialize_and_rerun)
        locations_df = write_token_files(
            shuffled_docs, tokenizer, str(tmp_path), token_format
        )
    counts_df = count_tokens(spark, str(tmp_path), token_format).join(
        locations_df, ["file", "doc_no"], "full"
    )
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == [
        (size, size) for size in range(20)
    ]


def test_empty_input_returns_no_counts(spark, tmp_path):
    tokenizer = load_tokenizer(queries.VOCABULARY_FILE)
    token_format = TokenFormat(65_535)
    assert write_token_files(
        documents(spark, []), tokenizer, str(tmp_path), token_format
    ).isEmpty()
    assert count_tokens(spark, str(tmp_path), token_format).isEmpty()
