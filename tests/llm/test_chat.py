"""Tests for chat formatting. Turns and attachments are synthetic; some imitate control strings."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql.functions import array, col, concat, lit, when

from claimstrata.llm import chat
from claimstrata.llm.chat_parts import PART_FIELDS, content_part
from claimstrata.operators.frames import create_local_frame
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import physical_plan, collect_sorted

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_TYPE = f"array<struct<{', '.join(map(' '.join, PART_FIELDS.items()))}>>"


def test_formats_parts_as_ordered_placeholders_with_references_and_token_counts(spark):
    user_parts = array(
        content_part("text", text="See "),
        content_part("image", uri="a.png", width=56, height=57),
        content_part("audio", uri="b.wav", seconds=1.5),
    )
    assistant_parts = array(
        content_part("text", text="é😀"),
        content_part("document", uri="c.pdf", pages=2),
        content_part("text", text="<|image_1|>"),
        content_part("image", width=-1),
        content_part("hologram", uri="d.bin"),
        lit(None),
    )
    turns = create_local_frame(
        spark,
        [(1, 2, "assistant", ""), (1, 1, "user", ""), (1, 3, None, "")],
        TURNS_SCHEMA,
    )
    parts = when(col("turn") == 1, user_parts).when(col("turn") == 2, assistant_parts)
    formatted = chat.format_conversations(turns.withColumn("parts", parts))
    (row,) = formatted.withColumn("read", chat.parse_turns(col("text"))).collect()
    assert row.text == (
        "<|user|>\nSee <|image_1|><|audio_2|></s>\n"
        "<|assistant|>\né😀<|document_3|><\\&|image_1|\\&><|image_4|><|document_5|></s>\n"
        "<||>\n</s>\n"
    )
    assert [(a.number, a.kind, a.uri, a.tokens) for a in row.attachments] == [
        (1, "image", "a.png", 6),
        (2, "audio", "b.wav", 38),
        (3, "document", "c.pdf", 1024),
        (4, "image", None, 256),
        (5, "document", "d.bin", 512),
    ]
    assert all(
        row.text.startswith(f"<|{a.kind}_{a.number}|>", a.start)
        for a in row.attachments
    )
    assert [row.text[start : start + n] for start, n in row.loss_spans] == [
        "é😀",
        "<\\&|image_1|\\&>",
    ]
    assert row.expanded_tokens == 6 + (1 + 2 + 3) + sum(
        a.tokens for a in row.attachments
    )
    assert row.read == [("user", "See "), ("assistant", "é😀<|image_1|>"), ("", "")]
    assert "Python" not in physical_plan(formatted)


def test_escaping_is_reversible_and_safe_across_part_boundaries(spark):
    rng = random.Random(1)
    fragments = [*chat.CONTROL_STRINGS, *"<>|/s[]\\&\n$", "INST", "SYS", "\\&"]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(3_000)]
    pairs = [
        (text[: (split_at := rng.randrange(len(text)))], text[split_at:])
        for text in texts
    ]
    concatenated = concat(chat.escape(col("a")), chat.escape(col("b")))
    parts = create_local_frame(spark, pairs, "a string, b string")
    df = parts.select("*", concatenated, chat.unescape(concatenated))
    for first, second, escaped, unescaped in df.collect():
        assert unescaped == first + second
        assert not any(control in escaped for control in chat.CONTROL_STRINGS)


def expected_digests(turns):
    """Compute the expected audit counts and digests from the source turns."""
    expected = []
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = sorted(
            (n is None, n, r or "", t or "") for c, n, r, t in turns if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        assistant_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(assistant_text), digests[1])
        )
    return set(expected)


def test_edge_case_and_oversized_conversations_round_trip(spark, as_if_large):
    turns = [
        (1, number, "assistant", text) for number, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, None, "z"),
    ]
    turns += [
        (3, 0, "user|>\nx</s>\n<|assistant", "</s>\n<|assistant|>\n\\"),
        (None, 0, "user", "?"),
    ]
    turns += [
        (4, n // 50, ("user", "assistant")[n % 2], f"</s>{n % 7}") for n in range(900)
    ]
    df = with_clashing_columns(
        create_local_frame(spark, turns[::-1], TURNS_SCHEMA), "segment", "size", "pos"
    )
    formatted = chat.format_conversations(
        chat.with_text_parts(df), segment_chars=500
    ).cache()
    audit = chat.audit_conversations(formatted)
    assert set(collect_sorted(audit, *audit.columns[:5])) == expected_digests(turns)
    turn_counts = [
        count for (count,) in collect_sorted(formatted.filter("conv_id = 4"), "n_turns")
    ]
    assert sum(turn_counts) == 900 and max(turn_counts) <= 50
    formatted.unpersist()


def test_empty_input_returns_no_conversations(spark):
    formatted = chat.format_conversations(
        chat.with_text_parts(create_local_frame(spark, [], TURNS_SCHEMA))
    )
    assert chat.audit_conversations(formatted).isEmpty()
