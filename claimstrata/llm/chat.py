r"""Format conversations for training, with a loss mask and placeholders for attachments.

A turn becomes ``<|role|>\n`` + its parts + ``</s>\n``, and the n-th attachment ``<|image_n|>``,
``<|audio_n|>`` or ``<|document_n|>``. Text and roles are escaped to prevent control token
injection: backslashes are doubled, and the empty escape sequence ``\&`` is inserted into each
control string. Only built-in Spark functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    format_string,
    length,
    lit,
    nvl,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from claimstrata.llm.chat_parts import PartVisitor, TokenCounts, content_part
from claimstrata.operators.joins import SkewedRows
from claimstrata.operators.ordering import with_running_totals
from claimstrata.sources.scratch import materialize

SEGMENT_CHARS = 100_000
TRAINED_ROLE = "assistant"

OPEN, CLOSE, END_OF_TURN = "<|", "|>", "</s>"
# Delimiters of this chat template, and of others that tokenizers also treat as special tokens.
CONTROL_STRINGS = (
    OPEN,
    CLOSE,
    END_OF_TURN,
    "<s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)


def escape(text: Column) -> Column:
    """Escape control strings, including any the next part could complete. Null becomes empty."""
    patterns = []
    for control in CONTROL_STRINGS:
        truncated = (
            re.escape(control[1:end]) + r"\z" for end in range(1, len(control))
        )
        lookahead = "|".join([re.escape(control[1:]), *truncated])
        patterns.append(f"(?<={re.escape(control[0])})(?={lookahead})")
    first_chars = re.escape(
        "".join(sorted({control[0] for control in CONTROL_STRINGS}))
    )
    backslash_escaped = replace(coalesce(text, lit("")), lit("\\"), lit("\\\\"))
    return regexp_replace(
        backslash_escaped, f"[{first_chars}](?:{'|'.join(patterns)})", r"$0\\&"
    )


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`. Also works on concatenated escaped strings."""
    return regexp_replace(text, r"\\(?:(\\)|&)", "$1")


def _make_piece(kind: str, text: Column, uri: Column | None = None) -> Column:
    return struct(
        lit(kind).alias("kind"),
        text.alias("text"),
        lit(uri).cast("string").alias("uri"),
    )


class _FlattenVisitor(PartVisitor):
    """Escapes text parts and converts attachments to references. Placeholders are added later."""

    def text(self, part: Column) -> Column:
        return _make_piece("text", escape(part["text"]))

    def image(self, part: Column) -> Column:
        return _make_piece("image", lit(""), part["uri"])

    def audio(self, part: Column) -> Column:
        return _make_piece("audio", lit(""), part["uri"])

    def document(self, part: Column) -> Column:
        return _make_piece("document", lit(""), part["uri"])


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each turn's ``text`` in a single text part."""
    return turns.withColumn("parts", array(content_part("text", text=col("text"))))


def _assign_segments(turns: DataFrame, segment_chars: int) -> DataFrame:
    """Add a ``segment`` index and a ``whole`` flag for conversations that fit in one segment.

    Long conversations are split into equal-sized ranges so that none ends up in a single task.
    """
    parts_size_sql = (
        "aggregate(parts, 0L, (size, part) -> size + 1 + zeroifnull(length(part.text)))"
    )
    turn_size = expr(f"1 + length(role) + zeroifnull({parts_size_sql})")
    # Wrap the id in a struct to make the join key null-safe.
    sized_df = turns.withColumns({"size": turn_size, "key": struct("conv_id")})
    totals_df = sized_df.groupBy("key").agg(F.sum("size").alias("size"))
    oversized_keys = materialize(
        totals_df.filter(col("size") > segment_chars).select("key")
    )
    skewed = SkewedRows(sized_df, ["key"], spread_by=["turn", "role", "parts"])
    running_totals_df = with_running_totals(
        skewed.join(oversized_keys, "left_semi"),
        ["key"],
        _turn_order(),
        {"end": col("size")},
    )
    segment_sql = f"(end - size) div {segment_chars}"
    return (
        skewed.join(oversized_keys, "left_anti")
        .selectExpr(*turns.columns, "0L AS segment", "true AS whole")
        .union(running_totals_df.selectExpr(*turns.columns, segment_sql, "false"))
    )


def _turn_order() -> list[Column]:
    return [col("turn").asc_nulls_last(), col("role"), col("parts")]


def _build_turn_pieces(counts: TokenCounts) -> Column:
    """Build a turn's pieces with token counts: role header, parts, then end-of-turn delimiter."""

    def with_tokens(piece: Column, tokens: Column) -> Column:
        return struct(piece.alias("piece"), tokens.cast("long").alias("tokens"))

    def make_delimiter(text: Column) -> Column:
        return array(with_tokens(_make_piece("mark", text), lit(1)))

    header = concat(lit(OPEN), escape(col("role")), lit(f"{CLOSE}\n"))
    body = transform(
        "parts",
        lambda part: with_tokens(_FlattenVisitor().visit(part), counts.visit(part)),
    )
    return concat(
        make_delimiter(header),
        coalesce(body, array()),
        make_delimiter(lit(f"{END_OF_TURN}\n")),
    )


def _collect_sorted_pieces(condition: Column, **fields: Column) -> Column:
    """Collect ``fields`` as structs from rows matching ``condition``, sorted by the first field."""
    row = struct(*(value.alias(name) for name, value in fields.items()))
    return sort_array(collect_list(when(condition, row)))


def format_conversations(
    turns: DataFrame,
    counts: TokenCounts = TokenCounts(),
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``; other columns are ignored.

    A conversation is one row with ``whole`` set. One of over ``segment_chars`` characters is cut
    between turns into rows of about that size, which follow each other by ``segment``. A row has:

    - ``text`` and ``n_turns``;
    - ``loss_spans``: the ``start`` (from 0) and ``length`` in code points of each assistant text;
    - ``attachments``: each placeholder's ``number``, ``kind``, ``uri``, ``start`` and ``tokens``;
    - ``expanded_tokens``: the length of the model's input once placeholders are expanded.

    Turns go by number, null last, and then by role and content; repeated rows are all kept. A null
    role, text or list of parts is empty, and all rows with a null id are one conversation.
    """
    input_df = turns.select(
        "conv_id", "turn", nvl("role", lit("")).alias("role"), "parts"
    )
    segment_keys = ["conv_id", "segment", "whole"]
    segment_window = Window.partitionBy(*segment_keys)
    running_window = segment_window.orderBy("turn_no", "pos").rowsBetween(
        Window.unboundedPreceding, 0
    )
    kind, text, start, tokens = map(col, ("kind", "text", "start", "tokens"))
    is_attachment = ~kind.isin("mark", "text")
    placeholder = format_string(f"{OPEN}%s_%d{CLOSE}", kind, "number")
    pieces_df = (
        _assign_segments(input_df, segment_chars)
        .withColumn(
            "turn_no", row_number().over(segment_window.orderBy(*_turn_order()))
        )
        .select(
            *segment_keys, "turn_no", "role", posexplode(_build_turn_pieces(counts))
        )
        .select(*segment_keys, "turn_no", "role", "pos", "col.piece.*", "col.tokens")
        .withColumn("number", count_if(is_attachment).over(running_window))
        .withColumn("text", when(is_attachment, placeholder).otherwise(text))
        .withColumn("start", F.sum(length(text)).over(running_window) - length(text))
    )
    in_loss_mask = (col("role") == TRAINED_ROLE) & (kind == "text") & (text != "")
    attachment_fields = {
        name: col(name) for name in ("number", "kind", "uri", "start", "tokens")
    }
    return pieces_df.groupBy(*segment_keys).agg(
        array_join(
            _collect_sorted_pieces(text != "", start=start, text=text)["text"], ""
        ).alias("text"),
        F.max("turn_no").cast("long").alias("n_turns"),
        _collect_sorted_pieces(in_loss_mask, start=start, length=length(text)).alias(
            "loss_spans"
        ),
        _collect_sorted_pieces(is_attachment, **attachment_fields).alias("attachments"),
        F.sum(tokens).alias("expanded_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, dropping placeholders."""
    opening, closing, end = map(re.escape, (OPEN, CLOSE, END_OF_TURN))

    def parse_turn(turn: Column) -> Column:
        header_and_body = split(substr(turn, lit(len(OPEN) + 1)), f"{closing}\n", 2)
        text = regexp_replace(header_and_body[1], rf"{opening}[a-z]+_\d+{closing}", "")
        return struct(
            unescape(header_and_body[0]).alias("role"), unescape(text).alias("text")
        )

    return transform(array_remove(split(formatted, f"{end}\n"), ""), parse_turn)


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and joined without a separator."""
    spans = transform(
        loss_spans, lambda s: substr(formatted, s["start"] + 1, s["length"])
    )
    return unescape(array_join(spans, ""))


def audit_conversations(df: DataFrame) -> DataFrame:
    """Compute checksums and counts per formatted conversation, to reconcile against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the text covered by the loss mask. Per-segment SHA-256 digests cannot be combined, so
    this is the only place where the segments of a long conversation are reassembled.
    """
    turns = parse_turns(col("text"))
    lines = transform(
        turns, lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    texts = {
        "turns": array_join(lines, ""),
        "loss": extract_masked_text(col("text"), col("loss_spans")),
    }
    counts = {
        "n_turns": size(turns),
        "formatted_chars": length("text"),
        "n_attachments": size("attachments"),
        "expanded_tokens": col("expanded_tokens"),
    }
    parsed_df = df.withColumns(
        texts | {name: n.cast("long") for name, n in counts.items()}
    )

    def concat_segments(name: str) -> Column:
        segments = _collect_sorted_pieces(
            lit(True), segment=col("segment"), text=col(name)
        )
        return array_join(segments["text"], "").alias(name)

    grouped_segments = parsed_df.filter("NOT whole").groupBy("conv_id")
    return (
        parsed_df.filter("whole")
        .select("conv_id", *texts, *counts)
        .union(grouped_segments.agg(*map(concat_segments, texts), *map(F.sum, counts)))
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(turns, 256) AS turns_sha256",
            "bigint(length(loss)) AS loss_chars",
            "sha2(loss, 256) AS loss_sha256",
            "formatted_chars",
            "n_attachments",
            "expanded_tokens",
        )
    )
