"""Encode and decode BPE token ids with a compiled automaton. No shuffle is required."""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimstrata.llm.bpe_automaton import TokenAutomaton
from claimstrata.llm.columns import sanitized_text, with_struct_fields
from claimstrata.llm.tasks import sliced_udf
from claimstrata.llm.words import utf8_bytes

WORD_CACHE_SIZE = 2**17
OUTPUT_TYPES = {"ids": "array<int>", "packed_ids": "binary", "decoded": "string"}

# Offset added to the last byte of a word when the vocabulary uses an end-of-word suffix.
_WORD_END = 256
# Default split pattern of the byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 as is, the rest to U+0100 and up."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(b if b != 32 and chr(b).isprintable() else next(fallback_codes))
        for b in range(256)
    ]


def _steps(spec: dict | None, steps_key: str) -> list[dict]:
    if spec and spec["type"] == "Sequence":
        return [step for child in spec[steps_key] for step in _steps(child, steps_key)]
    return [spec] if spec else []


def _lower_case(text: str) -> str:
    """Lowercase each character independently, bypassing the Greek final-sigma rule."""
    return text.replace("Σ", "σ").lower()


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lower_case
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", "\\\\"))
    raise ValueError(f"unsupported normalizer: {step}")


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer. ``labels`` maps each token id to its decoded bytes."""

    automaton: TokenAutomaton
    normalisers: tuple[Callable[[str], str], ...]
    words: regex.Pattern
    marks_word_ends: bool
    special_ids: dict[str, int]
    labels: pa.Array
    label_separator: bytes

    @classmethod
    def from_spec(cls, spec: dict) -> Tokenizer:
        """Compile a parsed ``tokenizer.json``. Unsupported features raise ``ValueError``."""
        model, added = spec["model"], spec["added_tokens"]
        decoder = (spec["decoder"] or {}).get("type")
        options = [
            model.get(n)
            for n in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            t[n]
            for t in added
            for n in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if model["type"] != "BPE" or any(options) or decoder not in (None, "ByteLevel"):
            raise ValueError("only plain byte-level BPE is supported")

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        symbols = {vocab[char]: byte for char, byte in char_to_byte.items()}
        if suffix:
            symbols |= {
                vocab[c + suffix]: _WORD_END + byte for c, byte in char_to_byte.items()
            }
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]

        special_ids = {token["content"]: token["id"] for token in added}
        labels = {
            token_id: bytes(map(char_to_byte.get, name)) if decoder else name.encode()
            for name, token_id in vocab.items()
            if name not in special_ids
        } | {token_id: name.encode() for name, token_id in special_ids.items()}
        return cls(
            TokenAutomaton.compile(symbols, merges),
            tuple(map(_build_normaliser, _steps(spec["normalizer"], "normalizers"))),
            regex.compile(
                _get_pre_tokenizer_pattern(
                    _steps(spec["pre_tokenizer"], "pretokenizers")
                )
            ),
            bool(suffix),
            special_ids,
            pa.array(map(labels.get, range(max(labels) + 1)), pa.binary()),
            b"" if decoder else b" ",
        )

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in self.__dataclass_fields__}

    @cached_property
    def _packed_word(self) -> Callable[[str], bytes]:
        @lru_cache(WORD_CACHE_SIZE)
        def encode_word(word: str) -> bytes:
            symbols = list(word.encode())
            symbols[-1] += _WORD_END * self.marks_word_ends
            return array("I", self.automaton.path(symbols)).tobytes()

        return encode_word

    @cached_property
    def _specials(self) -> regex.Pattern:
        names = sorted(self.special_ids, key=len, reverse=True)
        return regex.compile(f"({'|'.join(map(regex.escape, names)) or '(?!)'})")

    def _packed_text(self, text: str, specials: bool) -> bytes:
        packed_ids = bytearray()
        for i, chunk in enumerate(self._specials.split(text) if specials else [text]):
            if i % 2:
                packed_ids += array("I", [self.special_ids[chunk]])
                continue
            for normalise in self.normalisers:
                chunk = normalise(chunk)
            packed_ids += b"".join(map(self._packed_word, self.words.findall(chunk)))
        return packed_ids

    def encode(self, texts: pa.Array, specials: bool = True) -> pa.ListArray:
        """Encode texts to token ids. If ``specials`` is false, treat special tokens as text."""
        packed_ids = [self._packed_text(text, specials) for text in texts.to_pylist()]
        data, offsets = utf8_bytes(pa.array(packed_ids, pa.binary()))
        return pa.ListArray.from_arrays(offsets // 4, data.view(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self.labels.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.labels)))
        )
        row_indices = (
            ids.value_parent_indices().filter(token_bytes.is_valid()).to_numpy()
        )
        offsets = row_indices.searchsorted(np.arange(len(ids) + 1))
        labels = pa.ListArray.from_arrays(offsets, token_bytes.drop_null())
        joined = pc.binary_join(labels, self.label_separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


@cache
def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Compile a ``tokenizer.json`` from a local ``folder``, by default ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_spec(json.loads(path.read_bytes()))


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    buffers = (4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    outputs: Sequence[str] = ("ids",),
    specials: bool = True,
) -> DataFrame:
    """Tokenize ``text`` and add ``n_tokens`` and the requested ``outputs`` columns.

    The available outputs are ``ids``, ``packed_ids`` (the ids as little-endian uint32) and
    ``decoded`` (the ids decoded back to text). Null or empty text yields no tokens. Special tokens
    are never inserted; those already in the text are recognised unless ``specials`` is false.
    """

    def encode_batch(model: Tokenizer, texts: pa.Array) -> pa.Array:
        ids = model.encode(texts, specials)
        builders = {
            "ids": lambda x: x,
            "packed_ids": _pack_ids,
            "decoded": model.decode,
        }
        columns = [
            ids.value_lengths().cast(pa.int64()),
            *(builders[name](ids) for name in outputs),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", *outputs])

    fields = "".join(f", {name}: {OUTPUT_TYPES[name]}" for name in outputs)
    encode_udf = sliced_udf(
        docs.sparkSession, encode_batch, tokenizer, f"struct<n_tokens: long{fields}>"
    )
    return with_struct_fields(docs, encode_udf(sanitized_text()))


def decode_ids(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, skipping null and unknown ids."""
    decode_udf = sliced_udf(df.sparkSession, Tokenizer.decode, tokenizer, "string")
    return df.withColumn("decoded", decode_udf(col("ids").cast("array<long>")))
