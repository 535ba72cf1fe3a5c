"""Typed content parts of a chat turn, and visitors that map each type to a Spark expression."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import ceil, lit, octet_length, struct, when, zeroifnull

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def content_part(kind: str, **values: Column | str | float | None) -> Column:
    """Build a content part struct of type ``kind``. Unspecified ``PART_FIELDS`` are null."""
    fields = {"type": kind, **values}
    if unknown := set(fields) - set(PART_FIELDS):
        raise ValueError(f"a part has no field {sorted(unknown)}")
    return struct(
        *(lit(fields.get(n)).cast(t).alias(n) for n, t in PART_FIELDS.items())
    )


class PartVisitor(ABC):
    """Builds an expression for each part type; :meth:`visit` dispatches on the row's type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on part type. Unknown types are documents if ``uri`` is set, otherwise text."""
        kind = part["type"]
        return (
            when(kind == "text", self.text(part))
            .when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .when((kind == "document") | part["uri"].isNotNull(), self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a text part, which has a ``text`` field."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit an image part, which has ``uri``, ``width`` and ``height`` fields."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit an audio part, which has ``uri`` and ``seconds`` fields."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a document part, which has ``uri`` and ``pages`` fields."""


def _positive_or_default(value: Column, default: float) -> Column:
    return when((value > 0) & (value < 2**31), value).otherwise(default).cast("double")


@dataclass(frozen=True)
class TokenCounts(PartVisitor):
    """Estimates the number of model input tokens that a part expands to.

    Text is estimated from its byte length. Missing or non-positive sizes fall back to the defaults.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    default_pixels: int = 448
    tokens_per_second: float = 25.0
    default_seconds: float = 30.0
    tokens_per_page: int = 512

    def text(self, part: Column) -> Column:
        return ceil(zeroifnull(octet_length(part["text"])) / self.bytes_per_token)

    def image(self, part: Column) -> Column:
        width_patches, height_patches = (
            ceil(
                _positive_or_default(part[dim], self.default_pixels) / self.patch_pixels
            )
            for dim in ("width", "height")
        )
        return width_patches * height_patches

    def audio(self, part: Column) -> Column:
        return ceil(
            _positive_or_default(part["seconds"], self.default_seconds)
            * self.tokens_per_second
        )

    def document(self, part: Column) -> Column:
        return ceil(_positive_or_default(part["pages"], 1) * self.tokens_per_page)
