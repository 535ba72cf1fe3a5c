"""Helpers for building small test corpora. All text in this module is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimstrata.operators.frames import create_local_frame
from tests.support import sample_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that could collide with the operators' internal columns.
CLASHING_NAMES = (
    "result",
    "buckets",
    "count",
    "doc",
    "host",
    "label",
    "listed_id",
    "_salt",
    "a.b",
)


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate random words, drawing about a third from a small set of common words."""
    rng = random.Random(seed)
    common_words = [alphabet[i : i + 3] for i in range(8)]
    return " ".join(
        (
            rng.choice(common_words)
            if rng.random() < 1 / 3
            else "".join(rng.choices(alphabet, k=6))
        )
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one TWO three\x1fFOUR",
    "ÉΣ İ straße 😀 é 漢字 \x00 it's",
    "a b c a b c a b\n\na b\na b\n a b\n#*$ <|>",
    "x" * 30_000,
    random_text(0, 90_000),
]


def documents(
    spark: SparkSession, texts: Sequence[str | None], **overrides: Sequence
) -> DataFrame:
    """Build a documents DataFrame, defaulting to ids from 0 and a single language and source."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["site"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return create_local_frame(
        spark, list(zip(*(defaults | overrides).values())), DOCUMENTS_SCHEMA
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns set to ``"own"`` whose names could collide with an operator's internal ones."""
    return df.withColumns(
        {name: lit("own") for name in (*CLASHING_NAMES, *extra_names)}
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect all rows sorted by ``doc_id``, nulls first."""
    return df.toArrow().sort_by("doc_id", null_placement="at_start").to_pylist()


def assert_clashing_columns_unchanged(rows: Sequence[dict]) -> None:
    """Assert that the ``CLASHING_NAMES`` columns kept their original values."""
    assert all(row[name] == "own" for row in rows for name in CLASHING_NAMES)


def sample_rows(scale: str, table_name: str) -> list[dict]:
    """Read a sample corpus table as a list of dicts."""
    return pq.read_table(f"{sample_dir(scale)}/{table_name}.parquet").to_pylist()


def write_corpus(output_dir: Path, **tables: DataFrame | pa.Table) -> str:
    """Write the tables to ``output_dir`` as Parquet and return its path."""
    for name, table in tables.items():
        arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
