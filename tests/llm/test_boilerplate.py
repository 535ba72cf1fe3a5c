"""Tests for per-host boilerplate removal. All pages are synthetic."""

from __future__ import annotations

import duckdb

from claimstrata.llm import queries
from claimstrata.llm.boilerplate import remove_boilerplate, url_host
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_unchanged,
    collect_sorted_by_id,
    documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, physical_plan, sample_dir


def test_boilerplate_threshold_is_relative_to_host_page_count(spark):
    small_site = [f"Menu\nsmall {n}\n\n Menu\r" for n in range(3)]
    large_site = [f"Menu\nlarge {n}\nMenu" if n < 3 else f"large {n}" for n in range(6)]
    urls = ["https://WWW.Small.example/a"] * 2 + ["http://small.example:80/b"]
    urls += ["https://large.example/"] * 6
    pages = documents(spark, small_site + large_site, source=urls)
    cleaned = remove_boilerplate(pages, url_host("source"), max_ratio=0.5)
    rows = collect_sorted_by_id(cleaned)
    assert [row["text"] for row in rows] == [
        f"small {n}\n" for n in range(3)
    ] + large_site
    assert [(row["n_lines"], row["n_removed_lines"]) for row in rows[2:4]] == [
        (4, 2),
        (3, 0),
    ]
    assert "Exchange hashpartitioning" not in physical_plan(cleaned)


def test_handles_edge_case_pages_and_skewed_host(spark, as_if_large):
    many_lines = "\n".join(map(str, range(20_000)))
    pages = (
        [("odd", text) for text in EDGE_CASE_TEXTS]
        + [(None, "no site")] * 4
        + [("two", "few")] * 2
    )
    unchanged = [text for _, text in pages]
    pages += [("copies", many_lines)] * 3 + [
        ("hot", f"top\nbody {n}") for n in range(200)
    ]
    sources, texts = zip(*pages)
    docs = with_clashing_columns(
        documents(spark, texts, source=sources), "page", "n_lines"
    )
    rows = collect_sorted_by_id(remove_boilerplate(docs, "source"))
    assert [row["text"] for row in rows] == unchanged + [""] * 3 + [
        f"body {n}" for n in range(200)
    ]
    assert [row["n_lines"] for row in rows[:3]] == [0, 1, 2]
    assert_clashing_columns_unchanged(rows)


def test_counts_duplicate_rows_as_pages_and_handles_empty_input(spark):
    duplicates = documents(spark, ["same"] * 3, doc_id=[None] * 3)
    assert [
        row["text"]
        for row in collect_sorted_by_id(remove_boilerplate(duplicates, "source"))
    ] == [""] * 3
    assert remove_boilerplate(documents(spark, []), "source").isEmpty()


def test_sample_corpus_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            queries.TEXTS_WITHOUT_BOILERPLATE_SQL
        ).to_arrow_table()
    assert sum(expected["n_removed_lines"].to_pylist()) > 50
    assert_same_rows(queries.texts_without_boilerplate(spark, data_dir), expected)
