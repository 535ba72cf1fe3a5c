"""Build Spark SQL expressions for raw row hashes and sort keys from column names."""

from __future__ import annotations

from collections.abc import Iterable

_UNQUOTED_FIELD_PATTERN = r'\A[^\s"\\,()]++\z'


def _format_record_field(column: str) -> str:
    value = f"CAST({column} AS STRING)"
    escaped = f"""replace(replace({value}, chr(92), repeat(chr(92), 2)), '"', '""')"""
    quoted = f"""coalesce('"' || {escaped} || '"', '')"""
    return f"IF({value} RLIKE r'{_UNQUOTED_FIELD_PATTERN}', {value}, {quoted})"


def serialize_row(columns: Iterable[str]) -> str:
    """Serialize the columns as a SQL record literal, such as ``(a,,"b c")``.

    Nulls become empty fields. A value that is empty or contains whitespace, a quote, backslash,
    comma or parenthesis is quoted, with its quotes and backslashes doubled.
    """
    return f"concat('(', concat_ws(',', {', '.join(map(_format_record_field, columns))}), ')')"


def row_hash(columns: Iterable[str]) -> str:
    """Return the MD5 of :func:`serialize_row`, matching hashes stored by a relational warehouse."""
    return f"md5({serialize_row(columns)})"


def fingerprint(columns: Iterable[str]) -> str:
    """Return a collision-resistant SHA-256 row hash that distinguishes nulls from empty strings."""
    values = ", ".join(f"CAST({column} AS STRING)" for column in columns)
    return f"sha2(to_json(array({values})), 256)"


def sort_key(columns: Iterable[str]) -> str:
    """Build a single string sort key that orders by the columns left to right, with nulls last.

    Non-null values are prefixed with 0, nulls are encoded as 1, and fields are joined with NUL.
    An embedded NUL is escaped by appending 2, so it sorts after the end of a value.
    """
    values = ", ".join(f"CAST({column} AS STRING)" for column in columns)
    encoded = "coalesce('0' || replace(x, chr(0), chr(0) || '2'), '1')"
    return f"concat_ws(chr(0), transform(array({values}), x -> {encoded}))"
