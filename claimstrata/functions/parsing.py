"""Parse raw strings into typed values without failing the job on malformed input.

Each function takes the SQL name of a string column and returns a Spark SQL expression. SQL strings
are used instead of ``Column`` objects because a physician claim has 142 columns: one ``selectExpr``
is a single JVM call, whereas the same projection built from objects takes thousands.

Spark's built-in casts are more lenient than the feeds allow (they accept tabs, ``NaN`` and
non-ASCII digits), so every cast is guarded by a regex.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

Expression = Callable[[str], str]

_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _matches_pattern(raw: str, pattern: str) -> str:
    return rf"{raw} RLIKE r'\A *+{pattern} *+\z'"


def verbatim(raw: str) -> str:
    """Return the raw value unchanged."""
    return raw


def blank_to_null(raw: str) -> str:
    """Trim surrounding spaces and convert empty strings to null."""
    return f"CASE WHEN trim({raw}) <> '' THEN trim({raw}) END"


def safe_date(raw: str) -> str:
    """Parse a ``yyyyMMdd`` date in years 1 to 9999, returning null if invalid."""
    parts = f"substr(trim({raw}), 1, 4), substr(trim({raw}), 5, 2), substr(trim({raw}), 7, 2)"
    matches_format = _matches_pattern(raw, "(?!0000)[0-9]{8}")
    return (
        f"CASE WHEN {matches_format} THEN try_cast(concat_ws('-', {parts}) AS DATE) END"
    )


def safe_iso_date(raw: str) -> str:
    """Parse a ``yyyy-MM-dd`` date in years 1 to 9999, returning null if invalid."""
    matches_format = _matches_pattern(raw, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return f"CASE WHEN {matches_format} THEN try_cast({raw} AS DATE) END"


def safe_smallint(raw: str) -> str:
    """Parse an optionally signed 16-bit integer, returning null if malformed or out of range."""
    return f"CASE WHEN {_matches_pattern(raw, '[+-]?[0-9]++')} THEN try_cast({raw} AS SMALLINT) END"


def safe_decimal(raw: str, sql_type: str, default: str = "NULL") -> str:
    """Parse and round to ``sql_type``; return ``default`` if blank or malformed, null on overflow.

    Most claim amounts are a literal ``0.00``, so a fast path skips the regex. Extreme magnitudes
    are detected as doubles first, because the decimal cast throws on exponents near +/-2^31.
    """
    zero = f"CAST(0 AS {sql_type})"
    magnitude = f"abs(try_cast({raw} AS DOUBLE))"
    return (
        f"CASE WHEN {raw} = '0.00' THEN {zero} "
        f"WHEN {_matches_pattern(raw, _NUMBER)} THEN "
        f"IF({magnitude} < 1e-3, {zero}, IF({magnitude} < 1e38, try_cast({raw} AS {sql_type}), NULL)) "
        f"ELSE CAST({default} AS {sql_type}) END"
    )


@dataclass(frozen=True)
class FieldType:
    """Parsing and validation rules for a raw string column.

    ``unreadable`` builds a predicate for non-blank, malformed values; it is ``None`` if any string
    is valid. For decimal types, ``whole_digits`` limits the digits before the decimal point.
    """

    sql_type: str
    typed: Expression
    unreadable: Expression | None = None
    whole_digits: int | None = None

    def any_oversized(self, *raw_columns: str) -> str:
        """Build a predicate that is true if any of the columns overflows this numeric type.

        Only long values or values with an exponent can overflow. That check is cheap for a whole
        row and lets nearly all rows skip parsing amounts that the query does not otherwise use.
        """
        values = ", ".join(raw_columns)
        max_length = (
            f"greatest(0, {', '.join(f'octet_length({raw})' for raw in raw_columns)})"
        )
        has_exponent = " OR ".join(
            f"contains(concat_ws('', {values}), '{e}')" for e in "eE"
        )
        has_overflow = f"exists(array({values}), x -> {safe_decimal('x', self.sql_type, '0')} IS NULL)"
        return f"IF({max_length} > {self.whole_digits} OR {has_exponent}, {has_overflow}, false)"


def _nullable_field_type(sql_type: str, parse: Expression) -> FieldType:
    return FieldType(
        sql_type, parse, lambda raw: f"(trim({raw}) <> '' AND {parse(raw)} IS NULL)"
    )


def _decimal_field_type(whole_digits: int, default: str) -> FieldType:
    sql_type = f"decimal({whole_digits + 2},2)"
    return FieldType(
        sql_type,
        typed=lambda raw: safe_decimal(raw, sql_type, default),
        unreadable=lambda raw: f"(trim({raw}) <> '' AND NOT {_matches_pattern(raw, _NUMBER)})",
        whole_digits=whole_digits,
    )


def coded_field_type(labels: Mapping[str, str]) -> FieldType:
    """Build a field type that maps codes to labels by exact match. Unknown codes become null."""
    when_clauses = " ".join(
        f"WHEN '{code}' THEN '{label}'" for code, label in labels.items()
    )
    return FieldType("string", lambda raw: f"CASE {raw} {when_clauses} END")


ID = FieldType("string", verbatim)
TEXT = FieldType("string", blank_to_null)
DATE = _nullable_field_type("date", safe_date)
ISO_DATE = _nullable_field_type("date", safe_iso_date)
INTEGER = _nullable_field_type("smallint", safe_smallint)
AMOUNT = _decimal_field_type(whole_digits=10, default="0")
QUANTITY = _decimal_field_type(whole_digits=6, default="NULL")
ONE_FLAG = FieldType("boolean", lambda raw: f"({raw} = '1')")
Y_FLAG = FieldType("boolean", lambda raw: f"(trim({raw}) IN ('Y', 'y'))")
