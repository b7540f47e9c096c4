"""Parsing of log payloads into typed columns.

All parsing is expressed with built-in Spark functions, so it stays in the JVM
and inside whole-stage code generation. Each parser returns the typed value and
whether the record is readable, so callers can fail, quarantine or drop bad
records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space trimmed around a price: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = " \t\n\x0b\f\r"
# Accepted price spellings once trimmed: an optional sign, ASCII digits, an
# optional fraction and exponent; or, in any letter case, NaN, or Inf or
# Infinity with an optional sign.
PRICE_TEXT = r"^(?:[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf(?:inity)?))\z"


# JSON has no number for these, so they are published as strings.
NON_FINITE = ("NaN", "Infinity", "-Infinity")


def _price_core(value: Column) -> Column:
    return F.trim(value, F.lit(ASCII_WHITESPACE))


def is_price_text(value: Column) -> Column:
    """True when the text is a price; null for null text."""
    return _price_core(value).rlike(PRICE_TEXT)


def price_of_valid_text(value: Column) -> Column:
    """The double of a text already known to pass ``is_price_text``.

    Spark's cast reads every accepted spelling (NaN, Inf, Infinity in any case,
    signs, exponents) as the nearest double. Filtering on ``is_price_text``
    and then projecting this keeps the pattern match out of the projection.
    """
    return _price_core(value).try_cast("double")


def price_from_text(value: Column) -> Column:
    """Nearest double to a price written as text, or null when it is not a price.

    NaN, infinities and -0.0 are kept. Anything else (blanks, commas, currency
    signs, full-width digits, words, null) gives null.
    """
    return F.when(is_price_text(value), price_of_valid_text(value))


def _node(doc: Column, path: str) -> Column:
    """The JSON node at ``path`` as a variant; SQL null when the path is missing."""
    return F.variant_get(doc, path, "variant")


def _kind(node: Column) -> Column:
    """Type name of a variant node: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID (JSON null), ..."""
    return F.schema_of_variant(node)


def _is_number(doc: Column, path: str) -> Column:
    """True for a JSON number and for a JSON string that names a non-finite one, as published logs write it."""
    kind = _kind(_node(doc, path))
    named = F.try_variant_get(doc, path, "string").isin(*NON_FINITE)
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL") | ((kind == "STRING") & named)


def with_json_doc(df: DataFrame, value: str = "value", alias: str = "_doc") -> DataFrame:
    """Add the parsed JSON document of ``value`` as a variant column (null when not JSON).

    The parse is produced by a one-element ``explode`` so that it runs once per
    row: every field lookup then reads the column, and a filter on those fields
    cannot be pushed below the generator and re-parse the text.

    The parser stops at the end of the first JSON value. Nothing can follow it if the text starts an object and
    its first closing brace is its end, as in nearly all records. Elsewhere, text after it shows when the whole
    is read as an array's element and as an object's field: no trailing text passes both.
    """
    text = F.col(value)
    plain = text.startswith("{") & (F.instr(text, "}") == F.char_length(text))
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"d":'), text, F.lit("}"))
    ).isNotNull()
    return df.select("*", F.explode(F.array(F.when(plain | whole, F.try_parse_json(text)))).alias(alias))


def moments_fields(doc: Column) -> Column:
    """Struct ``(ok, n, price_sum, price_sum_sq)`` from a parsed ``{"count", "sum", "sumOfSquares"}``.

    ``ok`` is true when the document is a JSON object whose ``count`` is an
    integer JSON number of at least 1 and whose ``sum`` and ``sumOfSquares``
    are JSON numbers or the strings ``NON_FINITE``. Field order, white space and
    extra fields are free; other JSON strings are not numbers.
    """
    n = F.try_variant_get(doc, "$.count", "bigint")
    ok = (
        (_kind(_node(doc, "$.count")) == "BIGINT")
        & (n >= 1)
        & _is_number(doc, "$.sum")
        & _is_number(doc, "$.sumOfSquares")
    )
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        n.alias("n"),
        F.try_variant_get(doc, "$.sum", "double").alias("price_sum"),
        F.try_variant_get(doc, "$.sumOfSquares", "double").alias("price_sum_sq"),
    )


def volatility_fields(doc: Column) -> Column:
    """Struct ``(ok, id, volatility, created)`` from a parsed ``{"volatility", "id", "created"}``.

    ``ok`` is true when the document is a JSON object with ``id`` a JSON
    string, ``volatility`` a JSON number or one of ``NON_FINITE``, and a
    ``created`` field that is a JSON string or JSON null. Other fields are ignored.
    """
    created = _node(doc, "$.created")
    ok = (
        (_kind(_node(doc, "$.id")) == "STRING")
        & _is_number(doc, "$.volatility")
        & created.isNotNull()
        & _kind(created).isin("STRING", "VOID")
    )
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.try_variant_get(doc, "$.id", "string").alias("id"),
        F.try_variant_get(doc, "$.volatility", "double").alias("volatility"),
        F.try_variant_get(doc, "$.created", "string").alias("created"),
    )
