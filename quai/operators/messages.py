"""Operators over JSON message payloads: topic records and archived batches.

Payloads are parsed into Spark's VARIANT type, which keeps every JSON value
exactly (strings, numbers, nulls, nesting) and stores object keys sorted,
so ``to_json`` of a parsed value is a canonical text for equality tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quai.functions.text import sha256_hex


def decoded(value: str = "value") -> Column:
    """A binary message value decoded from UTF-8."""
    return F.decode(F.col(value), "UTF-8")


def is_array(v: Column) -> Column:
    """True when a parsed VARIANT holds a JSON array."""
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def array_elements(v: Column) -> Column:
    """Elements of a VARIANT array (NULL for anything else)."""
    return F.try_variant_get(v, "$", "array<variant>")


def with_elements(df: DataFrame, v: str, index: str, element: str) -> DataFrame:
    """One row per element of the JSON array held in VARIANT column ``v``."""
    return df.select("*", F.posexplode(array_elements(F.col(v))).alias(index, element))


def element_length(e: Column) -> Column:
    """Length of a VARIANT element that is an array, else NULL."""
    return F.when(is_array(e), F.size(array_elements(e)))


def canonical_hash(v: Column) -> Column:
    """SHA-256 of the canonical JSON text of a VARIANT (sorted keys, no white space)."""
    return sha256_hex(F.to_json(v))


def is_null_value(text: Column) -> Column:
    """A message value that is NULL or the JSON literal null."""
    return text.isNull() | (F.trim(text) == F.lit("null"))
