"""Strict JSON document checks on Spark's VARIANT type.

`try_parse_json` already rejects duplicate keys, NaN and Infinity, but it
stops after the first value and ignores what follows. Wrapping the text as
`[<text>,"__end__"]` and requiring exactly two elements with the marker
second makes trailing text (including a second document) invalid.

Helpers that inspect a value take a column *name* and are meant to be used
in staged `select`s: each intermediate value is computed once as a column,
so expressions do not grow by repeating their inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(text, "^﻿", "")


def wrapped_parse(text: Column) -> Column:
    """VARIANT array [value, "__end__"] when the text is exactly one JSON value."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"__end__"]')))


def single_value(wrapped: str) -> Column:
    """True when the wrapped parse holds one value followed by the marker."""
    w = F.col(wrapped)
    return F.coalesce((F.try_variant_get(w, "$[1]", "string") == F.lit("__end__"))
                      & F.try_variant_get(w, "$[2]", "variant").isNull(), F.lit(False))


def is_blank(text: Column) -> Column:
    """Null, empty or only white space (tabs and line ends included)."""
    return text.isNull() | text.rlike(r"^\s*$")


def kind_from_schema(schema: str) -> Column:
    """'object', 'array', 'string', 'boolean', 'null', 'number', or null for a
    missing value, from a column holding schema_of_variant of the value."""
    s = F.col(schema)
    return (F.when(s.isNull(), None)
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s == "VOID", "null")
            .otherwise("number"))


def field(v: Column, path: str) -> Column:
    """The VARIANT at `path`; SQL null when the key is missing, a variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def as_string(v: str) -> Column:
    return F.try_variant_get(F.col(v), "$", "string")


def object_keys(v: str) -> Column:
    """Map of an object's keys to values, null for anything but an object."""
    return F.try_variant_get(F.col(v), "$", "map<string,variant>")
