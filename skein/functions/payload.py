"""Validation and decoding of the message feed's JSON payloads.

A payload is valid when it parses as JSON and its ``text`` member is a JSON string (an empty
string is allowed). Parsing goes through Spark's VARIANT type: ``try_parse_json`` rejects
truncated documents as a whole, where a lenient struct parser would return the fields it read
before the cut. Escapes are resolved by the parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json(payload: Column | str) -> Column:
    """A VARIANT array of the JSON text's value and a mark, null when the text is null or not valid JSON.

    The parser stops after the first value, so a text that closes the array itself would hide what follows. The mark,
    a hash of the text, is then missing; see :func:`is_one_value`."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), F.xxhash64(c).cast("string"), F.lit("]")))


def is_one_value(payload: Column, parsed: Column) -> Column:
    """Whether the text is exactly one JSON value: its array then has the mark in second place."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "long") == F.xxhash64(payload), F.lit(False))


def invalid_reason(payload: Column, parsed: Column) -> Column:
    """Why a payload is unusable, or null when it is a JSON document with a string ``text``."""
    text_kind = F.schema_of_variant(F.try_variant_get(parsed, "$[0].text", "variant"))
    return (
        F.when(payload.isNull(), F.lit("null_payload"))
        .when(~is_one_value(payload, parsed), F.lit("invalid_json"))
        .when(F.coalesce(text_kind, F.lit("")) != F.lit("STRING"), F.lit("text_not_a_string"))
    )


def text_of(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$[0].text", "string")


def lang_of(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$[0].lang", "string")
