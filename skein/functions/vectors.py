"""Parsing of delimited number lines into ``ARRAY<DOUBLE>`` with a validity verdict."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Field separators of point lines: runs of spaces and tabs.
FIELD_SEPARATOR_PATTERN = "[ \t]+"

_INF = float("inf")


def number_fields(line: Column | str) -> Column:
    """Fields of a line split on runs of spaces and tabs, leading and trailing ones ignored."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(F.regexp_replace(c, r"^[ \t]+|[ \t]+$", ""), FIELD_SEPARATOR_PATTERN)


def parse_vector(line: Column | str, dims: int | None = None) -> tuple[Column, Column]:
    """Return ``(values, reason)``: the doubles of a line and why it is invalid (null when valid).

    A line is valid when it has ``dims`` fields (any number when ``dims`` is None), every field is
    a plain decimal number and every value is finite.
    """
    fields = number_fields(line)
    values = F.transform(fields, lambda t: t.try_cast("double"))
    all_numbers = F.forall(fields, lambda t: t.rlike(PLAIN_NUMBER_PATTERN))
    all_finite = F.forall(values, lambda v: v.isNotNull() & (F.abs(v) < F.lit(_INF)))
    reason = F.when(F.size(fields) != F.lit(dims), F.lit("wrong_field_count")) if dims else None
    bad_number = (~all_numbers, F.lit("not_a_number"))
    bad_value = (~all_finite, F.lit("not_finite"))
    if reason is None:
        reason = F.when(*bad_number)
    else:
        reason = reason.when(*bad_number)
    reason = reason.when(*bad_value)
    return values, reason


def squared_l2(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def manhattan(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0.0), lambda acc, v: acc + v)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
