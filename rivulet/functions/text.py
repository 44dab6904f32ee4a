"""String and byte expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing(col: Column, sep: str) -> Column:
    """Remove every trailing occurrence of ``sep``.

    Log lines end with a tab, and the field count is taken after removing
    all trailing separators, as a line-splitting routine that drops trailing
    empty fields would.
    """
    return F.regexp_replace(col, rf"(?:{re.escape(sep)})+\z", "")


def split_fields(col: Column, sep: str, strip: bool = True) -> Column:
    """Split on a literal separator, keeping inner empty fields.

    With ``strip`` trailing empty fields are dropped: ``"a,,b,,"`` gives
    ``["a", "", "b"]``, a string of separators only gives no field, and the
    empty string gives one empty field.
    """
    if not strip:
        return F.split(col, re.escape(sep), -1)
    source = strip_trailing(col, sep)
    only_separators = (F.length(source) == 0) & (F.length(col) > 0)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(source, re.escape(sep), -1))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (from 0) of a split array, null when absent."""
    return F.get(fields, index)


def tokens(col: Column, sep: str, lower: bool = False,
           drop_empty: bool = True, trim: bool = False) -> Column:
    """Tokenize a line: optional lower-casing, split on ``sep``, optional
    trimming of each token and dropping of empty tokens.

    Covers every tokenizer variant of the jobs (space or comma, with or
    without lower-casing, with or without dropping empties).
    """
    source = F.lower(col) if lower else col
    parts = F.split(source, re.escape(sep), -1)
    if trim:
        parts = F.transform(parts, lambda t: F.btrim(t, F.lit(" ")))
    if drop_empty:
        parts = F.filter(parts, lambda t: F.length(t) > 0)
    return parts


def decode_utf8(col: Column) -> Column:
    """Decode bytes as UTF-8; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(col.cast("string"))


def decode_utf8_lenient(col: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences by U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def encode_utf8(col: Column) -> Column:
    """UTF-8 bytes of a string."""
    return F.encode(col, "UTF-8")
