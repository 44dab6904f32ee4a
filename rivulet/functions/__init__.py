"""Column expressions shared by the jobs: splitting, strict number and time
parsing, byte decoding and document building.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from rivulet.functions.text import (
    decode_utf8,
    decode_utf8_lenient,
    encode_utf8,
    field,
    split_fields,
    strip_trailing,
    tokens,
)
from rivulet.functions.numbers import (
    INT_PATTERN,
    div_toward_zero,
    strict_int,
    strict_long,
)
from rivulet.functions.time import (
    LOG_TIME_FORMAT,
    epoch_millis,
    format_time,
    from_epoch_millis,
    parse_time_strict,
)

__all__ = [
    "decode_utf8", "decode_utf8_lenient", "encode_utf8", "field", "split_fields",
    "strip_trailing", "tokens", "INT_PATTERN", "div_toward_zero", "strict_int",
    "strict_long", "LOG_TIME_FORMAT", "epoch_millis", "format_time",
    "from_epoch_millis", "parse_time_strict",
]
