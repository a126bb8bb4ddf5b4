"""Column expressions used by the operators: token and field splitting, strict number parsing."""

from corank.functions.numbers import double_text, jvm_double, long_text, strict_long
from corank.functions.text import (
    FIELD_PATTERN,
    TOKEN_PATTERN,
    fields,
    starts_with_separator,
    tail,
    token_count,
    tokens,
)

__all__ = [
    "FIELD_PATTERN",
    "TOKEN_PATTERN",
    "double_text",
    "fields",
    "jvm_double",
    "long_text",
    "starts_with_separator",
    "strict_long",
    "tail",
    "token_count",
    "tokens",
]
