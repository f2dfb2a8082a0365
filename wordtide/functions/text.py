"""Column functions for UTF-8 decoding, line splitting and tokenization."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = ","
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
LINE_END = "\r\n|\n|\r"


def words_of(line: Column, delimiter: str = DELIMITER) -> Column:
    """Split a line on `delimiter` into an array of words.

    Words are not trimmed. Trailing empty tokens are dropped and all others are kept, so `a,,b,,`
    yields `["a", "", "b"]`. An empty line yields one empty word. A null or delimiter-only line
    yields an empty array.
    """
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    pattern = re.escape(delimiter)
    tokens = F.split(line, pattern)
    words = F.when(~line.endswith(delimiter), tokens)
    if len(delimiter) == 1:
        # Trimming the text keeps the expression inside whole-stage code generation.
        trimmed = F.regexp_replace(line, rf"(?<!{pattern}){pattern}++\z", "")
        words = words.when(trimmed != "", F.split(trimmed, pattern))
    else:
        positions = F.transform(
            tokens, lambda token, i: F.when(token != "", i + 1).otherwise(0)
        )
        words = words.when(line.isNotNull(), F.slice(tokens, 1, F.array_max(positions)))
    return words.otherwise(F.array())


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated sequence with one U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def is_malformed(data: Column) -> Column:
    """Return whether `data` is non-null and contains invalid UTF-8."""
    return data.isNotNull() & ~F.is_valid_utf8(data.cast("string"))


def lines_of_file(data: Column) -> Column:
    """Split the contents of a UTF-8 file into an array of lines, or return null if it is empty.

    A single leading byte-order mark is stripped. Lines end at CRLF, LF or CR, and a trailing line
    terminator does not produce an extra empty line.
    """
    text = F.regexp_replace(decode_utf8(data), rf"\A{BYTE_ORDER_MARK}", "")
    body = F.regexp_replace(F.nullif(text, F.lit("")), rf"(?:{LINE_END})\z", "")
    return F.split(body, LINE_END)


def digest(*values: Column) -> Column:
    """Return a null-safe SHA-256 hex digest of the given values."""
    fields = (value.alias(str(i)) for i, value in enumerate(values))
    return F.sha2(F.to_json(F.struct(*fields)), 256)
