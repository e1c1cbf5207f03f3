"""String expressions for trimming, line splitting and character encodings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    decode,
    is_valid_utf8,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    translate,
    when,
)

BOM = "\ufeff"
SPACE = r"\p{IsWhite_Space}"

# Windows-1252 differs from Latin-1 only in bytes 0x80 to 0x9F, and leaves these five undefined.
_UNDEFINED_IN_CP1252 = b"\x81\x8d\x8f\x90\x9d"
_CP1252_EXTRAS = bytes(
    byte for byte in range(0x80, 0xA0) if byte not in _UNDEFINED_IN_CP1252
)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, rf"\A{SPACE}+|{SPACE}+\z", "")


def lines_of(text: Column) -> Column:
    """Split text into non-empty lines, removing a leading BOM. Only LF and CRLF count as line endings."""
    body = substr(text, when(text.startswith(BOM), 2).otherwise(1))
    return array_remove(split(replace(body, lit("\r\n"), lit("\n")), "\n"), "")


def encoding_of(content: Column) -> Column:
    """Detect the encoding as the first of `utf-8`, `cp1252` and `latin-1` in which all bytes are valid."""
    undefined_pattern = f"[{_UNDEFINED_IN_CP1252.decode('latin-1')}]"
    return (
        when(is_valid_utf8(content.cast("string")), "utf-8")
        .when(decode(content, "ISO-8859-1").rlike(undefined_pattern), "latin-1")
        .when(content.isNotNull(), "cp1252")
    )


def decode_bytes(content: Column, encoding: Column) -> Column:
    """Decode bytes using the encoding detected by `encoding_of`.

    Spark does not support Windows-1252, so it is decoded as Latin-1 and the differing characters are translated.
    """
    latin1_text = decode(content, "ISO-8859-1")
    cp1252_text = translate(
        latin1_text, _CP1252_EXTRAS.decode("latin-1"), _CP1252_EXTRAS.decode("cp1252")
    )
    return (
        when(encoding == "utf-8", content.cast("string"))
        .when(encoding == "cp1252", cp1252_text)
        .otherwise(latin1_text)
    )
