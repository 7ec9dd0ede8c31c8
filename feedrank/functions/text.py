"""Text expressions shared by the ingestion and content operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space, as Java's ``\s``.
WHITESPACE = r"[ \t\n\x0B\f\r]+"
# Characters U+0000-U+0020, which Java's String.trim strips.
CONTROL_OR_SPACE = r"[\x00-\x20]"


def trim_control(col: Column) -> Column:
    """Strip characters U+0000-U+0020 from both ends."""
    return F.regexp_replace(col, rf"^{CONTROL_OR_SPACE}+|{CONTROL_OR_SPACE}+$", "")


def trim_whitespace(col: Column) -> Column:
    """Strip ASCII white space from both ends."""
    return F.regexp_replace(col, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")


def split_nonempty(col: Column, pattern: str) -> Column:
    """Split on a pattern and drop empty pieces, keeping order."""
    return F.filter(F.split(col, pattern), lambda x: x != "")


def keyword_token_array(keywords: Column) -> Column:
    """Keywords joined with single spaces, lower-cased, split on white space, empties dropped."""
    return split_nonempty(F.lower(F.array_join(keywords, " ")), WHITESPACE)


def java_string_hash(col: Column) -> Column:
    """Java ``String.hashCode`` of a string, as a signed 32-bit value in a bigint.

    h = 31 h + u over the UTF-16 code units u, modulo 2^32.  The units come
    from the string's UTF-16BE bytes, four hex digits each, so characters
    beyond U+FFFF contribute their surrogate pair exactly as in Java.
    """
    hexed = F.hex(F.encode(col, "UTF-16BE"))
    units = F.transform(F.filter(F.split(hexed, r"(?<=\G.{4})"), lambda h: h != ""),
                        lambda h: F.conv(h, 16, 10).cast("bigint"))
    unsigned = F.aggregate(units, F.lit(0).cast("bigint"),
                           lambda h, u: F.pmod(h * 31 + u, F.lit(4294967296)))
    return F.when(unsigned >= 2147483648, unsigned - 4294967296).otherwise(unsigned)
