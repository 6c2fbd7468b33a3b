"""Mask processed SQL fragments so that rules rewriting the surrounding code leave them unchanged.

Masking maps a fragment's ASCII characters into the Unicode Private Use Area and wraps it in delimiters. Patterns then
treat it as a single opaque token, regardless of any parentheses, commas or keywords it contains.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, translate

VALUE_DELIMITERS = chr(0xF180) + chr(0xF181)
COMMENT_DELIMITERS = chr(0xF182) + chr(0xF183)
RESERVED_CHARACTER = f"[{chr(0xF100)}-{chr(0xF183)}]"

_ASCII_CHARS = "".join(map(chr, range(1, 128)))
_MASKED_CHARS = "".join(chr(0xF100 + ord(character)) for character in _ASCII_CHARS)


def mask_sql(sql: Column, delimiters: str = VALUE_DELIMITERS) -> Column:
    """Mask SQL text as a single token, merging in any previously masked fragments."""
    masked_sql = translate(
        sql, _ASCII_CHARS + VALUE_DELIMITERS + COMMENT_DELIMITERS, _MASKED_CHARS
    )
    return concat(lit(delimiters[0]), masked_sql, lit(delimiters[1]))


def unmask_sql(sql: Column) -> Column:
    """Restore all masked fragments to plain SQL text."""
    return translate(
        sql, _MASKED_CHARS + VALUE_DELIMITERS + COMMENT_DELIMITERS, _ASCII_CHARS
    )


def mask_constant(sql: str, delimiters: str = VALUE_DELIMITERS) -> str:
    """Mask a Python string using the same encoding as `mask_sql`."""
    return (
        delimiters[0]
        + sql.translate(str.maketrans(_ASCII_CHARS, _MASKED_CHARS))
        + delimiters[1]
    )


def note(flag: str) -> str:
    """Return a masked SQL comment marking the location of a review flag."""
    return mask_constant(f"/* review: {flag} */", COMMENT_DELIMITERS)
