"""Regex matching and rewriting for string columns."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    zip_with,
)

WORD_CHARACTER = r"[\p{L}\p{N}_]"

_ESCAPE = re.compile(r"\\.")
# Captures a pattern's leading keyword or alternation of keywords.
_KEYWORDS = re.compile(r"\\b(?:(\w{2,})|\((?:\?:)?(\w+(?:\|\w+)+)\)(?![?*{]))[^|]*")
_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def unicode_pattern(pattern: str, ignore_case: bool = False) -> str:
    r"""Rewrite a pattern so that `\w` and `\b` use Unicode letters, digits and the underscore on every JVM.

    A `\b` at the start of the pattern or a group matches the start of a word; any other matches the end of one.
    `ignore_case` applies to ASCII letters only.
    """

    def expand_escape(escape: re.Match) -> str:
        if escape[0] == r"\w":
            return WORD_CHARACTER
        if escape[0] != r"\b":
            return escape[0]
        prefix = pattern[: escape.start()]
        is_word_start = not prefix or prefix.endswith(("(", "(?:", "|"))
        return f"(?<!{WORD_CHARACTER})" if is_word_start else f"(?!{WORD_CHARACTER})"

    # A first-letter lookahead before the lookbehind makes keyword searches several times faster.
    keywords = _KEYWORDS.fullmatch(pattern)
    initials = (
        "".join(word[0] for word in (keywords[1] or keywords[2]).split("|"))
        if keywords
        else ""
    )
    lookahead = f"(?=[{initials}])" if initials else ""
    return (
        ("(?iU-u)" if ignore_case else "(?U)")
        + lookahead
        + _ESCAPE.sub(expand_escape, pattern)
    )


def literal_pattern(text: str) -> str:
    """Build a regex that matches `text` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def count_matches(text: Column, pattern: str) -> Column:
    """Count non-overlapping matches, scanning left to right."""
    return regexp_count(text, lit(pattern))


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the given capture group from every match, in order."""
    return regexp_extract_all(text, lit(pattern), group)


def replace_each(text: Column, pattern: str, rewrite: Callable[..., Column]) -> Column:
    """Replace every match with `rewrite(match)` or `rewrite(match, index)`, where the index is zero-based."""
    replacements = transform(find_all(text, pattern), rewrite)
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda prefix, repl: concat_ws("", prefix, repl),
    )
    return array_join(segments, "")


def format_template(template: str, **values: Column) -> Column:
    """Replace each `{name}` placeholder with that column's value. Return null if any substituted value is null."""
    segments = enumerate(_PLACEHOLDER.split(template))
    return concat(
        *(
            values[segment] if index % 2 else lit(segment)
            for index, segment in segments
            if segment
        )
    )


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def in_backticks(name: Column) -> Column:
    """Quote a name as a Spark SQL identifier."""
    return format_template("`{name}`", name=replace(name, lit("`"), lit("``")))


def in_brackets(name: Column) -> Column:
    """Quote a name as a T-SQL identifier."""
    return format_template("[{name}]", name=replace(name, lit("]"), lit("]]")))


def or_blank(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))
