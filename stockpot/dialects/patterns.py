"""Regex fragments for matching SQL syntax.

All but the first three apply to a single flat group: a function call, parenthesized block or CASE expression whose
literals, comments and nested groups are already masked, so the patterns never need to balance parentheses.
"""

from stockpot.dialects.sealing import COMMENT_DELIMITERS, VALUE_DELIMITERS

STRING_LITERAL = r"'(?:[^']|'')*+'"
QUOTED_IDENTIFIER = r'"[^"]*+"|`[^`]*+`'
COMMENT = r"--[^\n]*+|/\*(?s:.*?)\*/"

SEALED, _SEALED_COMMENT = (
    f"{start}[^{end}]*+{end}" for start, end in (VALUE_DELIMITERS, COMMENT_DELIMITERS)
)
WHITESPACE_OR_COMMENTS = rf"(?:\s|{_SEALED_COMMENT})*+"
# Keywords that precede or separate expressions and must not match as operands or function names.
KEYWORD = (
    r"(?<!\w)(?:ALL|AND|ANY|APPLY|AS|BETWEEN|BY|CASE|CHECK|CONFLICT|DEFAULT|DISTINCT|ELSE|END|ESCAPE|EXCEPT|EXISTS"
    r"|FILTER|FROM|GROUP|HAVING|ILIKE|IN|INTERSECT|IS|JOIN|KEEP|KEY(?=\s*\()|LATERAL|LIKE|LIMIT|MINUS|NOT|ON|OR|OVER"
    r"|PIVOT|PRIOR|RETURN|RETURNING|SELECT|SETS?|SOME|THEN|UNION|UNIQUE|UNPIVOT|USING|VALUES|WHEN|WHERE)(?!\w)"
)

NAME_PART = rf"(?:\w++|{SEALED})"
QUALIFIED_NAME = rf"{NAME_PART}(?:\.{NAME_PART})*+"
OPERAND = (
    rf"(?!{KEYWORD})(?:(?:DATE|TIMESTAMP|INTERVAL)\s*+(?={SEALED}))?+:?{QUALIFIED_NAME}"
    rf"(?:\s*+(?:OVER|FILTER|KEEP|WITHIN\s+GROUP)(?!\w)\s*+{NAME_PART})*+"
)
FACTOR = rf"[-+]?{OPERAND}"
PRODUCT = (
    rf"{FACTOR}(?:{WHITESPACE_OR_COMMENTS}[*/%]{WHITESPACE_OR_COMMENTS}{FACTOR})*+"
)
SUM = rf"{PRODUCT}(?:{WHITESPACE_OR_COMMENTS}[-+]{WHITESPACE_OR_COMMENTS}{PRODUCT})*+"
TYPE = rf"(?>DOUBLE\s+PRECISION|CHARACTER\s+(?:VARYING|{SEALED})|LONG\s+RAW|{NAME_PART})(?:\s+WITH(?:OUT)?\s+TIME\s+ZONE)?+"

# Expression boundaries: what must precede a complete expression and what must not follow it.
BEFORE_EXPRESSION = rf"(?:[(\[,;=<>]|{KEYWORD}){WHITESPACE_OR_COMMENTS}"
EXPRESSION_END = (
    rf"(?!{SEALED}|{WHITESPACE_OR_COMMENTS}(?:[-+*/%^&|:.]|(?:AT|COLLATE)(?!\w)))"
)

_FLAT_CONTENT = r"(?:[^()\[\]\w]++|(?!CASE(?!\w))\w++)*+"
_TABLE_DEFINITION = (
    rf"CREATE\s+(?:\w+\s+){{0,2}}TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?{QUALIFIED_NAME}"
)
FLAT_GROUP = (
    rf"(?:(?<![\w.])(?:{_TABLE_DEFINITION}|(?=[\w.]++\s*+\()(?!\d|{KEYWORD})[\w.]++)\s*+)?+\({_FLAT_CONTENT}\)"
    rf"|(?:ARRAY\s*+)?+\[{_FLAT_CONTENT}\]"
    r"|CASE(?<!\wCASE)(?!\w)(?:[^()\[\]\w]++|(?!(?:CASE|END)(?!\w))\w++)*+END(?:\s+CASE(?!\w))?"
)

ARGUMENT = r"[^,]*[^,\s]"


def call(function_name: str, *arg_patterns: str) -> str:
    """Build a regex matching a group that is a call to `function_name`, capturing each argument."""
    return (
        rf"\A(?:{function_name})\s*+\("
        + ",".join(rf"\s*+({arg_pattern})\s*+" for arg_pattern in arg_patterns)
        + r"\s*+\)\z"
    )
