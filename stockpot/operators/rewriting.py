"""Rewrite a string column with an ordered list of regex rules and record a change log."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, regexp_replace, when

from stockpot.functions.columns import record
from stockpot.functions.text import count_matches, replace_each


@dataclass(frozen=True)
class RewriteRule:
    """A rule that replaces every match of `pattern` in rows satisfying the SQL condition `only_if`.

    `replacement` is a string in which `$n` references a capture group, or a function from the matched text to a
    column. `clue` is a cheap prefilter pattern that every match must contain; values without it skip the full regex.
    """

    name: str
    pattern: str
    replacement: str | Callable[[Column], Column]
    only_if: str | None = None
    clue: str | None = None

    def apply(self, text: Column) -> Column:
        """Return `text` with this rule applied."""
        replace = regexp_replace if isinstance(self.replacement, str) else replace_each
        rewritten = replace(text, self.pattern, self.replacement)
        if self.clue:
            rewritten = when(text.rlike(self.clue), rewritten).otherwise(text)
        return (
            when(expr(self.only_if), rewritten).otherwise(text)
            if self.only_if
            else rewritten
        )


def rewrite_with_log(
    df: DataFrame, input_column: str, output_column: str, rules: Sequence[RewriteRule]
) -> DataFrame:
    """Apply `rules` to `input_column`, adding the result as `output_column` and a change log as `changes`.

    The log has an entry for each rule that changed the text: the `rule`, its number of `matches`, and the text
    `before` and `after`.
    """
    temp_columns = [f"_stage_{index}" for index in range(len(rules))]
    before = col(input_column)
    entries = []
    for temp_column, rule in zip(temp_columns, rules):
        df = df.withColumn(temp_column, rule.apply(before))
        after = col(temp_column)
        entry = record(
            rule=rule.name,
            matches=count_matches(before, rule.pattern),
            before=before,
            after=after,
        )
        entries.append(when(before != after, entry))
        before = after
    return df.withColumns(
        {output_column: before, "changes": array_compact(array(*entries))}
    ).drop(*temp_columns)
