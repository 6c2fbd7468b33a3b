"""Comparison of schemas stored as data: arrays of structs with at least a `name` field."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat,
    get,
    lit,
    lower,
    nullif,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from stockpot.functions.columns import (
    evaluate_once,
    first_matching_label,
    array_or_empty,
    record,
)


def schema_to_array(schema: StructType) -> Column:
    """Convert a schema to an array of structs with each column's `name`, `type` and `nullable`."""
    entries = (
        record(
            name=field.name, type=field.dataType.simpleString(), nullable=field.nullable
        )
        for field in schema
    )
    return array(*entries)


def align_columns(old: Column, new: Column, ignore_case: bool = False) -> Column:
    """Align two column lists by name, returning an array of `name`, `old` entry and `new` entry.

    An entry is null if its list lacks the name. Null lists are treated as empty, unnamed entries are ignored, and
    duplicate names resolve to the last entry. Runs within each row and sorts the names at most once.
    """

    def get_name(entry: Column) -> Column:
        return lower(entry["name"]) if ignore_case else entry["name"]

    def build_sort_keys(entries: Column, is_new: bool) -> Column:
        def to_sort_key(entry: Column, index: Column) -> Column:
            # This ordering puts a name's last old entry directly before its last new entry.
            signed_index = -index if is_new else index
            return record(name=get_name(entry), is_new=is_new, turn=signed_index)

        return F.filter(
            transform(array_or_empty(entries), to_sort_key),
            lambda key: key["name"].isNotNull(),
        )

    def pair_entries(sorted_keys: Column) -> Column:
        def build_pair(key: Column, index: Column) -> Column:
            prev_key = get(sorted_keys, index - 1)
            next_key = get(sorted_keys, index + 1)
            next_has_same_name = next_key["name"].eqNullSafe(key["name"])
            in_both = ~key["is_new"] & next_has_same_name & next_key["is_new"]
            only_old = ~key["is_new"] & ~next_has_same_name
            only_new = key["is_new"] & ~prev_key["name"].eqNullSafe(key["name"])
            old_entry = when(~key["is_new"], get(old, key["turn"]))
            new_entry = get(
                new, -when(in_both, next_key["turn"]).when(only_new, key["turn"])
            )
            return when(
                in_both | only_old | only_new,
                record(name=key["name"], old=old_entry, new=new_entry),
            )

        return array_compact(transform(sorted_keys, build_pair))

    names = transform(old, get_name)
    is_aligned = (old["name"] == new["name"]) & (
        size(array_distinct(array_compact(names))) == size(old)
    )
    by_position = zip_with(
        old, new, lambda left, right: record(name=get_name(left), old=left, new=right)
    )
    by_name = evaluate_once(
        sort_array(concat(build_sort_keys(old, False), build_sort_keys(new, True))),
        pair_entries,
    )
    return when(is_aligned, by_position).otherwise(by_name)


def schema_differences(source: Column, target: Column) -> Column:
    """Return each differing column's `name` and `finding`: 'missing_column', 'extra_column' or 'type_mismatch'.

    Findings describe the target. Names and types are case-insensitive, and a null or empty type matches any type.
    """

    def compare(pair: Column) -> Column:
        source_type, target_type = (
            nullif(lower(pair[side]["type"]), lit("")) for side in ("old", "new")
        )
        findings = {
            "missing_column": pair["new"].isNull(),
            "extra_column": pair["old"].isNull(),
            "type_mismatch": source_type != target_type,
        }
        return record(name=pair["name"], finding=first_matching_label(findings))

    comparisons = transform(align_columns(source, target, ignore_case=True), compare)
    return F.filter(comparisons, lambda difference: difference["finding"].isNotNull())
