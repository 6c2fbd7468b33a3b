"""Exact set similarity join on the character sets of names, without an all-pairs comparison.

Uses Jaccard similarity: intersection size divided by union size. Similar sets differ in only a few characters, so
deleting those from each leaves a common subset that can serve as an equi-join key. To limit the number of subsets,
a large set is first hash-partitioned into enough parts that, for any match, at least one part differs in at most
two characters. This follows Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set
Similarity Joins", VLDB 2015.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    overlay,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stockpot.errors import DefinitionError
from stockpot.functions.columns import columns
from stockpot.operators.joins import salted_join
from stockpot.operators.ordering import asc, desc, first_per_group

SETS_PER_SHARD = 200

_MAX_DELETIONS = 2
# Prevents floating-point error from rounding an integer bound down.
_EPSILON = 1e-9


def character_set(text: Column) -> Column:
    """Return the distinct characters of `text` as a sorted string."""
    return array_join(sort_array(array_distinct(split(text, ""))), "")


def similar_sets(df: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Return all pairs of distinct character sets with equal `keys` and a `similarity` of at least `threshold`.

    Sets are read from the `chars` column. Each pair is returned in both directions, as `chars` and `other_chars`.
    """
    return _symmetrize_pairs(_similar_pairs(df, keys, threshold).distinct(), keys)


def nearest_sets(df: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Return each set's best match from `similar_sets`, breaking ties by ascending `other_chars`.

    Each task keeps only its best match per set, so the full list of pairs is never shuffled.
    """
    pairs = _symmetrize_pairs(_similar_pairs(df, keys, threshold), keys)
    return first_per_group(
        pairs, [*keys, "chars"], [desc("similarity"), asc("other_chars")]
    )


def _symmetrize_pairs(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    left, right = col("chars"), col("other_chars")
    directions = array(
        struct(left, right), struct(right.alias("chars"), left.alias("other_chars"))
    )
    return pairs.select(*columns(keys), inline(directions), "similarity")


def _similar_pairs(df: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Return each similar pair in one direction, once per shared signature. Skewed signatures are salted."""
    if not 0 < threshold <= 1:
        raise DefinitionError(
            f"a similarity threshold lies above 0 and at most at 1, not at {threshold}"
        )

    def max_differences(larger_size: Column) -> Column:
        return floor(
            larger_size * (2 * (1 - threshold) / (1 + threshold)) + _EPSILON
        ).cast("int")

    sets = df.select(*columns(keys), "chars").distinct()
    size = length("chars")
    larger_signatures = _deletion_signatures(
        sets.withColumn("_differences", max_differences(size)),
        size * (1 - threshold) + _EPSILON,
    )
    # The smaller set of a pair has at most half of the differing characters. Probe every possible size of the larger set.
    difference_bounds = sequence(
        max_differences(size), max_differences(floor(size / threshold + _EPSILON))
    )
    smaller_signatures = _deletion_signatures(
        sets.withColumn("_differences", explode(difference_bounds)),
        col("_differences") / 2,
    )
    larger_deletions = explode(sequence(lit(0), col("_slack") - col("_drops")))

    signature = xxhash64(
        *columns(keys), "_differences", "_part", "_core", "_drops"
    ).alias("_signature")
    larger_df = larger_signatures.select(signature, col("chars").alias("other_chars"))
    smaller_df = smaller_signatures.withColumn("_drops", larger_deletions).select(
        *columns(keys), signature, "chars"
    )
    left = col("chars")
    right = col("other_chars")
    intersection_size = F.size(array_intersect(split(left, ""), split(right, "")))
    similarity = try_divide(
        intersection_size, size + length(right) - intersection_size
    ).alias("similarity")
    is_ordered = (size < length(right)) | ((size == length(right)) & (left < right))
    candidates = salted_join(
        smaller_df, larger_df, ["_signature"], SETS_PER_SHARD
    ).filter(is_ordered)
    return candidates.select(*columns(keys), left, right, similarity).filter(
        col("similarity") >= threshold
    )


def _deletion_signatures(sets: DataFrame, max_deletions: Column) -> DataFrame:
    """Generate the subsets (`_core`) that each part of a set may share with a set differing in `_differences` characters.

    In at least one `_part`, the two sets differ in at most `_slack` characters; `_drops` counts those deleted from this set.
    """
    num_parts = (col("_differences") / (_MAX_DELETIONS + 1)).cast("int") + 1
    part_chars = F.filter(
        split("chars", ""),
        lambda character: pmod(F.hash(character), num_parts) == col("_part"),
    )
    parts_df = (
        sets.filter(col("_differences") > 0)
        .withColumn("_part", explode(sequence(lit(0), num_parts - 1)))
        .withColumn(
            "_text",
            when(num_parts == 1, col("chars")).otherwise(array_join(part_chars, "")),
        )
        .withColumn("_slack", (col("_differences") / num_parts).cast("int"))
    )
    # Enumerate the positions of up to two characters to delete, the later one first; 0 means no deletion.
    deletion_limit = least("_slack", max_deletions)
    later_pos = col("_later")
    earlier_pos = col("_earlier")
    later_positions = sequence(
        lit(0), when(deletion_limit >= 1, length("_text")).otherwise(0)
    )
    earlier_positions = sequence(
        lit(0),
        when((deletion_limit >= 2) & (later_pos > 0), later_pos - 1).otherwise(0),
    )

    def delete_char(text: Column, position: Column) -> Column:
        return overlay(
            text, lit(""), greatest(position, lit(1)), (position > 0).cast("int")
        )

    return (
        parts_df.withColumn("_later", explode(later_positions))
        .withColumn("_earlier", explode(earlier_positions))
        .withColumn(
            "_core", delete_char(delete_char(col("_text"), later_pos), earlier_pos)
        )
        .withColumn(
            "_drops", (later_pos > 0).cast("int") + (earlier_pos > 0).cast("int")
        )
    )
