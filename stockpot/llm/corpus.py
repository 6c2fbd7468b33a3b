"""Helpers for reading, deduplicating, joining and sampling corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    max_by,
    pmod,
    shiftright,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from stockpot.functions.columns import columns
from stockpot.operators.joins import find_skewed_keys
from stockpot.runtime import materialize

# Bloom filter sizing for `_build_id_prefilter`: bits per id, and the maximum number of 64-bit words.
_BLOOM_BITS_PER_ID = 32
_MAX_BLOOM_WORDS = 1 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `conversations`."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split reserved for evaluation. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `df`."""
    existing_names = {existing.lower() for existing in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and deduplicate the rest by id, keeping the row whose text sorts last.

    Ties are broken by a hash of the whole row, so the result is deterministic. Duplicates are detected from the id
    column alone, and few texts other than those of the duplicates are shuffled.
    """
    valid_df = documents.filter(col("doc_id").isNotNull())
    duplicate_keys = find_skewed_keys(valid_df, ["doc_id"], 1)
    if duplicate_keys is None:
        return valid_df
    ids = duplicate_keys.select("doc_id")
    row = struct(*columns(documents.columns))
    selected_row = max_by(row, struct(text_or_empty(), xxhash64(to_json(row))))
    deduped_df = (
        join_on_doc_id(valid_df, ids)
        .groupBy("doc_id")
        .agg(selected_row.alias("chosen"))
        .select("chosen.*")
    )
    return anti_join_on_doc_id(valid_df, ids).unionByName(materialize(deduped_df))


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as long and `text` with nulls replaced by empty strings, then apply `deduplicate_by_id`."""
    return deduplicate_by_id(
        documents.select(
            col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
    )


def join_on_doc_id(documents: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Inner join with a materialized DataFrame on `doc_id`, dropping most unmatched texts before the shuffle."""
    return documents.filter(_build_id_prefilter(lookup_df)).join(lookup_df, "doc_id")


def anti_join_on_doc_id(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti join with a materialized DataFrame on `doc_id`. Most of the retained texts bypass the shuffle."""
    might_match = _build_id_prefilter(excluded_df)
    return documents.filter(~might_match).unionByName(
        documents.filter(might_match).join(excluded_df, "doc_id", "left_anti")
    )


def sample_texts(documents: DataFrame, eligible_df: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` distinct rows of `eligible_df` by hash, and attach the `text` for each `doc_id`.

    The sample is deterministic. It is taken before any text is read, and its bounded size makes it safe to broadcast.
    """
    keys = columns(eligible_df.columns)
    sample_df = (
        eligible_df.filter(col("doc_id").isNotNull())
        .distinct()
        .orderBy(xxhash64(*keys), *keys)
        .limit(size)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return (
        texts.join(broadcast(sample_df), "doc_id")
        .groupBy(*keys)
        .agg(F.max("text").alias("text"))
    )


def _build_id_prefilter(ids: DataFrame) -> Column:
    """Build a Bloom filter predicate that is true for every `doc_id` in a materialized DataFrame, and few others.

    It avoids shuffling texts that cannot match in a join with those ids. The bitmap is capped at 8 MB, so the false
    positive rate grows once there are tens of millions of ids.
    """
    num_words = min(1 + ids.count() * _BLOOM_BITS_PER_ID // 64, _MAX_BLOOM_WORDS)
    bit_index = pmod(xxhash64(col("doc_id").cast("long")), lit(64 * num_words)).cast(
        "int"
    )
    word_index = shiftright(bit_index, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    masks_df = ids.select(word_index, mask).union(
        ids.sparkSession.range(num_words).select("id", lit(0))
    )
    bitmap = (
        masks_df.toDF("word", "bits").groupBy("word").agg(bit_or("bits").alias("bits"))
    )
    return (
        bitmap.agg(sort_array(collect_list(struct("word", "bits")))["bits"])
        .scalar()[word_index]
        .bitwiseAND(mask)
        != 0
    )
