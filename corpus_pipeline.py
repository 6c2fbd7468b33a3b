"""Build a training sequence packing plan from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the Spark session, the previous stage's output and the directory containing the corpus tables.
Every stage except the last preserves the input columns, regardless of their names, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from stockpot.llm.corpus import (
    is_held_out,
    deduplicate_by_id,
    read_table,
    unique_column_name,
    anti_join_on_doc_id,
)
from stockpot.llm.decontamination import find_contamination
from stockpot.llm.near_duplicates import cluster_near_duplicates
from stockpot.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, score_quality
from stockpot.llm.reports import packing_plan
from stockpot.llm.secret_scan import (
    fit_randomness_model,
    generate_training_samples,
    redact_secrets,
)
from stockpot.runtime import materialize, release


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is scored as empty; without labels, all rows are kept."""
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, keep=docs.columns, name=score_col)
        .filter(col(score_col) >= MIN_QUALITY_SCORE)
        .drop(score_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest document ID. Rows with a null ID are dropped."""
    duplicates_df = cluster_near_duplicates(docs).filter(
        col("doc_id") != col("class_id")
    )
    return _exclude_documents(docs, duplicates_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item, deduplicate by ID and drop rows with a null ID."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, contamination_df.filter(size("hit_words") > 0))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars`. All rows are kept, and null text stays null."""
    redacted_df = redact_secrets(
        docs, fit_randomness_model(generate_training_samples(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences and return one row per segment. Null text is treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = output_df
    return docs


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return anti_join_on_doc_id(
        deduplicate_by_id(docs), materialize(rejected_df.select("doc_id"))
    )
