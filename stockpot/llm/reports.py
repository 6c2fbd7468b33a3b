"""Jobs that each run one operator over a corpus and return an audit report.

Texts, spans and token IDs are reported as digests to keep reports small and easy to compare across runs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from stockpot.llm import labelers, secret_scan
from stockpot.llm.corpus import is_held_out, read_table
from stockpot.llm.decontamination import find_contamination
from stockpot.llm.languages import fit_language_model, identify_languages
from stockpot.llm.near_duplicates import cluster_near_duplicates
from stockpot.llm.packing import chunk_documents, pack_chunks
from stockpot.llm.personal_data import find_personal_data, fit_personal_data_model
from stockpot.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, score_quality
from stockpot.llm.repeats import remove_repeats
from stockpot.llm.secret_scan import (
    fit_randomness_model,
    generate_training_samples,
    scan_secrets,
)
from stockpot.llm.tokenization import broadcast_tokenizer, get_tokenizer_path

PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's quality score and whether it is accepted. Held-out labels are excluded from training."""
    documents = read_table(spark, source_dir, "documents")
    model = fit_quality_model(
        documents, read_table(spark, source_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of those matching a known format."""
    documents = read_table(spark, source_dir, "documents")
    findings = scan_secrets(
        documents, fit_randomness_model(generate_training_samples(documents))
    )
    return _build_span_report(
        findings,
        secret_scan.FORMAT_KINDS,
        lambda span: span["kind"] != secret_scan.RANDOM_KIND,
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words 13-gram deduplication removes from each document, with a digest of the remaining text."""
    deduplicated = remove_repeats(read_table(spark, source_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
        "longest_repeat",
    )


def near_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's cluster and edge count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, source_dir, "documents"))


def personal_data_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the verified (`is_proven`) spans."""
    documents = read_table(spark, source_dir, "documents")
    findings = find_personal_data(documents, fit_personal_data_model(documents))
    return _build_span_report(
        findings, labelers.FORMAT_KINDS, lambda span: span["is_proven"]
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words per document are covered by benchmark 10-grams, with a digest of the matched item IDs."""
    contamination = find_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's primary language and language mixture. Held-out documents are excluded from training."""
    documents = read_table(spark, source_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out()))
    )
    mixture = transform(
        "languages",
        lambda entry: format_string("%s:%.2f", entry["lang"], entry["share"]),
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        array_join(mixture, ",").alias("mixture"),
    )


def packed_sequences(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the `packing_plan` for the whole corpus."""
    return packing_plan(read_table(spark, source_dir, "documents"), tokenizer_path)


def packing_plan(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Assign document chunks to 2,048-token sequences, replacing each chunk's token IDs with a checksum."""
    tokenizer = broadcast_tokenizer(
        documents.sparkSession, tokenizer_path or get_tokenizer_path(PACKING_TOKENIZER)
    )
    chunks = chunk_documents(documents, tokenizer, EOS_TOKEN_ID)
    chunks = chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "loss_tokens",
    )
    return pack_chunks(chunks, ["doc_id", "start"]).drop("loss_tokens")


def _build_span_report(
    findings: DataFrame, kinds: Sequence[str], is_base: Callable[[Column], Column]
) -> DataFrame:
    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", is_base)
    digest = sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )
