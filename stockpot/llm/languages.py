"""Language identification with support for multilingual documents.

Each language is a distribution over byte trigrams, and a word's likelihood is the product of its trigram
probabilities. A document is a mixture that draws each word from one language. Expectation-maximisation (EM) finds
the maximum-likelihood mixture weights, and another language is added only if its likelihood gain exceeds a penalty.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockpot.errors import DefinitionError
from stockpot.llm.arrays import to_list_array, sizes_to_offsets, group_sums, ranges
from stockpot.llm.batches import CHUNK_BYTES, count_text_events, map_texts
from stockpot.llm.words import WordSpans, byte_class, in_byte_class, split_words

UNDETERMINED = "und"

_LETTER_BYTES = byte_class(rb"[a-z\x80-\xFF]")
_TRIGRAM_BITS = 16
_SMOOTHING = 0.1
# Maximum evidence, in nats, that a single word (such as a name or a typo) can contribute against a language.
_MAX_EVIDENCE = 12.0
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language names and a matrix of hashed trigram log-probabilities, with one row per language."""

    names: Sequence[str]
    log_probabilities: np.ndarray


def fit_language_model(documents: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model from the trigram counts of every `text` whose `lang` is not null.

    The model takes 256 kB per language. More than `max_languages` raises `DefinitionError`, as it suggests the wrong
    column was used. Languages whose texts contain no words are omitted.
    """
    labelled_df = documents.select(
        "text", col("lang").cast("string").alias("lang")
    ).filter(col("lang").isNotNull())
    names = sorted(
        name
        for (name,) in labelled_df.select("lang")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(names) > max_languages:
        raise DefinitionError(f"the documents name more than {max_languages} languages")

    def encode_language_trigrams(texts: pa.Array, languages: pa.Array) -> np.ndarray:
        words, trigrams, word_bounds = _hash_trigrams(texts)
        language_idx = (
            pc.index_in(languages, pa.array(names, pa.string()))
            .to_numpy()
            .astype(np.int64)
        )
        return (
            np.repeat(language_idx << _TRIGRAM_BITS, np.diff(word_bounds[words.bounds]))
            + trigrams
        )

    counts = count_text_events(
        labelled_df, encode_language_trigrams, len(names) << _TRIGRAM_BITS, ["lang"]
    ).reshape(-1, 1 << _TRIGRAM_BITS)
    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    is_observed = counts.any(axis=0)
    smoothed = counts[nonempty_rows] + _SMOOTHING
    # Trigrams unseen in every language get probability 1, so they do not affect any score.
    probabilities = np.where(
        is_observed, smoothed / smoothed[:, is_observed].sum(axis=1, keepdims=True), 1
    )
    return LanguageModel(
        [names[row] for row in nonempty_rows], np.log(probabilities).astype(np.float32)
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty_per_word: float = 0.1,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Identify the languages of each text. The model is broadcast, so no shuffle is needed.

    Returns `languages`, the selected set as `lang` and `share` of the words, sorted by descending share and then
    name; `lang_pred`, the top language; and `score`, its share in the full mixture of all languages. Each selected
    language incurs a penalty of `penalty_per_word` nats per word of the text, plus the log of the word count.

    Texts that are null or contain no letters get `und`, with score 0 and no languages. If the model is empty, so
    does every text.
    """
    log_probs_bc = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    names = pa.array([*model.names, UNDETERMINED])

    def classify_chunk(texts: pa.Array) -> list:
        shares, full_shares = np.zeros((2, len(texts), len(names)))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        valid_idx = np.flatnonzero(has_letter & (len(names) > 1))
        if len(valid_idx):
            selected_mixture, full_mixture = _choose_languages(
                *_word_likelihoods(texts.take(valid_idx), log_probs_bc.value),
                penalty_per_word,
            )
            shares[valid_idx, :-1], full_shares[valid_idx, :-1] = (
                selected_mixture.T,
                full_mixture.T,
            )
        order = np.argsort(-shares, axis=1, kind="stable")
        top_language = np.where(shares.any(axis=1), order[:, 0], len(names) - 1)
        text_idx, rank = np.nonzero(np.take_along_axis(shares, order, axis=1))
        language_idx = order[text_idx, rank]
        mixture = pa.StructArray.from_arrays(
            [names.take(language_idx), shares[text_idx, language_idx]],
            ["lang", "share"],
        )
        score = full_shares[np.arange(len(texts)), top_language].clip(0, 1)
        return [
            names.take(top_language),
            score,
            to_list_array(mixture, sizes_to_offsets(np.count_nonzero(shares, axis=1))),
        ]

    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return map_texts(
        documents,
        classify_chunk,
        schema,
        keep,
        chunk_bytes=CHUNK_BYTES // (1 + len(names) // 16),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[WordSpans, np.ndarray, np.ndarray]:
    """Return the words, a hashed trigram centred on each of their bytes, and each word's offsets into the trigrams."""
    words = split_words(pc.utf8_lower(texts), _LETTER_BYTES)
    letters = words.data[in_byte_class(words.data, _LETTER_BYTES)].astype(np.uint32)
    bounds = sizes_to_offsets(words.ends - words.starts)
    prev_bytes = np.roll(letters, 1)
    next_bytes = np.roll(letters, -1)
    prev_bytes[bounds[:-1]] = next_bytes[bounds[1:] - 1] = 0
    trigrams = (prev_bytes << 16 | letters << 8 | next_bytes) * np.uint32(
        0x9E3779B1
    ) >> (32 - _TRIGRAM_BITS)
    return words, trigrams.astype(np.int64), bounds


def _word_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-language word likelihoods, relative to each word's best language, and each text's word offsets."""
    words, trigrams, bounds = _hash_trigrams(texts)
    scores = np.stack(
        [
            np.add.reduceat(log_probs[trigrams], bounds[:-1])
            for log_probs in log_probabilities
        ]
    )
    return np.exp(np.maximum(scores - scores.max(axis=0), -_MAX_EVIDENCE)), words.bounds


def _choose_languages(
    likelihoods: np.ndarray, bounds: np.ndarray, penalty_per_word: float
) -> tuple[np.ndarray, ...]:
    """Return each text's shares for its best language subset and for the full mixture of all languages."""
    num_languages = len(likelihoods)
    text_idx = np.arange(len(bounds) - 1)
    penalty = np.log1p(np.diff(bounds)) + penalty_per_word * np.diff(bounds)
    full_shares, upper_bound = _run_em(
        likelihoods,
        bounds,
        text_idx,
        np.ones((num_languages, len(text_idx)), np.float32),
    )
    rank = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    monolingual_scores = group_sums(np.log(likelihoods), bounds)
    best_shares = (
        np.arange(num_languages)[:, None] == monolingual_scores.argmax(axis=0)
    ).astype(np.float32)
    best_scores = monolingual_scores.max(axis=0) - penalty
    for subset_size in range(2, num_languages + 1):
        # The full mixture's likelihood is an upper bound for any subset, so most texts are pruned early.
        text_idx = text_idx[
            upper_bound[text_idx] - subset_size * penalty[text_idx]
            > best_scores[text_idx]
        ]
        if not len(text_idx):
            break
        shares, log_likelihood = _run_em(
            likelihoods,
            bounds,
            text_idx,
            full_shares[:, text_idx] * (rank[:, text_idx] < subset_size),
        )
        penalised_scores = log_likelihood - subset_size * penalty[text_idx]
        is_better = penalised_scores > best_scores[text_idx]
        best_shares[:, text_idx[is_better]], best_scores[text_idx[is_better]] = (
            shares[:, is_better],
            penalised_scores[is_better],
        )
    return best_shares, full_shares


def _run_em(
    likelihoods: np.ndarray,
    bounds: np.ndarray,
    text_idx: np.ndarray,
    initial_shares: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on the selected texts until each converges, and return their shares and log-likelihoods."""
    shares = initial_shares / initial_shares.sum(axis=0)
    word_counts = np.diff(bounds)[text_idx]

    def compute_joint_likelihoods(indices: np.ndarray) -> np.ndarray:
        word_idx = ranges(bounds[text_idx[indices]], word_counts[indices])
        return likelihoods.take(word_idx, axis=1) * np.repeat(
            shares[:, indices], word_counts[indices], axis=1
        )

    active_idx = np.arange(len(text_idx))
    for _ in range(_MAX_ITERATIONS):
        weights = compute_joint_likelihoods(active_idx)
        new_shares = (
            group_sums(
                weights / weights.sum(axis=0), sizes_to_offsets(word_counts[active_idx])
            )
            / word_counts[active_idx]
        )
        not_converged = (
            np.abs(new_shares - shares[:, active_idx]).max(axis=0) > _TOLERANCE
        )
        shares[:, active_idx] = new_shares
        active_idx = active_idx[not_converged]
        if not len(active_idx):
            break
    return shares, group_sums(
        np.log(compute_joint_likelihoods(np.arange(len(text_idx))).sum(axis=0)),
        sizes_to_offsets(word_counts),
    )
