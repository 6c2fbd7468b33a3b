"""Score document quality with k-nearest neighbours (k-NN) over labelled documents in a latent semantic space."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockpot.functions.columns import quoted
from stockpot.llm.arrays import sizes_to_group_ids, mix64
from stockpot.llm.batches import iter_chunks, map_batches, map_texts
from stockpot.llm.corpus import sample_texts
from stockpot.llm.words import WordSpans, split_words

# Good text is scarce, so the acceptance threshold is well below a majority vote of the neighbours.
MIN_QUALITY_SCORE = 0.3

# Terms map to three column ranges: hashed words, hashed word shapes, and text length (two bins per doubling).
_WORD_TERMS = 512
_SHAPE_TERMS = 480
_LENGTH_TERMS = 32
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS
_LENGTH_WEIGHT = 0.3
# Number of cosine similarities held in memory at once.
_BLOCK_CELLS = 1 << 21


def _character_shape(byte: int) -> int:
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_SHAPES = np.array([_character_shape(byte) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class QualityModel:
    """The projection from terms to the latent space, and the labelled documents as unit vectors in that space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 64,
) -> QualityModel:
    """Fit the latent space on at most `max_examples` labelled documents and embed them in it.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. Null or unmatched labels are dropped, duplicates
    count once, and a document with conflicting labels votes with both. The space is spanned by the top right singular
    vectors of the examples' TF-IDF matrix. Fitting runs in a single task and uses 4 kB per example. Only the model,
    at `4 * dimensions` bytes per example, is collected to the driver.
    """
    valid_labels = labels.select(
        "doc_id", (col("quality").cast("int") > 0).alias("is_good")
    ).dropna()

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_matrices = [np.empty((0, _NUM_TERMS), np.float32)]
        is_good = []
        for chunk in iter_chunks(batches):
            term_matrices.append(_term_weights(chunk["text"]))
            is_good += chunk["is_good"].to_pylist()
        projection, vectors = _fit_latent_space(
            np.concatenate(term_matrices), dimensions
        )
        model_arrays = {
            "projection": projection,
            "vectors": vectors,
            "labels": np.array(is_good, np.float32),
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in model_arrays.items()}
        )

    sample = (
        sample_texts(documents, valid_labels, max_examples)
        .repartition(1)
        .sortWithinPartitions(*valid_labels.columns)
    )
    model_rows = map_batches(
        sample, fit, "projection binary, vectors binary, labels binary"
    ).collect()
    if not model_rows:
        return QualityModel(
            np.zeros((_NUM_TERMS, dimensions)), np.empty((0, dimensions)), np.empty(0)
        )
    projection, vectors, is_good = (
        np.frombuffer(buffer, np.float32) for buffer in model_rows[0]
    )
    projection = projection.reshape(_NUM_TERMS, -1)
    return QualityModel(
        projection, vectors.reshape(-1, projection.shape[1]), is_good.astype(np.float64)
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    neighbours: int = 15,
    keep: Sequence[str] = ("doc_id",),
    name: str = "score",
) -> DataFrame:
    """Score each text from 0 to 1 as the mean label of its nearest examples, with more weight on the most similar.

    The model is broadcast and every text is compared with every example by cosine similarity, so the search is exact
    and needs no shuffle. All examples tied with the k-th neighbour are included. A text similar to no example, as a
    null or empty one may be, gets the fraction of good examples. If the model has no examples, every text gets 0.5.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_texts(texts: pa.Array) -> list[np.ndarray]:
        local_model = QualityModel(**broadcast_model.value)
        if not len(local_model.labels):
            return [np.full(len(texts), 0.5)]
        embeddings = _normalize_rows(_term_weights(texts) @ local_model.projection)
        blocks = np.array_split(
            embeddings, 1 + len(embeddings) * len(local_model.labels) // _BLOCK_CELLS
        )
        return [
            np.concatenate(
                [
                    _knn_score(
                        block @ local_model.vectors.T, local_model.labels, neighbours
                    )
                    for block in blocks
                ]
            )
        ]

    return map_texts(documents, score_texts, f"{quoted(name)} double", keep)


def _fit_latent_space(
    term_matrix: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the projection onto the top singular vectors, and the projected examples as unit vectors."""
    idf = 1 + np.log(
        (1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0)),
        dtype=np.float32,
    )
    tfidf = _normalize_rows(term_matrix * idf)
    eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    # With few examples, some eigenvalues are near zero and their eigenvectors are arbitrary, so zero them out.
    eigenvectors = eigenvectors[:, -dimensions:] * (eigenvalues[-dimensions:] > 1e-4)
    projection = (idf[:, None] * eigenvectors).astype(np.float32)
    return projection, _normalize_rows(term_matrix @ projection)


def _knn_score(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    kth_idx = -min(neighbours, len(labels))
    kth_similarity = np.partition(similarities, kth_idx, axis=1)[:, kth_idx, None]
    # The tolerances keep rounding errors from breaking ties or counting as nonzero similarity.
    text_idx, example_idx = np.nonzero(
        similarities >= np.maximum(kth_similarity - 1e-6, 1e-4)
    )
    # The exponent lets a few close neighbours outweigh the distant ones in the top k.
    weights = similarities[text_idx, example_idx].astype(np.float64) ** 8
    total_weight = np.bincount(text_idx, weights, len(similarities))
    positive_weight = np.bincount(
        text_idx, weights * labels[example_idx], len(similarities)
    )
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(similarities), labels.mean()),
        where=total_weight > 0,
    )


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text: square roots of word and shape frequencies, weighted equally, plus length features."""
    words = split_words(texts)
    word_hashes = words.hashes()
    text_idx = sizes_to_group_ids(words.counts)

    def count_terms(term_hashes: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_idx = text_idx * num_buckets + (term_hashes % np.uint64(num_buckets)).view(
            np.int64
        )
        return np.bincount(flat_idx, minlength=len(texts) * num_buckets).reshape(
            -1, num_buckets
        )

    counts = np.hstack(
        [
            count_terms(word_hashes, _WORD_TERMS),
            count_terms(_hash_word_shapes(words, word_hashes, text_idx), _SHAPE_TERMS),
        ]
    )
    length_bin = np.minimum(2 * np.log2(words.counts + 1), _LENGTH_TERMS - 1)
    # Spread the weight over adjacent bins so that texts of similar length get similar features.
    bin_weights = np.exp(-0.5 * (np.arange(_LENGTH_TERMS) - length_bin[:, None]) ** 2)
    length_features = _LENGTH_WEIGHT * _normalize_rows(
        np.where(bin_weights > 0.05, bin_weights, 0)
    )
    return np.hstack(
        [np.sqrt(counts / np.maximum(words.counts, 1)[:, None]), length_features],
        dtype=np.float32,
    )


def _hash_word_shapes(
    words: WordSpans, word_hashes: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Hash each word's first, middle and last character class, and whether it repeats the previous word or is long."""
    features = np.zeros((len(word_hashes), 8), np.uint8)
    for feature_idx, positions in enumerate(
        (words.starts, (words.starts + words.ends - 1) // 2, words.ends - 1)
    ):
        features[:, feature_idx] = _SHAPES[words.data[positions]]
    features[1:, 3] = (word_hashes[1:] == word_hashes[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    features[:, 4] = words.ends - words.starts > 5
    return mix64(features.view("<u8").ravel())


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-6)
