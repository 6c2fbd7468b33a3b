"""Credential detection by known formats and token randomness, using only native Spark expressions.

Randomness is the log-likelihood ratio of two first-order character Markov models: one trained on random strings,
the other on ordinary words and identifiers.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    base64,
    col,
    concat,
    concat_ws,
    crc32,
    elt,
    get,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from stockpot.functions.columns import columns, constant, evaluate_once, record
from stockpot.llm.corpus import sample_texts, text_or_empty
from stockpot.llm.spans import find_matches, redact, prefix_scan

# Span kinds detected by format, and the kind detected by the Markov models.
FORMAT_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# The lookahead is only an optimization: it avoids trying every alternative at most positions.
_SECRET_NAME = "(?=[psta][aeop])(password|passwd|secret|token|api_?key)"
_ASSIGNMENT = rf"""(?i){_SECRET_NAME}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
_HEX_DIGITS = "[0-9a-f]{32,}"

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Interpolation weight of the character-class model in each transition probability.
_CLASS_SHARE = 0.3
# Log ratios are stored as integers, in thousandths of a nat.
_UNITS_PER_NAT = 1000

# Common words in identifiers. They supplement the corpus vocabulary, since the corpus may contain no code.
_CODE_WORDS = """
    abstract access account action adapter address application argument array async attribute authentication
    background base buffer build button cache callback change check class client column command component config
    connection content context control count create current customer data default definition delete description
    directory display document download element enabled environment error event exception execute export factory
    field file filter find format function get global group handler header helper http image import index input
    instance interface item java job json key layout length level library limit list load local lock manager
    mapping max memory message method model module name network next node number object option order output
    package page parameter parse path policy pool process project property provider proxy public query queue read
    record request resource response result retry return runtime schema search server service session setting size
    source start state status stream string support system table target template test text thread time type
    update user utils validate value version view window with worker write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary text) for each character transition."""

    log_ratios: Sequence[Sequence[int]]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a token's randomness in nats; negative means ordinary. Characters outside the alphabet are skipped."""
        lookup_table = constant(self.log_ratios)
        total = aggregate(
            _transitions(token),
            lit(0).cast("long"),
            lambda acc, transition: acc
            + lookup_table[transition["one"]][transition["next"]],
        )
        return total / _UNITS_PER_NAT


def generate_training_samples(
    documents: DataFrame, max_documents: int = 200
) -> DataFrame:
    """Generate synthetic (`sample`, `is_random`) training rows for use when no labeled data is available.

    Ordinary samples use words from at most `max_documents` documents plus common code words, both unchanged and
    combined in common identifier styles. Random samples are digests in common key encodings.
    """
    texts = sample_texts(documents, documents.select("doc_id"), max_documents)
    corpus_words = texts.select(
        array_distinct(regexp_extract_all("text", lit("[A-Za-z]{2,}"), 0)).alias(
            "words"
        )
    )
    # Oversample the code words so the corpus does not dominate, pairing them differently in each copy.
    code_words = documents.sparkSession.range(1, 101, numPartitions=1).select(
        constant(_CODE_WORDS), "id"
    )
    word_lists = corpus_words.withColumn("distance", lit(1)).union(code_words)

    def build_word_pair(word: Column, index: Column) -> Column:
        paired_word = get(
            "words", ((index + col("distance")) % size("words")).cast("int")
        )
        return record(word=word, partner=paired_word)

    pairs = word_lists.select(inline(transform("words", build_word_pair)))
    first_word = lower("word")
    second_word = lower("partner")
    digest = md5(concat_ws(" ", "word", "partner"))
    encoded = base64(unhex(digest))
    stripped = translate(encoded, "+/", "")
    identifiers = [
        concat(first_word, initcap(second_word)),
        concat(initcap(first_word), initcap(second_word)),
        concat_ws("_", first_word, second_word),
        upper(concat_ws("_", first_word, second_word)),
        concat_ws("/", first_word, second_word),
        concat_ws(
            "-", first_word, second_word, (crc32(digest) % 10_000).cast("string")
        ),
    ]
    keys = [
        digest,
        upper(digest),
        encoded,
        translate(encoded, "+/", "-_"),
        stripped,
        upper(stripped),
        lower(stripped),
    ]

    def choose_by_hash(choices: list[Column]) -> Column:
        return elt((crc32(digest) % len(choices) + 1).cast("int"), *choices)

    samples = [
        (col("word"), False),
        (choose_by_hash(identifiers), False),
        (choose_by_hash(keys), True),
    ]
    return pairs.select(
        inline(
            array(
                *(record(sample=sample, is_random=label) for sample, label in samples)
            )
        )
    )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on (`sample`, `is_random`) rows. Rows containing a null are ignored.

    Transitions are counted in Spark, giving fewer than 9,000 rows to collect. With no samples, every log ratio is 0.
    """
    transitions = samples.select("is_random", inline(_transitions(col("sample"))))
    counts = transitions.groupBy("is_random", "one", "next").count().collect()
    random_probs, ordinary_probs = (
        _transition_probabilities(
            Counter(
                {
                    (src, dst): n
                    for label, src, dst, n in counts
                    if label is target_label
                }
            )
        )
        for target_label in (True, False)
    )
    return RandomnessModel(
        [
            [round(_UNITS_PER_NAT * math.log(p / q)) for p, q in zip(*rows)]
            for rows in zip(random_probs, ordinary_probs)
        ]
    )


def find_secret_spans(
    text: Column,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
) -> Column:
    """Return the secrets in a text as spans with a `kind`, sorted by start and then by kind in the order below.

    - `assign`: a password, secret, token or API key assigned a value of 8 or more characters; includes the name.
    - `access`: an access key ID, `AKIA` followed by 12 or more uppercase letters or digits.
    - `hex`: 32 or more lowercase hexadecimal digits.
    - `random`: a token of `min_length` or more characters that contains a letter and scores at least
      `min_log_ratio` nats. It is dropped if a span of another kind contains it. The other kinds may overlap.
    """
    candidate_pattern = (
        f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}={{0,2}}"
    )
    rules = [
        (
            _ASSIGNMENT,
            lambda span: length(regexp_extract(span["value"], _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_LENGTH,
        ),
        (_ACCESS_KEY, lambda span: lit(True)),
        (_HEX_DIGITS, lambda span: lit(True)),
        (
            candidate_pattern,
            lambda span: span["value"].rlike("[A-Za-z]")
            & (model.log_likelihood_ratio(span["value"]) >= min_log_ratio),
        ),
    ]

    def apply_rule(rule_index: int) -> Column:
        pattern, predicate = rules[rule_index]
        matches = F.filter(find_matches(text, pattern), predicate)
        return transform(
            matches,
            lambda span: record(start=span["start"], rule=rule_index, end=span["end"]),
        )

    sorted_spans = sort_array(concat(*map(apply_rule, range(len(rules)))))
    kinds = constant([*FORMAT_KINDS, RANDOM_KIND])
    return transform(
        evaluate_once(sorted_spans, _drop_redundant_random_spans),
        lambda span: record(
            kind=kinds[span["rule"]], start=span["start"], end=span["end"]
        ),
    )


def scan_secrets(
    documents: DataFrame, model: RandomnessModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute `spans` for each row with `find_secret_spans`, without a shuffle. Null or empty text has no spans."""
    keep_cols = columns(name for name in keep if name.lower() != "spans")
    return documents.select(
        *keep_cols, find_secret_spans(text_or_empty(), model).alias("spans")
    )


def redact_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Replace each secret in `text` with a marker, preserving all rows and columns. Null text stays null."""
    return documents.withColumn(
        "text",
        redact(col("text").cast("string"), find_secret_spans(text_or_empty(), model)),
    )


def _drop_redundant_random_spans(spans: Column) -> Column:
    def has_known_format(span: Column) -> Column:
        return span["rule"] < len(FORMAT_KINDS)

    max_ends = prefix_scan(
        transform(
            spans, lambda span: when(has_known_format(span), span["end"]).otherwise(0)
        ),
        greatest,
    )
    masked_spans = zip_with(
        spans,
        max_ends,
        lambda span, max_end: when(
            has_known_format(span) | (span["end"] > max_end), span
        ),
    )
    return F.filter(masked_spans, lambda span: span.isNotNull())


def _transitions(token: Column) -> Column:
    """Return the token's character bigrams as (`one`, `next`) pairs of alphabet indices."""
    ascii_to_index = constant([_ALPHABET.find(chr(code)) for code in range(128)])
    char_indices = transform(
        regexp_extract_all(token, lit(_TOKEN_CHARACTER), 0),
        lambda char: ascii_to_index[F.ascii(char)],
    )

    def build_bigrams(indices: Column) -> Column:
        next_indices = F.slice(indices, 2, greatest(size(indices), lit(0)))
        return transform(
            next_indices, lambda next_index, i: record(one=indices[i], next=next_index)
        )

    return evaluate_once(char_indices, build_bigrams)


def _transition_probabilities(counts: Counter[tuple[int, int]]) -> list[list[float]]:
    """Compute the character transition matrix, smoothed with character-class transition probabilities."""
    char_classes = [characters for characters in _CHARACTER_CLASSES for _ in characters]
    class_counts = Counter(
        {(src, dst): 1 for src in _CHARACTER_CLASSES for dst in _CHARACTER_CLASSES}
    )
    for (src, dst), count in counts.items():
        class_counts[char_classes[src], char_classes[dst]] += count
    rows = []
    for src, src_class in enumerate(char_classes):
        class_total = sum(class_counts[src_class, dst] for dst in _CHARACTER_CLASSES)
        class_priors = [
            class_counts[src_class, dst] / class_total / len(dst)
            for dst in char_classes
        ]
        smoothed_counts = [
            counts[src, dst] + prior for dst, prior in enumerate(class_priors)
        ]
        total = sum(smoothed_counts)
        rows.append(
            [
                _CLASS_SHARE * prior + (1 - _CLASS_SHARE) * n / total
                for prior, n in zip(class_priors, smoothed_counts)
            ]
        )
    return rows
