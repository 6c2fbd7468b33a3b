"""Synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "...",
    "😀 naïve café\x00 東京",
    "a" * 70_000,
    "la " * 30_000,
]
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "score spans node count name start length path bucket component paths n_words 0 1 _range a.b".split()


def generate_text(
    seed: int, word_count: int, syllables: str = "ka lo mi ren tu sa vel on"
) -> str:
    """Generate random words from the given syllables, with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(word_count)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).rstrip()


def documents(texts: Iterable[str | None], repeated: bool = False) -> DataFrame:
    """Build a multi-partition DataFrame of texts with zero-based IDs and extra columns with conflicting names.

    If `repeated` is set, append two duplicates of the first row, one of them with a null ID.
    """
    rows = list(enumerate(texts))
    rows += [rows[0], (None, rows[0][1])] if repeated else []
    return (
        frame("doc_id long, text string", rows)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x")))
    )
