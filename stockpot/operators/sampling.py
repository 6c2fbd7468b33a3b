"""Deterministic hash-based sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, struct, to_json, xxhash64

from stockpot.errors import DefinitionError
from stockpot.functions.columns import columns

_HASH_BUCKETS = 2**40


def sample(
    df: DataFrame, fraction: float, seed: int = 0, keys: Sequence[str] = ()
) -> DataFrame:
    """Sample each distinct key with probability `fraction`, keeping all its rows. The default key is the whole row.

    Selection uses a hash of the seed and key, so the sample is independent of row order, file layout and task retries.
    """
    if not 0 <= fraction <= 1:
        raise DefinitionError(
            f"a sample's fraction lies between 0 and 1, not at {fraction}"
        )
    key_exprs = columns(keys) if keys else [to_json(struct(*columns(df.columns)))]
    hash_bucket = pmod(xxhash64(lit(seed), *key_exprs), lit(_HASH_BUCKETS))
    return df.filter(hash_bucket < round(fraction * _HASH_BUCKETS))
