"""Filter out non-matching rows before a shuffle join, using only built-in Spark functions.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007) whose 64-bit words are the rows of a
broadcast table. Each hash selects one word and a few bits in it, so testing a row takes a single lookup.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the broadcast table at about 100 MB.
MAX_WORDS = 2**21
_HASHES_PER_WORD = 4
_BITS_PER_HASH = 3
_BIT_NUMBER_WIDTH = 6


def bloom_prefilter(
    probe_df: DataFrame,
    build_df: DataFrame,
    hash_col: str,
    n_build_rows: int,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Keep the `probe_df` rows whose 64-bit `hash_col` may occur in `build_df`, which has about `n_build_rows` rows.

    The false positive rate is under 1% as long as there is one word per four hashes. Once the filter reaches
    `max_words`, it stops growing and the rate rises. Rows with a null hash can never match and are dropped.
    """
    n_words = min(max_words, n_build_rows // _HASHES_PER_WORD + 1)
    *bit_hashes, word_hash = (
        F.shiftright(hash_col, _BIT_NUMBER_WIDTH * i) for i in range(_BITS_PER_HASH + 1)
    )
    bits = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int")
        )
        for h in bit_hashes
    )
    word_index = F.pmod(word_hash, F.lit(n_words))
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.bitwise_not("_bits").bitwiseAND(mask) == 0
    )
    # Use an inner join: Spark would push a semi join below the hash computation and recompute it for every bit.
    return probe_df.join(F.broadcast(bloom_filter), might_contain).drop(
        "_word", "_bits"
    )
