"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.components import connected_components
from marketframe.llm.frames import (
    materialize_lookup,
    broadcast_if_small,
    document_key,
    unique_column_name,
)
from marketframe.llm.gray_index import link_close_fingerprints
from marketframe.workspace import truncate_lineage

_HASH_SEED = 42
# The largest batch that cannot overflow a 16-bit counter.
_SHINGLES_PER_BATCH = 2**16 - 1


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle
    counts. A text shorter than `shingle_words` words forms one shingle. Null or blank text hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each row of `docs`.

    Fingerprints that differ in at most `max_distance` bits are linked, and `component_id` is the
    lowest id in the connected component. Fingerprints are deduplicated before the search.

    Texts are read in full regardless of length. Null and empty texts have fingerprint 0, which is linked
    like any other. Rows with a null id are also linked, but `component_id` is null only if every member's
    id is null. Duplicate rows get the same result and count towards the size. Other columns are ignored,
    and empty input produces an empty result.
    """
    return _with_representatives(docs, shingle_words, max_distance).select(
        "key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, per group from `find_near_duplicate_groups`.

    Null ids sort last, and a hash of the text breaks ties. All columns pass through unchanged. Texts are
    shuffled only if there are too many dropped keys to broadcast, or if a retained row has exact duplicates.
    """
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_copy")
    members = truncate_lineage(
        _with_representatives(docs, shingle_words, max_distance)
        .filter(F.col("component_size") > 1)
        .groupBy(
            F.col("key").alias(key_col),
            (F.col("key") == F.col("leader")).alias("leads"),
        )
        .count()
    )
    n_keys_to_drop, n_duplicated_representatives = members.selectExpr(
        "count_if(NOT leads)", "count_if(leads AND count > 1)"
    ).first()
    keyed = docs.withColumn(key_col, document_key())
    if n_duplicated_representatives:
        # Spark also applies the row number limit before the shuffle, and a shuffle join reuses that shuffle.
        numbered = keyed.withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id")),
        )
        keyed = numbered.filter(F.col(row_number_col) == 1).drop(row_number_col)
    keys_to_drop = broadcast_if_small(
        members.filter("NOT leads").select(key_col), n_keys_to_drop
    )
    return keyed.join(keys_to_drop, key_col, "left_anti").drop(key_col)


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `key` and `fingerprint` with its connected component's lowest key and size."""
    fingerprints = truncate_lineage(
        docs.select(
            document_key().alias("key"),
            simhash(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    roots = connected_components(
        link_close_fingerprints(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = fingerprints.join(
        broadcast_if_small(roots, roots.count()), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    components = with_roots.groupBy("root").agg(
        F.min("key").alias("leader"), F.count("*").alias("size")
    )
    return with_roots.join(
        materialize_lookup(components.filter(F.col("size") > 1)), "root", "left"
    ).select(
        "key",
        "fingerprint",
        F.coalesce("leader", "key").alias("leader"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )
