"""Deduplicate repeated chunks of lines across a corpus."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.frames import materialize_lookup, document_key, let, join_findings
from marketframe.workspace import truncate_lineage

# Match a newline only before a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[^\S\n]*+\S)"


def remove_repeated_chunks(
    docs: DataFrame,
    min_lines: int = 2,
    window_size: int = 2,
    count_column: str = "n_chunks_removed",
) -> DataFrame:
    """Keep only the first occurrence of each chunk of lines, ordered by `doc_id` and then position.

    Returns every row of `docs` with `text` rewritten and the number of removed chunks in
    `count_column`. Hashes only identify candidates; a chunk is removed if it is byte-identical to an
    earlier one. Texts are split by `line_chunks`, so a single common line, such as a closing brace,
    is never removed on its own.

    Null and empty texts, and texts with fewer than `min_lines` lines, are unchanged. Very long texts
    are chunked in full. A text that loses all its chunks becomes empty. Null ids sort last, and a
    hash of the text breaks ties between equal ids. Duplicate rows count as one document and get the
    same result. An existing `count_column` is overwritten; other columns pass through. Empty input
    produces empty output.
    """
    chunks_col = line_chunks(F.col("text"), min_lines, window_size)
    # Compute the key in a separate select. Alongside posexplode, it would rehash the text for every chunk.
    chunks_df = (
        docs.select(document_key().alias("key"), "text")
        .select("key", F.posexplode(chunks_col).alias("number", "chunk"))
        .select(
            F.struct("key", "number").alias("place"),
            F.xxhash64("chunk").alias("hash"),
            "chunk",
        )
    )

    occurrences_df = truncate_lineage(chunks_df.drop("chunk"))
    duplicate_hashes_df = materialize_lookup(
        occurrences_df.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    # Also grouping by hash would reuse the join's partitioning and prevent its skewed keys from being split.
    first_occurrences_df = (
        chunks_df.join(duplicate_hashes_df, "hash", "left_semi")
        .groupBy("chunk")
        .agg(F.min("place").alias("place"))
    )
    removals_df = (
        occurrences_df.join(duplicate_hashes_df, "hash", "left_semi")
        .join(first_occurrences_df.select("place"), "place", "left_anti")
        .groupBy("place.key")
        .agg(F.collect_set("place.number").alias("found"))
    )

    def build_output_columns(removed_indices: Column) -> dict[str, Column]:
        def concat_retained_chunks(chunks: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(chunks) - 1), removed_indices
            )
            return F.array_join(
                F.transform(retained_indices, lambda i: chunks[i]), "\n"
            )

        return {
            "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
                let(chunks_col, concat_retained_chunks)
            ),
            count_column: F.coalesce(F.array_size(removed_indices), F.lit(0)),
        }

    return join_findings(docs, removals_df, build_output_columns)


def line_chunks(text: Column, min_lines: int = 2, window_size: int = 2) -> Column:
    """Split a text into content-defined chunks of at least `min_lines` lines, or return null if it has fewer.

    A chunk ends where the rolling hash of the last `window_size` lines is lower than at the
    `min_lines - 1` lines on either side. Boundaries depend only on nearby lines, so a passage is
    split the same way wherever it appears. Chunks average `2 * min_lines - 1` lines, and joining
    them with newlines reconstructs the text.

    Tied hashes never create a boundary. A run of identical lines therefore falls in one chunk and is
    removed only if that entire chunk occurs earlier; shortening such runs is left to a quality filter.
    """
    if min_lines < 2 or not 1 <= window_size <= 64:
        raise ValueError("min_lines must be at least 2, and window from 1 to 64")

    def chunk_lines(lines: Column) -> Column:
        def split_at_boundaries(boundaries: Column) -> Column:
            return F.transform(
                F.slice(boundaries, 1, F.size(boundaries) - 1),
                lambda start, i: F.array_join(
                    F.slice(lines, start + 1, boundaries[i + 1] - start), "\n"
                ),
            )

        rolling_hashes = let(
            F.transform(lines, lambda line: F.xxhash64(line)),
            lambda h: _rolling_hashes(h, window_size),
        )
        boundaries = let(rolling_hashes, lambda hashes: _cuts(hashes, min_lines))
        return F.when(F.size(lines) >= min_lines, let(boundaries, split_at_boundaries))

    return let(F.split(text, _LINE_BREAK), chunk_lines)


def _rolling_hashes(hashes: Column, window_size: int) -> Column:
    """Compute the cyclic polynomial hash of the `window_size` values ending at each position."""

    def rotate_lagged_hash(position: Column, lag: int) -> Column:
        value = F.coalesce(F.get(hashes, position - lag), F.lit(0))
        return F.shiftleft(value, lag).bitwiseOR(F.shiftrightunsigned(value, 64 - lag))

    return F.transform(
        hashes,
        lambda current_hash, i: reduce(
            Column.bitwiseXOR,
            (rotate_lagged_hash(i, lag) for lag in range(1, window_size)),
            current_hash,
        ),
    )


def _cuts(hashes: Column, min_lines: int) -> Column:
    """Return the chunk boundaries as line offsets, including 0 and the total line count."""
    n_lines = F.size(hashes)

    def is_boundary(offset: Column) -> Column:
        is_interior_boundary = offset.between(min_lines, n_lines - min_lines)
        for step in range(1, min_lines):
            is_interior_boundary &= hashes[offset - 1] < F.least(
                hashes[offset - 1 - step], hashes[offset - 1 + step]
            )
        return (offset == 0) | (offset == n_lines) | is_interior_boundary

    return F.filter(F.sequence(F.lit(0), n_lines), is_boundary)
