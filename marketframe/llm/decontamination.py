"""Detect benchmark items in training documents using only Spark built-in functions.

A window has as many words as an item, or is the whole document if that is shorter. It matches an item
if their SimHash fingerprints are within a Hamming radius and their shingles are similar enough:

1. Slide windows of every item size over the documents. Prune those with too few benchmark shingles
   to reach the similarity threshold, which introduces no false negatives.
2. Fingerprint each remaining window and split the fingerprint into blocks. If two fingerprints are
   within the radius, at least one block is within `radius // blocks`. The index holds every such
   variant of the items' blocks, so an equi-join finds all items within the radius.
3. Verify candidates by exact shingle comparison. Each shared shingle is weighted by the additional words
   it covers, so the similarity is the fraction of the item's words covered in both the item and the window.
   A changed word therefore costs one word rather than all five shingles that contain it.

Words are lowercased runs of letters and digits, so case, punctuation and whitespace are ignored.
In scripts written without spaces, every letter is a word.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.bit_filter import bloom_prefilter
from marketframe.llm.frames import (
    materialize_lookup,
    broadcast_if_small,
    document_key,
    unique_column_name,
    let,
    join_findings,
)
from marketframe.workspace import truncate_lineage

# The Unicode blocks of Thai and Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{323af}"
_WORD_PATTERN = (
    rf"(?:[a-z]++|[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]])++|[\p{{L}}\p{{N}}]"
)


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a document window to a benchmark item.

    Attributes:
        shingle_words: Words per shingle. A shorter item is a single shingle, so only verbatim copies match it.
        min_similarity: Minimum fraction of an item's words that shared shingles must cover.
        radius: Maximum Hamming distance between fingerprints. The average distance is 7.5 bits if one word
            in 15 is changed, 13 if one in 5 is changed, and about 30 for unrelated texts.
        blocks: Number of fingerprint blocks. Fewer blocks make the index larger and more selective.
        max_broadcast_rows: Row limit for broadcasting tables derived from the benchmark. Larger tables are
            shuffled, along with only those document shingles that pass a Bloom filter of benchmark shingles.
        min_item_words: Raise this to ignore items, such as "Yes", that are too short to be evidence of a leak.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    blocks: int = 5
    max_broadcast_rows: int = 5_000_000
    min_item_words: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.min_item_words) < 1
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "numbers of words must be positive, and min_similarity above 0 and at most 1"
            )
        if self.radius < 0 or not 2 <= self.blocks <= 64:
            raise ValueError(
                "radius must not be negative, and blocks must be from 2 to 64"
            )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add `contaminated` and `matches` columns to `docs`, given a benchmark with `item_id` and `text`.

    `matches` lists each matched item with its best window: `item_id`, `similarity`, `distance` in
    bits and the zero-based `first_word`. Ties go to the earliest window, and items with identical
    words are deduplicated to the lowest id.

    Texts are searched in full regardless of length, and a text shorter than an item is compared whole.
    Null and empty texts never match, and an empty benchmark yields no matches. Null ids are treated
    like any other id, and duplicate rows get the same result. Existing `contaminated` and `matches`
    columns are overwritten; all other columns pass through.
    """

    def build_columns(matches: Column) -> dict[str, Column]:
        return {
            "contaminated": matches.isNotNull(),
            "matches": F.coalesce(matches, F.array()),
        }

    return join_findings(
        docs, _find_matches_by_document(docs, benchmark, rule), build_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows that `mark_contaminated` would not flag, with all columns unchanged."""
    is_clean_col = unique_column_name(docs, "_clean")
    matches = _find_matches_by_document(docs, benchmark, rule)
    return (
        join_findings(docs, matches, lambda found: {is_clean_col: found.isNull()})
        .filter(is_clean_col)
        .drop(is_clean_col)
    )


def _find_matches_by_document(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    items = truncate_lineage(
        benchmark.groupBy(_tokenize("text").alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("size", F.size("words"))
        .filter(F.col("size") >= rule.min_item_words)
        .withColumns(
            {"width": _shingle_width(rule), "item_print": _fingerprint(F.col("words"))}
        )
    )
    n_items, n_words, n_characters, widths = items.agg(
        F.count("*"),
        F.sum("size"),
        F.sum(F.length(F.array_join("words", " "))),
        F.collect_set("width"),
    ).first()

    def add_join_hint(df: DataFrame, n_rows: int | None) -> DataFrame:
        return broadcast_if_small(df, n_rows or 0, rule.max_broadcast_rows)

    flip_masks = _bit_flip_masks(rule)
    block_index = (
        items.select("size", "item_print")
        .distinct()
        .select(
            "*",
            F.posexplode(_blocks(F.col("item_print"), rule)).alias("block", "value"),
        )
        .select(
            "*",
            F.explode(
                F.array(*map(_long_array_literal, flip_masks))[F.col("block")]
            ).alias("flip"),
        )
        .select(
            "size",
            "block",
            F.col("value").bitwiseXOR(F.col("flip")).alias("value"),
            "item_print",
        )
    )
    item_shingles = (
        _explode_shingles(items, F.xxhash64, rule).select("shingle", "size").distinct()
    )

    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_print"))
    block_matches = F.transform(
        _blocks(diff_bits, rule), lambda b: F.bit_count(b) <= rule.radius // rule.blocks
    )
    candidates = (
        _find_candidate_windows(
            docs,
            item_shingles,
            n_words or 0,
            sorted(widths) or [rule.shingle_words],
            rule,
        )
        .withColumn("fingerprint", _fingerprint(F.col("words")))
        .select(
            "*",
            F.posexplode(_blocks(F.col("fingerprint"), rule)).alias("block", "value"),
        )
        .join(
            add_join_hint(block_index, n_items * sum(map(len, flip_masks))),
            ["size", "block", "value"],
        )
        .withColumn("distance", F.bit_count(diff_bits))
        # A pair can match on several blocks. Deduplicate by keeping only the first matching block.
        .filter(
            (F.col("distance") <= rule.radius)
            & (F.array_position(block_matches, True) == F.col("block") + 1)
        )
    )
    item_shingle_positions = (
        _explode_shingles(items, _join_words, rule)
        .groupBy("size", "item_print", "item_id", "shingle")
        .agg(F.collect_list("position").alias("in_item"))
    )
    best_match = F.min_by(
        F.struct(
            "item_id", "similarity", "distance", F.col("start").alias("first_word")
        ),
        F.struct(-F.col("similarity"), "start", "distance"),
    )
    return (
        _compute_similarities(
            candidates, add_join_hint(item_shingle_positions, n_characters), rule
        )
        .filter(F.col("similarity") >= rule.min_similarity)
        .groupBy("key", "item_id")
        .agg(best_match.alias("match"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("match")).alias("found"))
    )


def _find_candidate_windows(
    docs: DataFrame,
    item_shingles: DataFrame,
    n_item_shingles: int,
    widths: list[int],
    rule: MatchRule,
) -> DataFrame:
    """Return `key`, `start`, `size` and `words` for windows that `item_shingles` may cover enough to match."""
    texts = docs.select(document_key().alias("key"), "text")
    size = F.col("size")
    n_words = F.col("n_words")
    hits = F.col("hits")
    window_size = F.least(size, n_words)
    shingles_per_window = window_size - _shingle_width(rule) + 1
    min_covered_words = F.ceil(size * rule.min_similarity * (1 - 1e-12)).cast("int")

    def get_window_start_range(first_hit: Column, i: Column) -> Column:
        window_hits = F.filter(
            F.slice(hits, i + 1, shingles_per_window),
            lambda hit: hit < first_hit + shingles_per_window,
        )
        earliest = F.greatest(
            F.get(hits, i - 1) + 1,
            first_hit + min_covered_words - window_size,
            F.lit(0),
        )
        start_range = F.struct(
            size,
            earliest.alias("earliest"),
            F.least(first_hit, n_words - window_size).alias("latest"),
        )
        return F.when(
            _count_covered_words(window_hits, rule) >= min_covered_words, start_range
        )

    tokenized_docs = texts.select("key", _tokenize("text").alias("words")).withColumn(
        "n_words", F.size("words")
    )
    doc_shingles = _explode_shingles(
        tokenized_docs.withColumn("width", F.explode(F.lit(widths))), F.xxhash64, rule
    )
    if n_item_shingles > rule.max_broadcast_rows:
        doc_shingles = bloom_prefilter(
            doc_shingles, item_shingles, "shingle", n_item_shingles
        )
    candidate_ranges = (
        doc_shingles.join(
            broadcast_if_small(item_shingles, n_item_shingles, rule.max_broadcast_rows),
            "shingle",
        )
        .groupBy("key", "size", "n_words")
        .agg(F.sort_array(F.collect_set("position")).alias("hits"))
        .select(
            "key", F.explode(F.transform(hits, get_window_start_range)).alias("stretch")
        )
        .filter(F.col("stretch.earliest") <= F.col("stretch.latest"))
        .groupBy("key")
        .agg(F.collect_list("stretch").alias("stretches"))
    )
    return (
        texts.join(materialize_lookup(candidate_ranges, F.size("stretches")), "key")
        .select("key", "stretches", _tokenize("text").alias("words"))
        .select("key", "words", F.inline("stretches"))
        .withColumn("start", F.explode(F.sequence("earliest", "latest")))
        .select(
            "key",
            "start",
            "size",
            F.slice("words", F.col("start") + 1, size).alias("words"),
        )
    )


def _compute_similarities(
    candidates: DataFrame, item_shingle_positions: DataFrame, rule: MatchRule
) -> DataFrame:
    """Compute the exact `similarity` of each window-item pair that shares a shingle."""
    window_positions = F.collect_set("position")
    item_positions = F.flatten(F.collect_set("in_item"))
    n_covered = F.least(
        *(
            _count_covered_words(F.sort_array(positions), rule)
            for positions in (window_positions, item_positions)
        )
    )
    return (
        _explode_shingles(
            candidates.withColumn("width", _shingle_width(rule)), _join_words, rule
        )
        .join(item_shingle_positions, ["size", "item_print", "shingle"])
        .groupBy("key", "start", "size", "item_print", "item_id", "distance")
        .agg((n_covered / F.col("size")).alias("similarity"))
    )


def _count_covered_words(positions: Column, rule: MatchRule) -> Column:
    """Count the words covered by shingles at ascending `positions`, counting overlapping words once."""
    next_positions = F.slice(positions, 2, F.size(positions))
    weights = F.zip_with(
        positions,
        next_positions,
        lambda pos, next_pos: F.least(next_pos - pos, _shingle_width(rule)),
    )
    return F.aggregate(weights, F.lit(0), lambda acc, weight: acc + weight)


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(_WORD_PATTERN), 0)


def _shingle_width(rule: MatchRule) -> Column:
    """Return the number of words per shingle for an item of `size` words."""
    return F.least("size", F.lit(rule.shingle_words))


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _explode_shingles(
    texts: DataFrame, combine_fn: Callable[..., Column], rule: MatchRule
) -> DataFrame:
    """Explode `words` into one row per `position`, combining the `width` words starting there into `shingle`."""
    words = F.col("words")
    width = F.col("width")
    position = F.col("position")
    positions = F.when(
        F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)
    )
    shingle = combine_fn(
        *(F.when(width > i, words[position + i]) for i in range(rule.shingle_words))
    )
    return (
        texts.withColumn("position", F.explode(positions))
        .withColumn("shingle", shingle)
        .drop("words")
    )


def _fingerprint(words: Column) -> Column:
    """Compute the SimHash as the bitwise majority of word hashes, so editing a word changes only one vote."""

    def compute_bitwise_majority(hashes: Column) -> Column:
        def append_bit(high_bits: Column, bit_index: Column) -> Column:
            votes = F.aggregate(
                hashes,
                F.lit(0),
                lambda acc, word_hash: acc + F.getbit(word_hash, bit_index),
            )
            return F.shiftleft(high_bits, 1).bitwiseOR(
                (2 * votes > F.size(hashes)).cast("long")
            )

        return F.aggregate(
            F.sequence(F.lit(63), F.lit(0)), F.lit(0).cast("long"), append_bit
        )

    # If this were nullable, Spark would evaluate it a second time to filter nulls before the join.
    return F.coalesce(
        let(
            F.transform(words, lambda word: F.xxhash64(word)), compute_bitwise_majority
        ),
        F.lit(0),
    )


def _block_bit_ranges(rule: MatchRule) -> list[range]:
    return [
        range(64 * block // rule.blocks, 64 * (block + 1) // rule.blocks)
        for block in range(rule.blocks)
    ]


def _blocks(fingerprint: Column, rule: MatchRule) -> Column:
    return F.array(
        *(
            F.shiftright(fingerprint, bits.start).bitwiseAND(2 ** len(bits) - 1)
            for bits in _block_bit_ranges(rule)
        )
    )


def _bit_flip_masks(rule: MatchRule) -> list[list[int]]:
    """Return all masks with at most `radius // blocks` bits set, for each block."""
    flip_counts = range(rule.radius // rule.blocks + 1)
    return [
        [
            sum(1 << bit for bit in flipped)
            for count in flip_counts
            for flipped in combinations(range(len(bits)), count)
        ]
        for bits in _block_bit_ranges(rule)
    ]


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
