"""Extract the article from a web page by classifying its text blocks in two passes.

The first pass classifies each block as content or boilerplate by its length, link density and stop-word
density, leaving headings and other short blocks undecided. The second pass labels those from the nearest
decided blocks (based on Pomikálek, "Removing boilerplate and duplicate content from web corpora", 2011).

Text statistics cannot distinguish an article from a well-written ad or comment, so a block's page region
is an additional feature. When the markup identifies the article, thresholds are relaxed inside it,
everything outside is boilerplate, and the article's boundaries count as content neighbors. Blocks marked
up as boilerplate are dropped, unless the statistics show that the markup is misleading.
"""

import re
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import compress, count, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.html_blocks import (
    HEADINGS,
    Block,
    BlockSplitter,
    BoilerplateLevel,
    Zone,
)
from marketframe.llm.stop_words import STOP_WORDS

# Common comment section headings, in the languages covered by the stop-word list.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*((reader |user )?comments|leave a (comment|reply)|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
_NON_LATIN_LETTERS = re.compile(r"[^\W\d\x00-\u024f]+")


class PageRegion(Enum):
    """A block's region according to the markup. If no article is identified, only `FURNITURE` (boilerplate) is known."""

    UNKNOWN = auto()
    ARTICLE = auto()
    OUTSIDE = auto()
    FURNITURE = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters and densities are fractions.

    A block with too many links is boilerplate. Otherwise, a short block is undecided, and a long one
    is content if it has enough stop words. A long block with too few is boilerplate, or undecided if
    it is inside an identified article.

    For languages without a stop-word list, words of up to three letters serve as a proxy. The default
    stop words are all in Latin script, so `trust_other_scripts` waives the requirement for long blocks
    written mostly in another script. Disable it if `stop_words` covers the scripts of the pages.
    """

    min_length: int = 150
    min_length_in_article: int = 70
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.6
    min_stop_word_density: float = 0.08
    min_short_word_density: float = 0.12
    stop_words: Collection[str] = STOP_WORDS
    trust_other_scripts: bool = True


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a `text` column with the article from each row's `html`, one block per line, in page order.

    Character references are decoded, and whitespace within a block is collapsed to one space. The
    whole page is parsed, however long or malformed. Null or empty HTML and pages without an article
    produce an empty string. Rows are processed independently, without a shuffle. An existing `text`
    column is overwritten; other columns pass through. Empty input produces empty output.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        splitter = BlockSplitter()
        decoded_pages = (
            (page.as_py() or b"").decode("utf-8-sig", "replace") for page in html_batch
        )
        return pa.array(
            [select_main_text(splitter.split(html), rules) for html in decoded_pages],
            pa.string(),
        )

    return pages.withColumn("text", extract(F.col("html").cast("binary")))


def select_main_text(blocks: Sequence[Block], rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's content blocks, joined with newlines."""
    regions = assign_regions(blocks, rules)
    labels = resolve_undecided_blocks(
        blocks, regions, classify_blocks(blocks, regions, rules)
    )
    return "\n".join(block.text for block in compress(blocks, labels))


def classify_blocks(
    blocks: Sequence[Block], regions: Sequence[PageRegion], rules: BlockRules
) -> list[bool | None]:
    """Label each block as content (True), boilerplate (False) or undecided (None) using its region's thresholds."""
    return [
        region in (PageRegion.UNKNOWN, PageRegion.ARTICLE)
        and _classify_block(block, region == PageRegion.ARTICLE, rules)
        for block, region in zip(blocks, regions, strict=True)
    ]


def resolve_undecided_blocks(
    blocks: Sequence[Block],
    regions: Sequence[PageRegion],
    labels: Sequence[bool | None],
) -> list[bool]:
    """Label undecided blocks from their nearest decided neighbors, skipping `FURNITURE` regions."""

    def infer_label(index: int, prev_index: int | None, next_index: int | None) -> bool:
        block = blocks[index]
        is_heading_for_next = (
            block.tag in HEADINGS
            and next_index is not None
            and next_index == successors[index]
        )
        if regions[index] == PageRegion.ARTICLE:
            prev_is_content, next_is_content = (
                i is None or regions[i] != PageRegion.ARTICLE or labels[i]
                for i in (prev_index, next_index)
            )
            return (prev_is_content or next_is_content) and not (
                is_heading_for_next and block.tag != "h1" and not next_is_content
            )
        content_neighbors = [
            i for i in (prev_index, next_index) if i is not None and labels[i]
        ]
        shares_container = any(
            blocks[i].container == block.container for i in content_neighbors
        )
        return (
            len(content_neighbors) == 2
            or is_heading_for_next
            and next_index in content_neighbors
            or shares_container
        )

    indices = [
        index for index, region in enumerate(regions) if region != PageRegion.FURNITURE
    ]
    successors = dict(pairwise(indices))
    prev_decided = _find_previous_decided(labels, indices)
    next_decided = _find_previous_decided(labels, indices[::-1])
    return [
        infer_label(i, prev_decided[i], next_decided[i]) if label is None else label
        for i, label in enumerate(labels)
    ]


def assign_regions(blocks: Sequence[Block], rules: BlockRules) -> list[PageRegion]:
    """Assign each block a region, following the markup unless the page's text statistics contradict it."""
    is_prose = [bool(_classify_block(block, True, rules)) for block in blocks]
    content_widget = _find_misclassified_widget(blocks, is_prose)
    # In an article header, keep the title and lead paragraph but drop the byline.
    containers_with_heading = {
        block.container for block in blocks if block.tag in HEADINGS
    }
    candidate_indices = [
        index
        for index, block in enumerate(blocks)
        if not block.furniture
        or (block.furniture, block.widget) == (BoilerplateLevel.LIKELY, content_widget)
        if not block.in_header
        or block.tag in HEADINGS
        or is_prose[index]
        and block.container in containers_with_heading
    ]
    candidate_indices = candidate_indices[
        : _find_comments_start(
            [blocks[i] for i in candidate_indices],
            [is_prose[i] for i in candidate_indices],
        )
    ]
    article_mask = _mark_article_blocks([blocks[index] for index in candidate_indices])
    regions = [PageRegion.FURNITURE] * len(blocks)
    fallback_region = PageRegion.OUTSIDE if any(article_mask) else PageRegion.UNKNOWN
    for index, in_article in zip(candidate_indices, article_mask, strict=True):
        regions[index] = PageRegion.ARTICLE if in_article else fallback_region
    return regions


def _find_misclassified_widget(
    blocks: Sequence[Block], is_prose: Sequence[bool]
) -> str | None:
    """Find the widget type, if any, that is named like boilerplate but holds most of a page's prose.

    Applies only to pages with no other article. Some sites wrap articles in forms, in containers such
    as `content-sidebar-wrap`, or in page builder widgets.
    """
    widget_scores = Counter()
    has_heading = False
    has_title = False
    has_short_article = False
    for block, block_is_prose in zip(blocks, is_prose, strict=True):
        if not block.furniture:
            is_body = block.tag not in HEADINGS and not block.in_header
            if (
                is_body
                and block_is_prose
                and (has_heading or block.zone == Zone.ARTICLE)
            ):
                return None
            has_heading |= block.tag in HEADINGS
            has_title |= block.tag == "h1"
            has_short_article |= has_title and block.zone == Zone.ARTICLE
    # A widget containing only bare text, such as an ad or a notice, is not an article.
    structured_widgets = {
        block.widget
        for block in blocks
        if block.tag in HEADINGS or block.tag == "p" or block.zone
    }
    for block in compress(blocks, is_prose):
        if not block.furniture:
            widget_scores[None] += 2 * block.prose
        elif (
            block.furniture == BoilerplateLevel.LIKELY
            and block.widget in structured_widgets
        ):
            widget_scores[block.widget] += block.prose * (
                block.zone == Zone.ARTICLE or not has_short_article
            )
    return max(+widget_scores, key=widget_scores.get, default=None)


def _find_comments_start(blocks: Sequence[Block], is_prose: Sequence[bool]) -> int:
    """Return the index of the first comment section heading after some prose, or `len(blocks)` if there is none.

    A bare "Comments" heading counts as a regular section if it is in an article element or another section follows.
    """
    first_prose_index = next(compress(count(), is_prose), len(blocks))
    last_section_by_tag = Counter()
    for index, block in enumerate(blocks[:-1]):
        if (
            block.tag in HEADINGS
            and is_prose[index + 1]
            and not _COMMENTS_HEADING.fullmatch(block.text)
        ):
            last_section_by_tag[block.tag] = index
    for index, block in enumerate(blocks[first_prose_index:], first_prose_index):
        if block.tag in HEADINGS and _COMMENTS_HEADING.fullmatch(block.text):
            has_later_section = any(
                last_section_by_tag[tag] > index for tag in HEADINGS if tag <= block.tag
            )
            if not (
                block.text.isalpha()
                and (has_later_section or block.zone == Zone.ARTICLE)
            ):
                return index
    return len(blocks)


def _mark_article_blocks(blocks: Sequence[Block]) -> list[bool]:
    """Return a mask of the blocks that the markup identifies as the article; all False if it is inconclusive.

    The article is a declared zone containing the title or most of the prose, plus any title directly
    above it. The fallback is the title's container, if that has most of the prose. When an article
    element has both a title and a body, untitled article elements are treated as comments or teasers.
    """
    indices = range(len(blocks))
    prose_lengths = [block.prose for block in blocks]
    title_indices = [index for index in indices if blocks[index].tag == "h1"]

    def has_most_prose(block_indices: Collection[int]) -> bool:
        return 2 * sum(prose_lengths[index] for index in block_indices) > sum(
            prose_lengths
        )

    titled_articles = {
        blocks[index].article
        for index in title_indices
        if blocks[index].zone == Zone.ARTICLE
    }
    if any(block.article in titled_articles and block.tag != "h1" for block in blocks):
        return [block.article in titled_articles for block in blocks]
    for zone in (Zone.ARTICLE, Zone.CONTENT):
        zone_indices = {index for index in indices if blocks[index].zone >= zone}
        if zone_indices.difference(title_indices) and (
            zone_indices.intersection(title_indices) or has_most_prose(zone_indices)
        ):
            first_index = min(zone_indices)
            if first_index - 1 in title_indices and first_index not in title_indices:
                zone_indices.add(first_index - 1)
            return [index in zone_indices for index in indices]
    if len(title_indices) == 1:
        last_index = max(
            index
            for index in indices
            if blocks[index].container == blocks[title_indices[0]].container
        )
        if has_most_prose(container_indices := range(title_indices[0], last_index + 1)):
            return [index in container_indices for index in indices]
    return [False] * len(blocks)


def _classify_block(block: Block, in_article: bool, rules: BlockRules) -> bool | None:
    """Label a block as content (True), boilerplate (False) or undecided (None) from its own statistics."""
    if block.link_density > (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    ):
        return False
    if len(block.text) < (
        rules.min_length_in_article if in_article else rules.min_length
    ):
        return None
    words = block.text.lower().split()
    if sum(
        map(rules.stop_words.__contains__, words)
    ) >= rules.min_stop_word_density * len(words):
        return True
    short_words = [word for word in words if len(word) <= 3 and word.isalpha()]
    if len(set(short_words)) > 1 and len(
        short_words
    ) >= rules.min_short_word_density * len(words):
        return True
    if rules.trust_other_scripts and 2 * sum(
        map(len, _NON_LATIN_LETTERS.findall(block.text))
    ) > len(block.text):
        return True
    return None if in_article else False


def _find_previous_decided(
    labels: Sequence[bool | None], indices: Sequence[int]
) -> dict[int, int | None]:
    """Map each block index to the index of the nearest decided block that precedes it in `indices`."""
    prev_decided, last_index = {}, None
    for index in indices:
        prev_decided[index] = last_index
        if labels[index] is not None:
            last_index = index
    return prev_decided
