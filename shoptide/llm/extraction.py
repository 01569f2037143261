"""Main-text extraction from web pages by two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block independently, by link density, length and stop-word density.
Long prose is labelled good, and link lists and boilerplate bad. The second pass reclassifies the
remaining blocks from their nearest good or bad neighbours.

Both passes use markup hints, which identify boilerplate such as menus and comments, and often the
article element. That element's boundaries count as good neighbours, which preserves short first and
last lines and text in languages with no stop-word list. If the markup declares no article element,
it is inferred from the headline: an ``h1``, or a block that repeats the page title.
"""

import re
from collections.abc import Iterable, Sequence, Set
from dataclasses import replace
from enum import Enum
from functools import partial
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from shoptide.llm.documents import text_or_empty
from shoptide.llm.html_blocks import HEADINGS, Block, ContentHint, Region, parse_page
from shoptide.llm.stop_words import STOP_WORDS

MAX_LINK_DENSITY = 0.5
# Block length thresholds, in characters.
SHORT_BLOCK, LONG_BLOCK = 70, 200
# Stop-word density thresholds.
SOME_PROSE, PLAIN_PROSE = 0.12, 0.2
# Matches the first line of a reader comments section.
COMMENTS_TITLE_PATTERN = re.compile(
    r"(\d+ )?(reader )?(comments|responses|kommentare|commentaires|comentarios)( \(\d+\))?:?"
    r"|(leave|add|post) a (comment|reply):?",
    re.IGNORECASE,
)
# Matches the first line of a single comment.
COMMENT_BYLINE_PATTERN = re.compile(".{1,60} (wrote|says|replied|commented):")
AD_LABEL_PATTERN = re.compile(
    "advertisement|sponsored|anzeige|publicité|publicidad", re.IGNORECASE
)
# Matches the start of legal notices, which would otherwise be classified as prose.
LEGAL_NOTICE_PATTERN = re.compile(
    r"(?i)©|copyright (©|\(c\)|\d{4})|(we|this (web)?site) uses? cookies"
)
# Separates the headline from the site name in a page title.
TITLE_SEPARATOR_PATTERN = re.compile(" (?:[-–—|·»]|::) ")

# A DOUBTFUL block lacks stop words, is short and has a link, or starts like a legal notice. It is
# treated as BAD except inside an article, where it may be a table, code or another language.
Label = Enum("Label", "BAD DOUBTFUL SHORT NEAR_GOOD GOOD")
NO_ARTICLE_LABEL_OVERRIDES = {Label.DOUBTFUL: Label.BAD}
ARTICLE_LABEL_OVERRIDES = {
    Label.DOUBTFUL: Label.NEAR_GOOD,
    Label.SHORT: Label.NEAR_GOOD,
}


def extract_main_text(pages: DataFrame, stop_words: Set[str] = STOP_WORDS) -> DataFrame:
    """Add ``text``: the article extracted from the full ``html``, one block per line, in page order.

    Character references are decoded, and whitespace within a block is collapsed. Malformed markup
    is parsed on a best-effort basis. Null or empty HTML, or a page without an article, produces an
    empty string. Rows are processed independently, so other nulls, ties and duplicates need no
    special handling. Other columns pass through unless named ``text``. Empty input returns no rows.
    """
    extract_udf = udf(
        partial(main_text, stop_words=stop_words), "string", useArrow=True
    )
    return pages.withColumn("text", extract_udf(text_or_empty("html")))


def main_text(html: str, stop_words: Set[str] = STOP_WORDS) -> str:
    """Extract the main text of a single page."""
    title, blocks, regions = parse_page(html)
    blocks = _mark_headline_from_title(blocks, title)
    labels = [_classify_block(block, stop_words) for block in blocks]
    page = _PageStats(blocks, labels)
    boilerplate_depths = _compute_nesting_depths(
        _find_boilerplate(page, regions) + _find_unwrapped_comments(page, regions),
        page.size,
    )
    labels = [
        Label.BAD if depth else label
        for label, depth in zip(labels, boilerplate_depths, strict=True)
    ]
    articles = _find_articles(_PageStats(blocks, labels), regions)
    if not articles:
        return "\n".join(
            _select_text_by_context(
                blocks,
                [NO_ARTICLE_LABEL_OVERRIDES.get(x, x) for x in labels],
                Label.BAD,
            )
        )
    # Exclude boilerplate inside the article, such as ads, so it does not affect neighbouring labels.
    indices = [
        i
        for region in articles
        for i in range(region.start, region.end)
        if not boilerplate_depths[i]
    ]
    article_labels = [
        ARTICLE_LABEL_OVERRIDES.get(labels[i], labels[i]) for i in indices
    ]
    return "\n".join(
        _select_text_by_context(
            [blocks[i] for i in indices], article_labels, Label.GOOD
        )
    )


def _mark_headline_from_title(blocks: list[Block], title: str) -> list[Block]:
    """Mark a block matching the title as the only headline if more text follows it than any h1."""
    title_parts = TITLE_SEPARATOR_PATTERN.split(title)
    title_variants = {title, title_parts[0], max(title_parts, key=len)}
    candidate_indices = [
        index
        for index, block in enumerate(blocks)
        if block.is_headline
        or (
            block.text in title_variants
            and (block.tag in HEADINGS or not block.link_density)
        )
    ]
    section_lengths = {
        start: sum(
            len(block.text) * (1 - block.link_density)
            for block in blocks[start + 1 : end]
        )
        for start, end in pairwise([*candidate_indices, len(blocks)])
    }
    best_index = max(candidate_indices, key=section_lengths.get, default=None)
    if best_index is None or blocks[best_index].is_headline:
        return blocks
    return [
        replace(block, is_headline=index == best_index)
        for index, block in enumerate(blocks)
    ]


def _classify_block(block: Block, stop_words: Set[str]) -> Label:
    if block.link_density > MAX_LINK_DENSITY:
        # A headline often links to its own article.
        return Label.DOUBTFUL if block.is_headline else Label.BAD
    if LEGAL_NOTICE_PATTERN.match(block.text):
        return Label.DOUBTFUL
    if len(block.text) < SHORT_BLOCK:
        return Label.DOUBTFUL if block.link_density else Label.SHORT
    words = block.text.lower().split()
    stop_word_density = sum(
        word.strip(".,;:!?()\"'") in stop_words for word in words
    ) / len(words)
    if stop_word_density >= PLAIN_PROSE and len(block.text) >= LONG_BLOCK:
        return Label.GOOD
    return Label.NEAR_GOOD if stop_word_density >= SOME_PROSE else Label.DOUBTFUL


def _select_text_by_context(
    blocks: Sequence[Block], labels: Sequence[Label], boundary_label: Label
) -> list[str]:
    """Reclassify blocks from their neighbours' labels and return the text of the good ones.

    A NEAR_GOOD block is kept if the nearest GOOD or BAD label on either side is GOOD, and a SHORT
    heading if the next such label is GOOD. Any other SHORT block needs kept text on both sides.
    """
    prev_labels, next_labels = _find_nearest_decided_labels(labels, boundary_label)
    resolved_labels = list(labels)
    for index, (block, label) in enumerate(zip(blocks, labels, strict=True)):
        if label is Label.NEAR_GOOD:
            has_good_neighbour = Label.GOOD in (prev_labels[index], next_labels[index])
            resolved_labels[index] = Label.GOOD if has_good_neighbour else Label.BAD
        elif (
            label is Label.SHORT
            and block.tag in HEADINGS
            and next_labels[index] is Label.GOOD
        ):
            resolved_labels[index] = Label.GOOD
    block_contexts = zip(
        blocks,
        *_find_nearest_decided_labels(resolved_labels, boundary_label),
        strict=True
    )
    return [
        block.text
        for block, left, right in block_contexts
        if left is right is Label.GOOD
    ]


def _find_nearest_decided_labels(
    labels: Sequence[Label], boundary_label: Label
) -> tuple[list[Label], list[Label]]:
    """Return the GOOD and BAD labels forward-filled and backward-filled over the other labels."""

    def fill_label(previous: Label, label: Label) -> Label:
        return label if label in (Label.GOOD, Label.BAD) else previous

    forward_filled = list(accumulate(labels, fill_label, initial=boundary_label))
    backward_filled = list(
        accumulate(reversed(labels), fill_label, initial=boundary_label)
    )
    return forward_filled[1:], backward_filled[:0:-1]


class _PrefixSum:
    """Prefix sums of a per-block value, for constant-time region totals."""

    def __init__(self, values: Iterable[int]) -> None:
        self._running = list(accumulate(values, initial=0))

    def of(self, region: Region) -> int:
        return self._running[region.end] - self._running[region.start]

    def share(self, region: Region) -> float:
        """Return the region's fraction of the page total, or 1.0 if the total is 0."""
        return self.of(region) / self._running[-1] if self._running[-1] else 1.0


class _PageStats:
    """Prefix sums of a page's headlines, paragraphs, prose and text, excluding BAD blocks."""

    def __init__(self, blocks: Sequence[Block], labels: Sequence[Label]) -> None:
        labelled_blocks = list(zip(blocks, labels, strict=True))
        prose_labels = Label.GOOD, Label.NEAR_GOOD
        self.blocks, self.size = blocks, len(blocks)
        self.headlines = _PrefixSum(
            b.is_headline and label is not Label.BAD for b, label in labelled_blocks
        )
        self.paragraphs = _PrefixSum(label is Label.GOOD for label in labels)
        self.prose = _PrefixSum(
            len(b.text) * (label in prose_labels) for b, label in labelled_blocks
        )
        self.text = _PrefixSum(
            len(b.text) * (label is not Label.BAD) for b, label in labelled_blocks
        )


def _find_boilerplate(page: _PageStats, regions: Sequence[Region]) -> list[Region]:
    """Return the regions to drop. A SUSPECT region is kept if it wraps the article or headline."""
    declared = [
        region
        for region in regions
        if region.hint in (ContentHint.ARTICLE, ContentHint.MAIN)
    ]
    declared_depths = _compute_nesting_depths(declared, page.size)
    article_depths = _compute_nesting_depths(
        [region for region in declared if region.hint is ContentHint.ARTICLE], page.size
    )
    primary_region = min(
        declared, key=lambda r: (not page.headlines.of(r), r.start), default=None
    )

    def is_boilerplate(region: Region) -> bool:
        has_headline = page.headlines.of(region) > 0
        prose_share = page.prose.share(region)
        first_line = page.blocks[region.start].text
        marker_pattern = COMMENT_BYLINE_PATTERN if region.size > 1 else AD_LABEL_PATTERN
        if (
            COMMENTS_TITLE_PATTERN.fullmatch(first_line)
            or marker_pattern.fullmatch(first_line)
        ) and prose_share < 1:
            return not has_headline
        if region.hint is ContentHint.ARTICLE:
            # Per the HTML standard, a nested article is a comment on its parent.
            return (
                article_depths[region.start] > 1
                and not has_headline
                and prose_share < 1
            )
        if region.hint is ContentHint.HEADER:
            is_unclosed = has_headline and page.prose.of(region) and prose_share > 1 / 2
            return not (declared_depths[region.start] or is_unclosed)
        if region.hint is not ContentHint.SUSPECT:
            return region.hint is ContentHint.FURNITURE
        if (
            primary_region
            and region.start <= primary_region.start
            and primary_region.end <= region.end
        ):
            return not (has_headline or prose_share > 1 / 3)
        is_main_content = has_headline and (
            page.headlines.share(region) == 1 or prose_share > 1 / 2
        )
        is_page_wrapper = region.tag == "form" and region.size == page.size
        return not (page.prose.of(region) and (is_main_content or is_page_wrapper))

    return list(filter(is_boilerplate, regions))


def _find_unwrapped_comments(
    page: _PageStats, regions: Sequence[Region]
) -> list[Region]:
    """Find comment sections after the article text that have a heading but no wrapper element.

    Each section extends to the next heading of the same or a higher level.
    """
    region_starts = {region.start for region in regions if region.size > 1}
    sections: list[Region] = []
    headline, section = None, None
    for index, block in enumerate(page.blocks):
        is_heading = block.tag in HEADINGS
        if section and (block.is_headline or (is_heading and block.tag <= section.tag)):
            sections.append(replace(section, end=index))
            section = None
        if block.is_headline:
            headline = Region(block.tag, ContentHint.NONE, index)
        elif headline and not section and is_heading and index not in region_starts:
            if COMMENTS_TITLE_PATTERN.fullmatch(block.text) and page.prose.of(
                replace(headline, end=index)
            ):
                section = Region(block.tag, ContentHint.FURNITURE, index, page.size)
    return [*sections, section] if section else sections


def _find_articles(page: _PageStats, regions: Sequence[Region]) -> list[Region]:
    """Return the article regions identified from the markup, if any, in page order.

    ARTICLE regions take precedence over MAIN regions. Those with no headline and under a fifth of
    the page's prose are skipped as teasers.
    """
    declared = [
        region
        for region in regions
        if region.hint in (ContentHint.ARTICLE, ContentHint.MAIN)
        and page.text.of(region)
        and (page.headlines.of(region) or page.prose.share(region) >= 1 / 5)
    ]
    articles = [region for region in declared if region.hint is ContentHint.ARTICLE]
    with_headline = list(filter(page.headlines.of, articles))
    selected = _select_outermost_regions(
        with_headline or articles or declared or _infer_article(page, regions)
    )
    if selected and not page.headlines.of(selected[0]):
        # The headline may be the block immediately before the article.
        extended = replace(selected[0], start=max(selected[0].start - 1, 0))
        selected[0] = extended if page.headlines.of(extended) else selected[0]
    return selected


def _infer_article(page: _PageStats, regions: Sequence[Region]) -> list[Region]:
    """Return the innermost element with a headline and body, a CONTENT hint, or all the prose."""
    containers = [region for region in regions if 1 < region.size < page.size]
    with_body = [
        r for r in containers if page.paragraphs.of(r) > 2 or page.text.share(r) > 1 / 3
    ]
    candidates = [
        *filter(page.headlines.of, with_body),
        *(
            r
            for r in containers
            if r.hint is ContentHint.CONTENT and page.text.share(r) > 1 / 2
        ),
        *(r for r in containers if page.paragraphs.of(r) and page.prose.share(r) == 1),
    ]
    return candidates[:1]


def _select_outermost_regions(regions: Sequence[Region]) -> list[Region]:
    outermost: list[Region] = []
    for region in sorted(regions, key=lambda r: (r.start, -r.end)):
        if not outermost or region.start >= outermost[-1].end:
            outermost.append(region)
    return outermost


def _compute_nesting_depths(regions: Sequence[Region], n_blocks: int) -> list[int]:
    """Return the number of regions that contain each block."""
    deltas = [0] * (n_blocks + 1)
    for region in regions:
        deltas[region.start] += 1
        deltas[region.end] -= 1
    return list(accumulate(deltas[:-1]))
