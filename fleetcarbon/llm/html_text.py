"""Extract the main text of web pages by scoring the element tree.

Each text block is scored by length and comma count, and its score propagates to its ancestors with decaying weights.
An element's score is then discounted by its link density. The highest-scoring container is selected,
along with any siblings that continue the article.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetcarbon.llm.columns import text_or_empty
from fleetcarbon.llm.html_blocks import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TEXT_TAGS,
    Block,
    Element,
    Page,
)
from fleetcarbon.llm.workers import map_texts

COMMAS = ",،、，"
FULL_PARAGRAPH_CHARS = 25
CHARS_PER_POINT = 100
MAX_LENGTH_POINTS = 3
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

CONTENT_FACTOR = 1.5
CONTENT_POINTS = 5
ARTICLE_POINTS = 25
SIBLING_SCORE_RATIO = 0.3
MAX_PROSE_LINK_DENSITY = 0.5

POST_TAGS = ("article", "div", "li", "section")
MAX_BYLINE_CHARS = 60
MAX_POST_SHARE = 0.8
SENTENCE_ENDS = ".!?…。"
THREAD_FACTOR = 0.1


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the main content of `html`, excluding menus, ads, comments and other boilerplate.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document
    order. Null HTML and boilerplate-only pages yield an empty string. Malformed markup is parsed on a best-effort
    basis, with no limit on page length or depth. Ties between containers go to the first in document order.
    Multiple nested articles or dated posts after the article's last prose block are treated as comments.
    Duplicate rows and other columns are preserved, and an existing `text` column is overwritten.
    """
    return pages.withColumn(
        "text",
        map_texts(
            pages.sparkSession, _parse_main_text_batch, "string", text_or_empty("html")
        ),
    )


def _parse_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array([parse_main_text(html) for html in pages.to_pylist()], pa.string())


def parse_main_text(html: str) -> str:
    return _extract_article_text(Page(html)) or _extract_article_text(
        Page(html, lenient=True)
    )


def _extract_article_text(page: Page) -> str:
    _accumulate_text_stats(page)
    _mark_comment_threads(page)
    _assign_content_scores(page)
    best = max(page.elements, key=_score)
    if not best.points:
        return ""
    best = best.article or best
    while best.parent and best.parent.chars == best.chars and not best.article:
        best = best.parent
    selected = {best}
    for element in page.elements:
        if element.parent in selected or (
            element.parent is best.parent and _is_article_continuation(element, best)
        ):
            selected.add(element)
    blocks = [
        block
        for block in page.blocks
        if block.element in selected and not _is_link_list(block)
    ]
    return " ".join(block.text for block in _drop_trailing_replies(blocks))


def _is_label(block: Block) -> bool:
    return len(block.text) <= MAX_BYLINE_CHARS and block.text[-1] not in SENTENCE_ENDS


def _accumulate_text_stats(page: Page) -> None:
    for block in page.blocks:
        element = block.element
        element.chars += len(block.text)
        element.link_chars += block.link_chars
        element.has_byline |= _is_label(block) and (
            block.link_chars > 0 or element.tag not in TEXT_TAGS
        )
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        if element.chars <= MAX_BYLINE_CHARS:
            element.parent.has_byline |= element.has_byline
            element.parent.is_dated |= element.is_dated


def _mark_comment_threads(page: Page) -> None:
    """Flag comments and teasers that lack boilerplate markers: similar siblings that each have a byline or short link.

    Steps in a how-to guide have the same structure, so only dated posts and nested articles count as replies.
    """
    sibling_groups = defaultdict(list)
    for element in page.elements:
        if element.tag in POST_TAGS and element.chars:
            sibling_groups[element.parent, element.tag, element.classes].append(element)
    for posts in sibling_groups.values():
        lengths = [post.chars for post in posts]
        if (
            max(lengths) > MAX_POST_SHARE * sum(lengths)
            or max(map(_link_density, posts)) > MAX_PROSE_LINK_DENSITY
        ):
            continue
        are_nested = all(
            post.tag == "article" and post.article is not post for post in posts
        )
        if are_nested or all(post.has_byline for post in posts):
            for post in posts:
                post.in_thread, post.in_reply = True, are_nested or post.is_dated
    for element in page.elements[1:]:
        element.in_thread |= element.parent.in_thread
        element.in_reply |= element.parent.in_reply


def _is_article_prose(block: Block) -> bool:
    return not (
        block.element.in_reply or block.element.tag in HEADING_TAGS or _is_label(block)
    )


def _drop_trailing_replies(blocks: list[Block]) -> list[Block]:
    """Drop replies, and their heading, after the last article prose block. Keep all blocks if there is no prose."""
    prose_indices = [
        index for index, block in enumerate(blocks) if _is_article_prose(block)
    ]
    prose_end = prose_indices[-1] + 1 if prose_indices else len(blocks)
    content_blocks = blocks[:prose_end]
    for block in blocks[prose_end:]:
        if not block.element.in_reply:
            content_blocks.append(block)
        elif (
            len(content_blocks) > prose_end
            and content_blocks[-1].element.tag in HEADING_TAGS
        ):
            content_blocks.pop()
    return content_blocks


def _assign_content_scores(page: Page) -> None:
    for block in page.blocks:
        element, length = block.element, len(block.text)
        points = min(length / FULL_PARAGRAPH_CHARS, 1) + min(
            length / CHARS_PER_POINT, MAX_LENGTH_POINTS
        )
        points = (points + sum(map(block.text.count, COMMAS))) * (
            1 - block.link_chars / length
        )
        points *= THREAD_FACTOR if element.in_thread else 1
        if element.tag in TEXT_TAGS:
            element = element.container
        for weight in ANCESTOR_SCORE_WEIGHTS:
            if element is None:
                break
            element.points += weight * points
            element = element.container


def _link_density(element: Element) -> float:
    return element.link_chars / element.chars if element.chars else 0.0


def _score(element: Element) -> float:
    points = element.points
    if points and element.is_content and not element.in_thread:
        points = CONTENT_FACTOR * points + (
            ARTICLE_POINTS if element.article is element else CONTENT_POINTS
        )
    return points * (1 - _link_density(element))


def _is_article_continuation(sibling: Element, best: Element) -> bool:
    """Return whether `sibling` continues the article in `best`. Explicitly marked-up articles use a stricter test."""
    if _link_density(sibling) > MAX_PROSE_LINK_DENSITY or (
        sibling.in_thread and not best.in_thread
    ):
        return False
    has_same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
    has_high_score = sibling.points >= SIBLING_SCORE_RATIO * best.points > 0
    if best.article:
        return has_same_markup and has_high_score
    return (
        sibling.tag in TEXT_TAGS
        or has_high_score
        or (has_same_markup and (bool(best.classes) or best.tag == "section"))
    )


def _is_link_list(block: Block) -> bool:
    """Return whether a block is a row of links or an item in a link-heavy list. Always false for paragraphs."""
    element = block.element
    if (
        element.tag in PARAGRAPH_TAGS
        or block.link_chars <= MAX_PROSE_LINK_DENSITY * len(block.text)
    ):
        return False
    return (
        element.tag == "div"
        or _link_density(element.parent or element) > MAX_PROSE_LINK_DENSITY
    )
