"""Parse HTML into text blocks, each linked to its node in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
PARAGRAPH_TAGS = HEADING_TAGS | _parse_name_set("p pre")
# Tags that hold body text but are never treated as an article container.
TEXT_TAGS = PARAGRAPH_TAGS | _parse_name_set(
    "blockquote dd dl dt figcaption figure hgroup li ol ul"
)
BLOCK_TAGS = TEXT_TAGS | _parse_name_set(
    "address article aside body caption center details dialog div fieldset footer form header hr html legend main "
    "menu nav section summary table tbody td tfoot th thead tr"
)
VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_TEXT_TAGS = _parse_name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)

# Maps each start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id tokens that identify boilerplate or main content.
BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form header menu nav")
BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
BOILERPLATE_WORDS = _parse_name_set(
    "ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright cta discussion disqus foot footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice overlay pager pagination popup promo recommended related replies "
    "reply respond share sharing side sidebar signup social sponsor sponsored subscribe teasers toast toolbar topbar "
    "trending widget"
)
BOILERPLATE_COMPOUND_PATTERN = re.compile(
    r"(ad(box|sby|slot|unit)|comment(?!ary)|cookie|menu|promo|sidebar).+|.+(banner|comments?|footer|menu|nav|sidebar)"
)
CONTENT_WORDS = _parse_name_set("article body content entry main post story text")
# Classes such as `has-sidebar`, `tag-social` or `comments-open` describe the page rather than the element.
MODIFIER_WORDS = _parse_name_set(
    "category closed disabled enabled has no open tag with without"
)
# Boilerplate tags that precede the article and end up enclosing it if left unclosed.
LEADING_BOILERPLATE = _parse_name_set("header nav")

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# These numeric references are not valid code points, and Python rejects very long integer strings.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, including state inherited from its ancestors.

    `parent` is the nearest block-level ancestor, and `container` is the nearest one not in `TEXT_TAGS`. `furniture`
    holds the boilerplate markers of the element and its ancestors. Fields from `points` onward are used for scoring.
    """

    tag: str
    parent: "Element | None" = None
    container: "Element | None" = None
    classes: str = ""
    furniture: frozenset[str] = frozenset()
    is_hidden: bool = False
    in_link: bool = False
    is_content: bool = False
    article: "Element | None" = None
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    has_byline: bool = False
    is_dated: bool = False
    in_thread: bool = False
    in_reply: bool = False


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    words_per_name = (
        {word.lower() for word in NAME_WORD_PATTERN.findall(name)}
        for name in names.split()
    )
    return frozenset().union(
        *(words for words in words_per_name if not words & MODIFIER_WORDS)
    )


@lru_cache(maxsize=4096)
def _get_boilerplate_markers(
    tag: str, role: str | None, words: frozenset[str]
) -> frozenset[str]:
    matches = {
        word
        for word in words
        if word in BOILERPLATE_WORDS or BOILERPLATE_COMPOUND_PATTERN.fullmatch(word)
    }
    # On a heading tag, `header` indicates a section title rather than boilerplate.
    return (
        (BOILERPLATE_TAGS & {tag})
        | (BOILERPLATE_ROLES & {role})
        | (matches - {"header"} if tag in HEADING_TAGS else matches)
    )


class Page(HTMLParser):
    """A parsed page with its block-level `elements` in document order and its visible, non-boilerplate text `blocks`.

    `lenient` mode also keeps elements with both content and boilerplate tokens (e.g. `related-posts`), elements
    hidden only from screen readers, and articles inside an unclosed `header` or `nav`.
    """

    def __init__(self, html: str, lenient: bool = False):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html")]
        self.blocks: list[Block] = []
        self._lenient = lenient
        self._never_ended = {
            tag
            for tag in LEADING_BOILERPLATE
            if lenient and f"</{tag}" not in html.lower()
        }
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self.feed(OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
        # Drop an unterminated tag or comment, as browsers do. `close()` would rescan from each `<` in quadratic time.
        if not MARKUP_START_PATTERN.match(self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                current_tag := self._block_element().tag
            ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(current_tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        elif tag == "time":
            self._block_element().is_dated = True
        if tag not in VOID_TAGS:
            element = self._new_element(tag, dict(attrs))
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in BLOCK_TAGS:
                self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_hidden and (
            not element.furniture or self._is_headline(element)
        ):
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if element.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class rejects most such sections."""
        return self.parse_bogus_comment(i, report)

    def _is_headline(self, element: Element) -> bool:
        """Return whether text in a header is an article's own heading, which counts as content."""
        return (
            element.furniture == {"header"}
            and element.article is not None
            and self._block_element().tag in HEADING_TAGS
        )

    def _block_element(self) -> Element:
        element = self._open[-1]
        return element if element.tag in BLOCK_TAGS else element.parent

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._block_element())
                )
            self._pieces, self._link_chars = [], 0

    def _new_element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        block_parent = self._block_element()
        container = (
            block_parent.container if block_parent.tag in TEXT_TAGS else block_parent
        )
        element = Element(
            tag,
            block_parent,
            container,
            furniture=parent.furniture,
            article=parent.article,
        )
        element.is_hidden = parent.is_hidden or tag in NON_TEXT_TAGS
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        words, role = frozenset(), attributes.get("role")
        if attributes and tag not in ("html", "body"):
            element.classes = attributes.get("class") or ""
            # A heading's id is usually generated from its text, so it does not indicate the element's role.
            element_id = "" if tag in HEADING_TAGS else attributes.get("id") or ""
            words = _tokenize_names(
                f"{element.classes} {element_id} {attributes.get('itemprop') or ''}"
            )
            element.is_hidden |= (
                attributes.get("aria-hidden") == "true"
                and tag in BLOCK_TAGS
                and not self._lenient
            )
            element.is_hidden |= "hidden" in attributes or bool(
                HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )

        is_main = "main" in (tag, role)
        is_article = "article" in (tag, role)
        element.is_content = (
            is_main or is_article or not words.isdisjoint(CONTENT_WORDS)
        )
        in_unclosed_boilerplate = is_article and parent.furniture <= self._never_ended
        if (
            is_main
            or in_unclosed_boilerplate
            or (
                element.is_content
                and parent.furniture == {"form"}
                and not parent.article
            )
        ):
            element.furniture = frozenset()
        if not is_main:
            words_to_check = (
                frozenset() if self._lenient and element.is_content else words
            )
            element.furniture |= _get_boilerplate_markers(tag, role, words_to_check)
        if is_article and not parent.article:
            element.article = element
        return element
