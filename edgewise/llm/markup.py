"""Strip HTML markup from a web page, producing one line of text per block.

The parser tolerates unclosed, unmatched and truncated tags, and runs in time linear in the page size.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# Elements whose content is not markup and is never shown as text.
RAW_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
# Elements without content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that define the layout regions of a page.
LAYOUT_TAGS = frozenset("article main section div td center".split())
# Elements that never contain the article.
BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form menu dialog button select label svg template".split()
)
# Elements that begin and end a line.
BLOCK_TAGS = LAYOUT_TAGS | frozenset(
    "html body p br hr pre blockquote address ul ol li dl dt dd table caption tr th figure figcaption details summary "
    "h1 h2 h3 h4 h5 h6 fieldset nav aside header footer form menu dialog".split()
)
# Elements implicitly closed by the next element with the same tag. A paragraph is closed by any block element.
ITEM_TAGS = frozenset("li dt dd td th".split())
# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar "
    "header masthead banner footer foot contentinfo copyright legal disclaimer "
    "sidebar side aside complementary widget related recommended share sharing social "
    "notice alert cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login search "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "comment comments reply replies respond discussion".split()
)
# Words that identify a header as the article header, which contains the title.
ARTICLE_WORDS = frozenset("article post entry story".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Captions for ads and for trailing sections such as comments and related posts, in four languages.
ADVERT_CAPTION = re.compile(
    r"\W*(?:advert|advertisement|sponsored(?: content| links?)?|anzeige|werbung|publicité|publicidad)\W*",
    re.IGNORECASE,
)
AFTERWORD_CAPTION = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments|\d (?:comment|reply|replies|responses?)|leave a (?:comment|reply)"
    r"|kommentare|commentaires|comentarios|related (?:articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
MAX_CAPTION_CHARS = 40
# A container that starts with an ad caption or a title and has more prose than this also contains the article.
MAX_BLURB_CHARS = 300

# A comment, a declaration, or a tag with its slash, name and attributes. Each may run to the end of the page.
TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as "has-sidebar" describe the surrounding layout, not the element's own role.
MODIFIER_CLASS = re.compile(r"\b(?:has|no|with|without)[-_]\S+")
# A name with letters after digits, such as "1ad3f", is a build-tool hash with no semantic meaning.
GENERATED_NAME = re.compile("(?<![A-Za-z0-9])[A-Za-z]*[0-9]+[A-Za-z][A-Za-z0-9]*")
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
PAGE_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.IGNORECASE)
# Numeric character references far outside the Unicode range, which can exceed Python's integer parsing limit.
OVERSIZED_CHAR_REF = re.compile("&#[0-9]{64,};?")


@dataclass(eq=False)
class Element:
    """An HTML element, with the tag of the nearest ``block`` and totals aggregated over its subtree.

    ``caption_tag`` holds the caption's tag when the element is only a caption for its following siblings.
    ``furniture`` flags boilerplate, ``free_chars`` counts prose characters outside nested boilerplate, and ``box`` is
    the nearest layout element.
    """

    tag: str
    parent: Element | None = None
    names: str = ""
    furniture: bool = False
    in_link: bool = False
    in_code: bool = False
    in_article: bool = False
    in_content: bool = False
    block: str = ""
    prose_chars: int = 0
    free_chars: int = 0
    holds_content: bool = False
    is_whole_page: bool = False
    has_text: bool = False
    caption_tag: str = ""
    lines: int = 0
    box: Element | None = None
    region: Element | None = None


@dataclass(frozen=True)
class Line:
    """A block's text, link character count, tag and region, and whether it is the only line in its container."""

    text: str
    link_chars: int
    tag: str
    region: Element
    boxed: bool


def extract_text_lines(page: str) -> list[Line]:
    """Return non-empty text blocks in document order, excluding scripts, styles, hidden elements and boilerplate.

    Boilerplate is detected by tag, by class, id or role, or by a caption such as "Advertisement" or "12 comments".
    A line's region is its outermost article, or else the nearest layout element that contains multiple lines.
    """
    elements, fragments = _parse_html(page)
    _propagate_boilerplate_flags(elements)
    blocks = []
    content_fragments = (
        fragment for fragment in fragments if not fragment[1].furniture
    )
    for _, group in itertools.groupby(
        content_fragments, key=lambda fragment: fragment[0]
    ):
        parts = [fragment[1:] for fragment in group]
        if text := " ".join("".join(part for _, part in parts).split()):
            owner = next(element for element, part in parts if part.strip())
            _flag_boilerplate_caption(text, owner)
            blocks.append(
                (
                    text,
                    sum(
                        len(part.strip()) for element, part in parts if element.in_link
                    ),
                    owner,
                )
            )
    _propagate_caption_flags(elements)
    blocks = [
        (text, link_chars, owner)
        for text, link_chars, owner in blocks
        if not owner.furniture
    ]
    _assign_regions(elements, [owner for *_, owner in blocks])
    return [
        Line(text, link_chars, owner.block, owner.region, owner.box.lines == 1)
        for text, link_chars, owner in blocks
    ]


def extract_page_title(page: str) -> str:
    """Return the text of the title element, or an empty string if there is none."""
    title = PAGE_TITLE.search(page)
    return " ".join(_decode_entities(title[1]).split()) if title else ""


def _decode_entities(text: str) -> str:
    return html.unescape(OVERSIZED_CHAR_REF.sub("�", text))


def _tokenize(page: str) -> Iterator[tuple[str, str]]:
    """Yield ("", text) for text, (tag, attributes) for start tags and ("/" + tag, "") for end tags."""
    pos = 0
    while token := TOKEN.search(page, pos):
        yield "", page[pos : token.start()]
        pos, tag = token.end(), (token[2] or "").lower()
        if tag in RAW_TAGS and not token[1]:
            end_tag = re.compile(rf"</{tag}\b", re.IGNORECASE).search(page, pos)
            pos = end_tag.start() if end_tag else len(page)
        elif tag:
            yield token[1] + tag, token[3]
    yield "", page[pos:]


def _parse_html(page: str) -> tuple[list[Element], list[tuple[int, Element, str]]]:
    """Return all elements, parents first, and the text fragments as (block index, element, text)."""
    current, block_index, open_tags = Element(""), 0, Counter()
    elements, fragments = [current], []

    def close_tag(name: str) -> None:
        nonlocal current
        target_depth = max(open_tags[name] - 1, 0)
        while open_tags[name] > target_depth:
            open_tags[current.tag] -= 1
            current = current.parent

    for tag, content in _tokenize(page):
        name = tag.lstrip("/")
        block_index += name in BLOCK_TAGS
        if not tag and content:
            fragments.append((block_index, current, _decode_entities(content)))
            current.prose_chars += 0 if current.in_link else len(content.strip())
            current.free_chars = current.prose_chars
        elif tag != name:
            close_tag(name)
        elif (
            tag
            and tag not in VOID_TAGS
            and not (tag == "svg" and content.endswith("/"))
        ):
            if tag in BLOCK_TAGS and (
                current.block == "p" or (current.block == tag and tag in ITEM_TAGS)
            ):
                close_tag(current.block)
            current = _create_element(tag, content, current)
            open_tags[tag] += 1
            elements.append(current)
    return elements, fragments


def _create_element(tag: str, attribute_text: str, parent: Element) -> Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attribute_text)
    }
    words = (
        _name_words(attributes)
        if attributes and not parent.in_code and tag not in ("html", "body")
        else set()
    )
    boilerplate_markers = (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
    if parent.in_content or words & ARTICLE_WORDS:
        boilerplate_markers.discard("header")
    is_comment = tag == "article" and parent.in_article
    is_content = (
        attributes.get("role") in ("article", "main")
        or attributes.get("itemprop") == "articleBody"
    )
    return Element(
        tag,
        parent,
        attributes.get("class", ""),
        furniture=bool(boilerplate_markers) or is_comment or _is_hidden(attributes),
        in_link=(tag == "a" and "href" in attributes)
        or (parent.in_link and tag != "p"),
        in_code=parent.in_code or tag in ("pre", "code"),
        in_article=parent.in_article or tag == "article",
        in_content=parent.in_content or tag in ("article", "main") or is_content,
        block=tag if tag in BLOCK_TAGS else parent.block,
    )


def _name_words(attributes: dict[str, str]) -> set[str]:
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    return set(
        map(
            str.lower,
            NAME_WORD.findall(GENERATED_NAME.sub("", MODIFIER_CLASS.sub("", names))),
        )
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _propagate_boilerplate_flags(elements: list[Element]) -> None:
    """Propagate boilerplate flags to descendants, ignoring the flag on wrappers of the title and most of the prose."""
    root = elements[0]
    for element in reversed(elements[1:]):
        element.parent.prose_chars += element.prose_chars
        element.parent.free_chars += (
            element.free_chars if element.holds_content or not element.furniture else 0
        )
        element.parent.holds_content |= element.holds_content or element.tag in (
            "h1",
            "main",
        )
    content_threshold = max(root.free_chars / 2, MAX_BLURB_CHARS)
    for element in elements[1:]:
        has_most_prose = (
            2 * element.prose_chars > root.prose_chars
            or element.free_chars > content_threshold
        )
        is_wrapper = element.holds_content and has_most_prose
        element.furniture = element.parent.furniture or (
            element.furniture and not is_wrapper
        )


def _flag_boilerplate_caption(text: str, owner: Element) -> None:
    """If a line is a boilerplate caption, flag the elements that start with it, unless they contain the title."""
    ancestors = []
    while owner.parent and not owner.has_text:
        owner.has_text = True
        ancestors.append(owner)
        owner = owner.parent
    if (
        len(text) > MAX_CAPTION_CHARS
        or not ancestors
        or ancestors[0].block in ITEM_TAGS
    ):
        return
    containers = [element for element in ancestors if not element.holds_content]
    if ADVERT_CAPTION.fullmatch(text):
        containers = [
            element for element in containers if element.prose_chars <= MAX_BLURB_CHARS
        ]
    elif not AFTERWORD_CAPTION.fullmatch(text):
        return
    elif ancestors[0].block not in HEADING_TAGS or ancestors[0].in_link:
        # This may be a comment count above the article, so flag only the caption itself.
        containers = [
            element
            for element in containers
            if element.prose_chars <= MAX_CAPTION_CHARS
        ]
    elif containers and containers[-1].prose_chars <= len(text):
        containers[-1].caption_tag = ancestors[0].block
    for element in containers:
        element.furniture = True


def _propagate_caption_flags(elements: list[Element]) -> None:
    """Propagate flags to descendants, and from a caption to its siblings until a heading of equal or higher rank."""
    captions: dict[Element, str] = {}
    for element in elements[1:]:
        if element.caption_tag:
            captions[element.parent] = element.caption_tag
        elif element.tag in HEADING_TAGS and element.tag <= captions.get(
            element.parent, ""
        ):
            del captions[element.parent]
        is_under_caption = element.parent in captions and not (
            element.holds_content or element.tag == "main"
        )
        element.furniture |= element.parent.furniture or is_under_caption


def _assign_regions(elements: list[Element], line_owners: list[Element]) -> None:
    for owner in line_owners:
        owner.lines += 1
    for element in reversed(elements[1:]):
        element.parent.lines += element.lines
    root = elements[0]
    root.region, root.box, root.is_whole_page = root, root, True
    for element in elements[1:]:
        element.box = element if element.tag in LAYOUT_TAGS else element.parent.box
        element.is_whole_page = (
            element.prose_chars == root.prose_chars and not element.in_content
        )
        parent_region = element.parent.region
        starts_region = element.tag == "article" or (
            element.tag in LAYOUT_TAGS and element.lines > 1
        )
        element.region = (
            element
            if starts_region and parent_region.tag != "article"
            else parent_region
        )
