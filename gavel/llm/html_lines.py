"""Parse HTML into lines of visible text, each linked to its source element, without boilerplate."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that divide a page into regions, and those that only start a new line within one.
_REGION_TAGS = set(
    "article aside body center dialog div footer form header main nav td".split()
)
_BLOCK_TAGS = _REGION_TAGS | set(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head "
    "html li menu ol p pre section summary table tbody tfoot th thead tr ul".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements without an end tag, and those implicitly closed by a sibling with the same tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = set("dd dt li td th tr".split())
# Elements whose content is not rendered as page text.
_IGNORED_TAGS = set(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)
# Tags, and tokens in a class, id or role, that indicate boilerplate.
_NAME_ATTRIBUTES = ("class", "id", "role")
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe".split()
)
# Captions that identify a container as an advert, a comment section or related links.
_BOILERPLATE_CAPTION = re.compile(
    r"[\W\d]*(?:advertisement|sponsored(?: content| links)?|(?:reader )?comments"
    r"|leave a (?:comment|reply)|read more|related (?:articles|posts|stories)|share this)[\W\d]*",
    re.IGNORECASE,
)
# Tokens that may indicate a page layout wrapper, as in `content-sidebar-wrap`.
_LAYOUT_WORDS = set("content layout main page".split())
# Tokens that indicate part of the article rather than the site template, as in `entry-header`.
_ARTICLE_WORDS = set("article entry post story".split())
# Modifier classes such as `has-sidebar` or `comments-open` do not identify an element's role.
_DESCRIPTIVE_NAME = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|(?<!\S)comments?[-_](?:open|closed|enabled|disabled)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# A numeric character reference far outside Unicode, which the parser would try to convert to int.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
# Generic grouping elements that say nothing about their content.
_CONTAINER_TAGS = ("div", "section")
# Maximum length of a byline (author name and date).
_MAX_BYLINE_CHARS = 60


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. The counts and `holds_*` flags cover its entire subtree."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    unseen: bool = False
    furniture: bool = False
    may_frame: bool = False
    is_header: bool = False
    of_article: bool = False
    in_link: bool = False
    in_section: bool = False
    block_depth: int = 0
    first_line: int = 0
    lines: int = 0
    chars: int = 0
    link_lines: int = 0
    link_chars: int = 0
    holds_heading: bool = False
    holds_headline: bool = False
    holds_content: bool = False
    region: "Element | None" = None


class Line(NamedTuple):
    """A text block with its link character count and source element."""

    text: str
    link_chars: int
    element: Element

    @property
    def is_link(self) -> bool:
        """Whether links make up most of the text."""
        return 2 * self.link_chars > len(self.text)


def extract_visible_lines(html: str) -> list[Line]:
    """Return a page's text blocks in order, excluding boilerplate detected by name or structure."""
    parser = _Parser()
    parser.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_line()
    root, *elements = parser.elements
    for element in reversed(elements):
        element.holds_content |= element.tag == "article" and element.holds_headline
        element.parent.lines += element.lines
        element.parent.chars += element.chars
        element.parent.link_lines += element.link_lines
        element.parent.link_chars += element.link_chars
        element.parent.holds_heading |= element.holds_heading
        element.parent.holds_headline |= element.holds_headline
        element.parent.holds_content |= element.holds_content
    _assign_regions(root, elements)
    for box in (
        *_find_comment_threads(elements, parser.lines),
        *filter(_is_link_list, elements),
    ):
        box.furniture |= box.region.tag != "article" and not box.holds_headline
    for line_index, line in enumerate(parser.lines):
        if not line.element.holds_headline and _BOILERPLATE_CAPTION.fullmatch(
            line.text
        ):
            _mark_captioned_boilerplate(line, line_index)
    prose_regions = {
        line.element.region for line in parser.lines if line.element.tag == "p"
    }
    for element in elements:
        parent_region = element.parent.region
        # Treat articles nested in an article that has its own paragraphs as comments.
        is_flagged = element.furniture or (
            element.tag == parent_region.tag == "article"
            and parent_region in prose_regions
        )
        element.furniture = element.parent.furniture or (
            is_flagged and not _is_content(element, root)
        )
    return [line for line in parser.lines if not line.element.furniture]


def _assign_regions(root: Element, elements: Sequence[Element]) -> None:
    """Set each element's region. Data cells and classless paragraph `div`s inherit the parent's."""
    chars_by_parent_tag = Counter()
    for element in elements:
        if element.lines == 1:
            chars_by_parent_tag[element.parent, element.tag] += element.chars
    root.region = root
    for element in elements:
        parent = element.parent
        parent_region = element.parent.region
        is_plain_div = element.tag == "div" and not element.classes
        is_paragraph = (
            is_plain_div
            and chars_by_parent_tag[parent, "div"] > chars_by_parent_tag[parent, "p"]
        )
        is_nested = parent_region.tag != "body" or element.in_section
        inherits_region = (
            (is_paragraph or element.tag == "td") and element.lines == 1 and is_nested
        )
        starts_region = (
            element.tag in _REGION_TAGS
            and parent_region.tag != "article"
            and not inherits_region
        )
        element.region = (
            element if starts_region or element.tag == "article" else parent_region
        )


def _find_comment_threads(
    elements: Sequence[Element], lines: Sequence[Line]
) -> Iterator[Element]:
    """Yield unlabelled comment sections: an optional caption followed by entries with bylines.

    They must follow prose. Entries directly below a heading or among paragraphs count as content.
    """
    entries_by_parent: dict[Element, list[Element]] = defaultdict(list)
    for element in elements:
        if element.lines > 1 and _is_byline(lines[element.first_line]):
            entries_by_parent[element.parent].append(element)
    prose_indices = (
        i
        for i, line in enumerate(lines)
        if len(line.text) - line.link_chars > _MAX_BYLINE_CHARS
    )
    first_prose_index = next(prose_indices, len(lines))
    paragraph_parents = {
        line.element.parent for line in lines if line.element.tag == "p"
    }
    for box, entries in entries_by_parent.items():
        has_repeated_structure = len(
            {(entry.tag, entry.lines) for entry in entries}
        ) < len(entries)
        max_lines = sum(entry.lines for entry in entries) + 1
        if (
            not has_repeated_structure
            or box.lines > max_lines
            or any(entry.holds_heading for entry in entries)
        ):
            continue
        while box.parent and box.parent.lines <= max_lines:
            box = box.parent
        is_candidate = box.first_line > first_prose_index and entries[0].tag in (
            *_CONTAINER_TAGS,
            "li",
        )
        if (
            is_candidate
            and box.tag in _CONTAINER_TAGS
            and box.parent not in paragraph_parents
        ):
            if lines[box.first_line - 1].element.tag not in HEADING_TAGS:
                yield box


def _is_byline(line: Line) -> bool:
    return len(line.text) <= _MAX_BYLINE_CHARS and not line.text.endswith(
        (".", "?", "!")
    )


def _is_link_list(box: Element) -> bool:
    """Return whether `box` is a list of links with at most two other lines, such as a caption."""
    has_list_structure = box.link_lines >= 3 and box.lines - box.link_lines <= 2
    return (
        box.tag in _CONTAINER_TAGS
        and has_list_structure
        and 2 * box.link_chars > box.chars
    )


def _mark_captioned_boilerplate(caption: Line, line_index: int) -> None:
    """Mark a caption as boilerplate, and its nearest larger container if that starts with it."""
    box = caption.element
    while box.parent and box.chars == len(caption.text):
        box.furniture, box = True, box.parent
    # The article's own container may start with an empty ad slot.
    has_title = box.holds_headline or (
        box.holds_heading and not caption.element.holds_heading
    )
    if box.first_line == line_index and box.tag in _CONTAINER_TAGS:
        box.furniture |= not (has_title or box.of_article)


def _is_content(element: Element, root: Element) -> bool:
    """Return whether an element flagged as boilerplate contains the article or its headline.

    Examples include a form wrapping the whole page, an unclosed menu and an article's header.
    """
    region_tag = element.parent.region.tag
    is_page_wrapper = 2 * element.chars > root.chars and (
        element.holds_headline or element.may_frame
    )
    is_article_header = element.is_header and (
        element.of_article or region_tag in ("article", "main")
    )
    return (
        is_page_wrapper
        or element.holds_content
        or (element.holds_headline and region_tag == "article")
        or (element.holds_heading and is_article_header)
    )


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body")]
        self.lines: list[Line] = []
        self._stack = self.elements.copy()
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_line()
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_line()
            if self._block().tag in ("p", "head"):
                self.handle_endtag(self._block().tag)
            if tag in _OPTIONAL_END_TAGS and self._block().tag == tag:
                self.handle_endtag(tag)
        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        in_code = self._depths["pre"] or self._depths["code"]
        tokens = (
            set()
            if in_code or tag in ("html", "body")
            else _extract_name_tokens(tag, attributes)
        )
        markers = (tokens & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
        is_boilerplate = bool(
            markers or _BOILERPLATE_CAPTION.fullmatch(attributes.get("aria-label", ""))
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        element = Element(
            tag,
            parent,
            classes=attributes.get("class", ""),
            unseen=parent.unseen
            or tag in _IGNORED_TAGS
            or is_hidden
            or (is_boilerplate and not is_block),
            furniture=is_boilerplate,
            may_frame=bool(tokens & _LAYOUT_WORDS)
            and tokens & _BOILERPLATE_WORDS == {"sidebar"},
            is_header=markers == {"header"},
            of_article=bool(tokens & _ARTICLE_WORDS),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_section=parent.in_section or tag == "section",
            block_depth=len(self._stack) if is_block else parent.block_depth,
            first_line=len(self.lines),
            holds_heading=tag in HEADING_TAGS,
            holds_headline=tag == "h1",
            holds_content=tag == "main",
        )
        self._depths[tag].append(len(self._stack))
        self._stack.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if tag in _BLOCK_TAGS:
            self.end_line()
        elif depth < self._stack[-1].block_depth and not self._stack[depth].unseen:
            return
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            if self._stack[-1].in_link:
                self._link_chars += len(data.strip())

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._block()
            line = Line(text, self._link_chars, block)
            block.lines += 1
            block.chars += len(text)
            block.link_lines += line.is_link
            block.link_chars += line.link_chars
            self.lines.append(line)
        self._pieces, self._link_chars = [], 0

    def _block(self) -> Element:
        return self._stack[self._stack[-1].block_depth]


def _extract_name_tokens(tag: str, attributes: dict[str, str]) -> set[str]:
    """Tokenise class, id and role. Headings skip id (repeats the text) and `header` (a synonym)."""
    keys, ignored_tokens = (
        (("class", "role"), {"header"})
        if tag in HEADING_TAGS
        else (_NAME_ATTRIBUTES, set())
    )
    names = " ".join(attributes[key] for key in keys if key in attributes)
    tokens = (
        re.findall("[A-Z]?[a-z]+|[A-Z]+", _DESCRIPTIVE_NAME.sub("", names))
        if names
        else ()
    )
    return {token.lower() for token in tokens} - ignored_tokens
