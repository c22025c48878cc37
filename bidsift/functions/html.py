"""A small HTML tree for the extraction tasks.

Stored pages are raw markup, so cells and rows are often left open.  The
tree builder follows the browser rules that matter for tender pages: void
elements, implied closing of ``p``, ``li``, ``td``/``th`` and ``tr``, end tags
that cannot cross a table cell or block, decoded entities, and no text from
scripts, styles or comments.  It runs inside Spark tasks, one page at a time;
everything after the tree (picking tables, pairing labels, matching vendors)
is done with Spark expressions.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# Elements that never have content.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
# Elements whose content is not document text.
NO_TEXT = frozenset(["script", "style"])
# Start tags that close an open <p>.
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset "
        "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li listing main "
        "menu nav ol p pre section summary table ul dd dt"
    ).split()
)
# Elements an implied or explicit close never crosses.
TABLE_SCOPE = frozenset(["table", "html", "template"])
BLOCK_SCOPE = frozenset(["td", "th", "caption", "table", "html", "template", "button"])
# Block-level elements that stop a stray inline end tag.
SPECIAL = CLOSES_P | frozenset(
    "body html td th tr table tbody thead tfoot caption colgroup select button".split()
)
CELL_SCOPE = TABLE_SCOPE | {"tr"}
LIST_SCOPE = BLOCK_SCOPE | {"ul", "ol"}
DEFINITION_SCOPE = BLOCK_SCOPE | {"dl"}
OPTION_SCOPE = BLOCK_SCOPE | {"select"}
WHOLE_PAGE_SCOPE = frozenset(["html", "template"])

# Plain markup: text, tags whose attributes are all quoted, a doctype, simple comments.
_ATTRIBUTE = r"""[ \t\n]+([a-z][a-z0-9-]*)=(?:'([^']*)'|"([^"]*)")"""
_PLAIN = re.compile(
    r"(([^<]+)|</([a-z][a-z0-9]*)>|<([a-z][a-z0-9]*)((?:"
    + re.sub(r"\((?!\?)", "(?:", _ATTRIBUTE)
    + r")*)>|(<!--[^<>-]*-->)|<!(?:doctype|DOCTYPE) [a-z]+>)"
)
_ATTRIBUTES = re.compile(_ATTRIBUTE)
# Elements in which markup can be text, so they are only plain without any.
MAY_HOLD_MARKUP = NO_TEXT | frozenset("title textarea iframe noembed noframes noscript xmp plaintext".split())


class Element:
    """A node that knows its children only, so that a tree is freed as soon as it is dropped."""

    __slots__ = ("tag", "attrs", "children", "classes")

    def __init__(self, tag: str | None, attrs: dict[str, str], classes: frozenset[str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.classes = classes

    def elements(self):
        """Descendant elements in document order."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            el = stack.pop()
            yield el
            stack += [c for c in reversed(el.children) if isinstance(c, Element)]

    def strings(self):
        """Descendant text nodes in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            else:
                stack.extend(reversed(node.children))

    def text(self, sep: str = "") -> str:
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[0]
        return sep.join(self.strings())


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element(None, {}, frozenset())
        self.stack: list[Element] = [self.root]
        self.open_tags: list[str | None] = [None]  # of the elements in the stack
        self.raw_depth = 0
        self.after_comment = False

    @property
    def current(self) -> Element:
        return self.stack[-1]

    def _close_from(self, i: int) -> None:
        del self.stack[i:], self.open_tags[i:]

    def _close_to(self, tag: str, boundary: frozenset[str]) -> bool:
        if self.open_tags[-1] == tag:
            self._close_from(-1)
            return True
        if tag not in self.open_tags:
            return False
        for i in range(len(self.stack) - 1, 0, -1):
            name = self.open_tags[i]
            if name == tag:
                self._close_from(i)
                return True
            if name in boundary:
                return False
        return False

    def handle_starttag(self, tag, attrs):
        values = {k: (v if v is not None else "") for k, v in attrs}
        self.open(tag, values, frozenset(values.get("class", "").split()))

    def open(self, tag: str, attrs: dict[str, str], classes: frozenset[str]) -> None:
        if self.raw_depth:
            return
        if tag in CLOSES_P:
            self._close_to("p", BLOCK_SCOPE)
        if tag in ("td", "th"):
            if not self._close_to("td", CELL_SCOPE):
                self._close_to("th", CELL_SCOPE)
        elif tag == "tr":
            for open_tag in ("td", "th", "tr"):
                self._close_to(open_tag, TABLE_SCOPE)
        elif tag == "li":
            self._close_to("li", LIST_SCOPE)
        elif tag in ("dd", "dt"):
            if not self._close_to("dd", DEFINITION_SCOPE):
                self._close_to("dt", DEFINITION_SCOPE)
        elif tag == "option":
            self._close_to("option", OPTION_SCOPE)
        el = Element(tag, attrs, classes)
        self.current.children.append(el)
        if tag not in VOID:
            self.stack.append(el)
            self.open_tags.append(tag)
            if tag in NO_TEXT:
                self.raw_depth = 1

    def handle_startendtag(self, tag, attrs):
        # As in a browser, a trailing slash does not close an ordinary element;
        # a self-closed script or style holds nothing.
        self.handle_starttag(tag, attrs)
        if tag in NO_TEXT and self.current.tag == tag:
            self._close_from(-1)
            self.raw_depth = 0

    def handle_endtag(self, tag):
        if self.raw_depth:
            if self.current.tag == tag:
                self._close_from(-1)
                self.raw_depth = 0
            return
        if tag in ("body", "html") or tag in VOID:
            return
        if tag in ("td", "th", "tr", "tbody", "thead", "tfoot", "caption"):
            self._close_to(tag, TABLE_SCOPE)
        elif tag == "table":
            self._close_to(tag, WHOLE_PAGE_SCOPE)
        elif tag in SPECIAL:
            self._close_to(tag, BLOCK_SCOPE)
        else:
            self._close_to(tag, SPECIAL)

    def handle_data(self, data):
        """Text pieces in a row are one node; a comment between them keeps them apart."""
        if self.raw_depth or not data:
            return
        siblings = self.current.children
        if siblings and isinstance(siblings[-1], str) and not self.after_comment:
            siblings[-1] += data
        else:
            siblings.append(data)
        self.after_comment = False

    def handle_comment(self, data):
        self.after_comment = True

    def parse_marked_section(self, i, report=1):
        """Declarations such as ``<![foo[x]]>`` count as comments up to the next ``>``."""
        return self.parse_bogus_comment(i, report)


def _parse_plain(html: str) -> Element | None:
    """The tree of a page that is plain markup throughout, None for any other page.

    It is the tree that ``HTMLParser`` gives, which takes several times as long.
    """
    builder, at, seen = _TreeBuilder(), 0, {"": ({}, frozenset())}
    start, end, data = builder.open, builder.handle_endtag, builder.handle_data
    for token, text, end_tag, tag, attributes, comment in _PLAIN.findall(html):
        at += len(token)
        if text:
            data(unescape(text) if "&" in text else text)
        elif end_tag:
            end(end_tag)
        elif tag:
            if tag in MAY_HOLD_MARKUP and not html.startswith(f"</{tag}>", html.find("<", at)):
                return None
            if attributes not in seen:
                values = {k: unescape(a or b) for k, a, b in _ATTRIBUTES.findall(attributes)}
                seen[attributes] = values, frozenset(values.get("class", "").split())
            start(tag, *seen[attributes])
        elif comment:
            builder.after_comment = True
    return builder.root if at == len(html) else None  # shorter tokens in all: some markup is not plain


def parse(html: str) -> Element:
    """Parse markup into a tree whose root is a nameless document element."""
    root = _parse_plain(html or "")
    if root is None:
        builder = _TreeBuilder()
        builder.feed(html)
        builder.close()
        root = builder.root
    return root


def collapse(text: str | None) -> str:
    """White-space runs to one space, ends trimmed (Python's notion of white space)."""
    return " ".join(text.split()) if text else ""


# --- listing cards -----------------------------------------------------------

# Classes of the elements around each card field, outermost first, and the tag
# or class of the element that holds it.
CARD_FIELDS = {
    "bid_no": (("bid_no",), "a", None),
    "items": (("card-body", "col-md-4"), None, "row"),
    "buyer": (("card-body", "col-md-5"), None, "row"),
    "end_date": (("col-md-3",), None, "end_date"),
}
OUTER_CLASSES = frozenset(name for outer, _, _ in CARD_FIELDS.values() for name in outer)
# Result links contain one of these in their href.
RESULT_LINK_MARKERS = ("getBidResultView", "getSinglePacketResultView")


def _inside_classes(inside: tuple[int, ...], classes: frozenset[str]) -> tuple[int, ...]:
    return tuple(
        depth + (depth < len(outer) and outer[depth] in classes)
        for depth, (outer, _, _) in zip(inside, CARD_FIELDS.values())
    )


def _fields_at(inside: tuple[int, ...]) -> list[tuple[str, str | None, str | None]]:
    """Name, tag and class of the card fields whose outer classes all enclose an element."""
    fields = zip(inside, CARD_FIELDS.items())
    return [(name, tag, own_class) for depth, (name, (outer, tag, own_class)) in fields if depth == len(outer)]


def _walk(top: Element, inside: tuple[int, ...]):
    """Descendants of ``top`` with, per card field, how many of its outer classes enclose them."""
    waiting = [(top, inside)]
    while waiting:
        element, inside = waiting.pop()
        if element is not top:
            yield element, inside
        within = _inside_classes(inside, element.classes) if element.classes & OUTER_CLASSES else inside
        waiting += [(child, within) for child in reversed(element.children) if isinstance(child, Element)]


def _card_parts(card: Element, inside: tuple[int, ...]) -> tuple[dict[str, list[Element]], str | None]:
    """The elements of each card field in document order, and the first result link."""
    parts: dict[str, list[Element]] = {name: [] for name in CARD_FIELDS}
    link, fields = None, {}
    for element, depths in _walk(card, inside):
        if depths not in fields:
            fields[depths] = _fields_at(depths)
        for name, tag, own_class in fields[depths]:
            if element.tag == tag if tag else own_class in element.classes:
                parts[name].append(element)
        href = element.attrs.get("href", "") if element.tag == "a" else ""
        if link is None and any(marker in href for marker in RESULT_LINK_MARKERS):
            link = href
    return parts, link


def _without_label(row: Element, label: str) -> str:
    return collapse(collapse(row.text()).replace(label, ""))


def _items(row: Element) -> str:
    """The full item list of a link's ``data-content``, else the row's own text."""
    full = (e.attrs["data-content"] for e in row.elements() if e.tag == "a" and "data-content" in e.attrs)
    text = next(full, None)
    return _without_label(row, "Items:") if text is None else collapse(text)


def listing_cards(html: str, base_url: str) -> list[tuple]:
    """One tuple per ``.card``: (card_pos, bid_id, item_category, buyer_name,
    quantity, bid_value, award_date, result_page_url); missing values are ''."""
    cards = []
    for element, inside in _walk(parse(html), (0,) * len(CARD_FIELDS)):
        if "card" in element.classes:
            parts, link = _card_parts(element, inside)
            first = {name: collapse(found[0].text()) if found else "" for name, found in parts.items()}
            rows, buyers = parts["items"], parts["buyer"]
            cards.append((
                len(cards) + 1,
                first["bid_no"],
                _items(rows[0]) if rows else "",
                collapse(buyers[1].text(" ")) if len(buyers) > 1 else "",
                _without_label(rows[1], "Quantity:") if len(rows) > 1 else "",
                "",
                first["end_date"],
                "" if link is None else base_url + link,
            ))
    return cards


# --- result pages ---------------------------------------------------------------

BUYER_HEADING = "Buyer Details"
# The section must hold both of these texts.
BUYER_SECTION_MARKERS = ("Name:", "Ministry:")


class PageText:
    """The joined text of a page and the stretch of it that each node covers."""

    def __init__(self, root: Element):
        self.nodes: list[tuple[int, int]] = []
        self.elements: list[tuple[str | None, int, int]] = []  # as they close: inner ones first
        pieces, at, open_elements = [], 0, [(root.tag, 0, iter(root.children))]
        while open_elements:
            tag, start, children = open_elements[-1]
            for node in children:
                if isinstance(node, str):
                    pieces.append(node)
                    self.nodes.append((at, at := at + len(node)))
                else:
                    open_elements.append((node.tag, at, iter(node.children)))
                    break
            else:
                self.elements.append((tag, start, at))
                open_elements.pop()
        self.text = "".join(pieces)


def _buyer_tokens(root: Element) -> list[str]:
    """Text nodes of the smallest element, below the body, around the heading and both markers."""
    page = PageText(root)
    headed = [(a, b) for a, b in page.nodes if page.text.find(BUYER_HEADING, a, b) >= 0]
    if not headed:
        return []
    first, last = headed[0]
    around = [(tag, a, b) for tag, a, b in page.elements if a <= first and last <= b]
    outside = next(i for i, (tag, _, _) in enumerate(around) if tag in ("body", "html", None))
    for _, start, end in around[:outside]:
        if all(page.text.find(marker, start, end) >= 0 for marker in BUYER_SECTION_MARKERS):
            tokens = (page.text[a:b].strip() for a, b in page.nodes if start <= a and b <= end)
            return [token for token in tokens if token]
    return []


def _cells(row: Element) -> list[Element]:
    return [el for el in row.elements() if el.tag in ("td", "th")]


def _tables(root: Element) -> list[dict]:
    tables = []
    for table in root.elements():
        if table.tag != "table":
            continue
        rows = [el for el in table.elements() if el.tag == "tr"]
        headers = [collapse(c.text()).lower() for c in _cells(rows[0])] if rows else []
        data = []
        for row in rows[1:]:
            cells = _cells(row)
            if cells:
                data.append([c.text().strip() for c in cells])
        tables.append({"headers": headers, "rows": data})
    return tables


def result_page(html: str) -> tuple[list[str], list[dict]]:
    """The buyer section's text tokens and every table's headers and data rows."""
    root = parse(html)
    return _buyer_tokens(root), _tables(root)
