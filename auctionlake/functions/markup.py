"""HTML parsers for captured pages. This is the only per-row Python in the library.

Spark's XPath functions reject ordinary HTML, and `html.parser` is several times slower than splitting
a page at its tags with a single regex. These parsers never raise, whatever the input. The module
imports nothing from this package, so it can be serialised to executors with the function that uses it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from html import unescape
from html.entities import html5

# Maps each output field to its label on a government detail page.
DETAIL_LABELS = {
    "organisation_chain": "Organisation Chain",
    "auction_id": "Auction ID",
    "emd_amount": "EMD Amount in ₹",
    "starting_price": "Starting Price in ₹",
    "submission_start_date": "Submission Start Date",
    "submission_end_date": "Submission End Date",
    "auction_start_date": "Auction Start Date",
    "product_category": "Product Category",
}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_MARKUP = re.compile(
    r"""< (?: (?i: script (?=[\s/>]) .*? (?: </script\b[^>]*> | \Z ) )
            | (?i: style (?=[\s/>]) .*? (?: </style\b[^>]*> | \Z ) )
            | (/?[A-Za-z][^\s/>]*) (?: > | ( (?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )* ) >? )
            | !-- .*? (?: --> | \Z )
            | [!?] [^>]* >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_UNQUOTED_VALUE_AT_END = re.compile(r"""=\s*[^\s"']*\Z""", re.ASCII)
_ENTITY_IN_ATTRIBUTE = re.compile(r"&(#?[A-Za-z0-9]+[;=]?)")
_LONG_DECIMAL_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Unicode whitespace. Excludes the four separator control characters that Python counts but Unicode does not.
WHITESPACE_CHARS = "".join(
    filter(str.isspace, map(chr, [*range(0x1C), *range(0x20, 0x3001)]))
)
_WHITESPACE_RUN = re.compile(f"[{WHITESPACE_CHARS}]+")


class Page:
    """An HTML page stored as parallel lists with one entry per tag. An element is the index of its opening tag.

    `texts` holds the text after each tag, and `ends` the index of the tag that closes each element.
    An unclosed element ends with its parent. Comments and scripts are stored as unnamed tags.
    """

    def __init__(self, html: str | None):
        tokens = _MARKUP.split(html or "")
        self.tags = tags = [tag and tag.lower() for tag in tokens[1::3]]
        self.attributes = attributes = tokens[2::3]
        self.texts = [
            _decode_entities(text) if "&" in text else text for text in tokens[3::3]
        ]
        self.ends = ends = [None] * len(tags)
        self.parents = parents = [None] * len(tags)
        current, open_counts = -1, {}
        for index, tag in enumerate(tags):
            if tag is None:
                continue
            if tag[0] != "/":
                parents[index] = current
                if tag in _VOID_TAGS or (
                    attributes[index] and _is_self_closing(attributes[index])
                ):
                    ends[index] = index
                else:
                    ends[index], current = len(tags), index
                    open_counts[tag] = open_counts.get(tag, 0) + 1
                continue
            name, closed_tag = tag[1:], None
            while closed_tag != name and open_counts.get(name):
                closed_tag, ends[current], current = (
                    tags[current],
                    index,
                    parents[current],
                )
                open_counts[closed_tag] -= 1

    def inside(self, element: int | None) -> range:
        return (
            range(len(self.tags))
            if element is None
            else range(element + 1, self.ends[element])
        )

    def elements(self, *names: str, within: int | None = None) -> list[int]:
        tags = self.tags
        return [index for index in self.inside(within) if tags[index] in names]

    def of_class(self, name: str, within: int | None = None) -> Iterator[int]:
        for index in self.inside(within):
            raw_attrs = self.attributes[index]
            if (
                raw_attrs
                and (name in raw_attrs or "&" in raw_attrs)
                and name in self.attribute(index, "class").split()
            ):
                yield index

    def attribute(
        self, element: int, name: str, default: str | None = ""
    ) -> str | None:
        if self.attributes[element] and self.ends[element] is not None:
            for attr_name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
                self.attributes[element]
            ):
                if attr_name.lower() == name:
                    return _ENTITY_IN_ATTRIBUTE.sub(
                        _decode_attribute_entity,
                        double_quoted or single_quoted or unquoted,
                    )
        return default

    def children(self, element: int) -> Iterator[int | str]:
        index, end = element, self.ends[element]
        while index < end:
            if self.texts[index]:
                yield self.texts[index]
            index += 1
            if index < end and self.ends[index] is not None:
                yield index
                index = self.ends[index]

    def later_siblings(
        self, elements: list[int], candidates: Iterable[int]
    ) -> Iterator[int]:
        """Return the candidates that are following siblings of any of `elements`."""
        first_by_parent = {
            self.parents[element]: element for element in reversed(elements)
        }
        return (
            index
            for index in candidates
            if index > first_by_parent.get(self.parents[index], index)
        )

    def first_text(self, element: int) -> str:
        for child in self.children(element):
            if isinstance(child, str):
                return child
        return ""

    def only_text(self, node: int | str) -> str:
        """Return an element's sole text node, descending through single-child elements; otherwise an empty string."""
        while not isinstance(node, str):
            children = list(self.children(node))
            node = children[0] if len(children) == 1 else ""
        return node

    def cell_text(self, element: int) -> str:
        texts = self.texts[element : self.ends[element]]
        return (
            texts[0].strip(WHITESPACE_CHARS)
            if len(texts) == 1
            else "".join([text.strip(WHITESPACE_CHARS) for text in texts])
        )

    def shown_text(self, element: int) -> str:
        return _WHITESPACE_RUN.sub(
            " ", "".join(self.texts[element : self.ends[element]])
        ).strip(" ")


def read_lot_page(html: str | None) -> dict:
    """Parse a `bank_e` page into `grid` (the first table's cells, or null if there is no table) and `has_next`."""
    page = Page(html)

    def parse_table(table: int) -> list[list[str]]:
        rows = (
            page.elements("td", "th", within=row)
            for row in page.elements("tr", within=table)
        )
        return [[page.cell_text(cell) for cell in cells] for cells in rows if cells]

    next_links = (
        link for link in page.elements("a") if "Next" in page.first_text(link)
    )
    is_enabled = _read_first(
        next_links, lambda link: "disabled" not in page.attribute(link, "class").lower()
    )
    return {
        "grid": _read_first(page.elements("table"), parse_table),
        "has_next": bool(is_enabled),
    }


def read_card_page(html: str | None) -> dict:
    """Parse an `albion` page into `cards` and `has_next`. A card field is null if its element is missing."""
    page = Page(html)

    def parse_card(card: int) -> dict[str, str | None]:
        paragraphs = {
            paragraph: page.first_text(paragraph)
            for paragraph in page.elements("p", within=card)
        }

        def find_after_label(label: str, candidates: Iterable[int]) -> Iterator[int]:
            return page.later_siblings(
                [index for index, text in paragraphs.items() if label in text],
                candidates,
            )

        elements_by_field = {
            "auction_id": find_after_label("Auction ID", paragraphs),
            "heading": page.elements("h2", within=card),
            "property_location": page.of_class("property-location", card),
            "bank_name": find_after_label(
                "Bank Name", page.elements("div", within=card)
            ),
            "reserve_price": page.of_class("reserve_price", card),
            "auction_date": find_after_label("Auction Date", paragraphs),
        }
        return {
            name: _read_first(elements, page.shown_text)
            for name, elements in elements_by_field.items()
        }

    next_elements = (
        index
        for pager in page.of_class("pagination")
        for index in page.of_class("next", pager)
    )
    next_links = (index for index in next_elements if page.tags[index] == "a")
    is_enabled = _read_first(
        next_links, lambda link: "disabled" not in page.attribute(link, "class")
    )
    return {
        "cards": [parse_card(card) for card in page.of_class("property-card")],
        "has_next": bool(is_enabled),
    }


def read_link_page(html: str | None) -> dict:
    """Parse a `web3` list page into unresolved `hrefs` (null for a link without one) and `has_next`."""
    page = Page(html)
    ids = {
        index: page.attribute(index, "id")
        for index, raw_attrs in enumerate(page.attributes)
        if raw_attrs
    }
    links = (
        index
        for index, element_id in ids.items()
        if page.tags[index] == "a" and element_id.startswith("view_")
    )
    return {
        "hrefs": [page.attribute(link, "href", None) for link in links],
        "has_next": "linkFwd" in ids.values(),
    }


def read_detail_page(html: str | None) -> dict[str, str]:
    """Parse a `web3` detail page, reading each field from the cell after the first cell that contains its label."""
    page = Page(html)
    cells = page.elements("td")
    cell_texts = [page.only_text(cell) for cell in cells]

    def find_value(label: str) -> str:
        for i, cell_text in enumerate(cell_texts):
            if label in cell_text:
                return (
                    _read_first(
                        page.later_siblings([cells[i]], cells[i + 1 :]), page.cell_text
                    )
                    or ""
                )
        return ""

    return {name: find_value(label) for name, label in DETAIL_LABELS.items()}


def _is_self_closing(attributes: str) -> bool:
    return attributes[-1] == "/" and not _UNQUOTED_VALUE_AT_END.search(attributes)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating overlong decimal references that could exceed Python's integer digit limit."""
    return unescape(_LONG_DECIMAL_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


def _decode_attribute_entity(found: re.Match) -> str:
    """Decode an attribute entity, unless its name is only a prefix or precedes `=`, as in `?id=7&notice=3&copy=1`."""
    return (
        _decode_entities(found[0])
        if found[1][0] == "#" or found[1] in html5
        else found[0]
    )


def _read_first(elements: Iterable[int], read_fn: Callable):
    return next(map(read_fn, elements), None)
