"""Parse a web page into a tree of block elements and a list of text blocks.

Inline markup is stripped. Repeated siblings, such as an article's paragraphs or records with the same class, are merged
into one node, so pages from the same template have the same small tree regardless of their length.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby

# Block elements for prose and for page layout. All other elements are treated as inline.
PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address caption tr".split()
)
LAYOUT_TAGS = set(
    "div section article main header footer nav aside form fieldset table thead tbody tfoot td th"
    " center details summary dialog menu hgroup".split()
)
# Start tag -> (open elements it implicitly closes, elements that bound the scope of that rule).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# End tag patterns for elements whose content is not rendered as page text.
HIDDEN_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE)
    for tag in "script style title noscript template textarea select button iframe svg".split()
}
MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/<>]*)(?=[\s/>])((?:=\s*"[^"]*"|=\s*'[^']*'|[^<>=]|=(?!\s*["']))*)>"""
    r"|<!--.*?(?:-->|\Z)|<[!?/a-zA-Z][^<>]*(?:>|\Z)",
    re.DOTALL,
)
NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
NAME_PATTERN = re.compile(r"[a-z][a-z_-]*")

# Siblings without a class, id or role are distinguished by position. Those with matching subtrees are merged only in
# long lists, and only when they are at least this many positions from both ends.
LIST_MARGIN = 24

# (label, parent index) for each node. Parents precede their children, and the root is node 0.
Shape = list[tuple[str, int]]


@dataclass
class Page:
    """A parsed page. Labels are a tag plus class, id and role names. ``blocks`` holds (node, text) in page order."""

    shape: Shape = field(default_factory=lambda: [("body", -1)])
    instances: Counter = field(default_factory=lambda: Counter([0]))
    link_chars: Counter = field(default_factory=Counter)
    blocks: list[tuple[int, str]] = field(default_factory=list)


def get_tag(label: str) -> str:
    return label.partition(" ")[0]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, ignoring unmatched end tags and inferring missing ones."""
    builder, position = _PageBuilder(), 0
    while match := MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            builder.end(tag) if closing else builder.start(tag, attributes)
        elif tag == "a":
            builder.in_link = not closing
        elif tag == "br":
            builder.text(" ")
        elif tag == "hr":
            builder.end_block()
        elif (
            tag in HIDDEN_TAG_END_PATTERNS
            and not closing
            and not attributes.endswith("/")
        ):
            end_match = HIDDEN_TAG_END_PATTERNS[tag].search(html, position)
            position = end_match.end() if end_match else len(html)
    builder.text(html[position:])
    builder.end_block()
    return _merge_repeated_siblings(builder.page)


def _merge_repeated_siblings(raw_page: Page) -> Page:
    """Convert a page with one node per element into a page where repeated siblings share a node."""
    page = Page()
    positions = _assign_sibling_positions(raw_page.shape)
    element_to_node = [0]
    node_ids = {}
    for element, (label, parent) in enumerate(raw_page.shape[1:], 1):
        node = node_ids.setdefault(
            (element_to_node[parent], label, positions.get(element)), len(page.shape)
        )
        if node == len(page.shape):
            page.shape.append((label, element_to_node[parent]))
        page.instances[node] += 1
        element_to_node.append(node)
    for element, n_chars in raw_page.link_chars.items():
        page.link_chars[element_to_node[element]] += n_chars
    page.blocks = [
        (element_to_node[element], text) for element, text in raw_page.blocks
    ]
    return page


def _assign_sibling_positions(elements: Shape) -> dict[int, int]:
    """Assign each unnamed layout element a position among its same-tag siblings. Equal positions share a node."""
    sibling_groups, positions, type_ids = defaultdict(list), {}, None
    for element, (label, parent) in enumerate(elements):
        if label in LAYOUT_TAGS and label != "section":
            sibling_groups[label, parent].append(element)
    for siblings in sibling_groups.values():
        representatives, group_positions = {}, {}
        if len(siblings) > 2 * LIST_MARGIN:
            type_ids = type_ids or _assign_subtree_type_ids(elements)
            type_counts = Counter(type_ids[sibling] for sibling in siblings)
            list_items = {
                sibling
                for sibling in siblings
                if type_counts[type_ids[sibling]] > LIST_MARGIN
            }
            for is_list, run in groupby(siblings, list_items.__contains__):
                first_by_type = {}
                for sibling in list(run)[LIST_MARGIN:-LIST_MARGIN] if is_list else []:
                    representatives[sibling] = first_by_type.setdefault(
                        type_ids[sibling], sibling
                    )
        for sibling in siblings:
            positions[sibling] = group_positions.setdefault(
                representatives.get(sibling, sibling), len(group_positions)
            )
    return positions


def _assign_subtree_type_ids(elements: Shape) -> list[int]:
    """Assign each element a type id, shared by elements with the same label and the same set of child types."""
    type_ids = [0] * len(elements)
    child_types = defaultdict(set)
    id_by_signature = {}
    for element in range(len(elements) - 1, 0, -1):
        label, parent = elements[element]
        type_ids[element] = id_by_signature.setdefault(
            (label, frozenset(child_types.pop(element, ()))), len(id_by_signature)
        )
        child_types[parent].add(type_ids[element])
    return type_ids


class _PageBuilder:
    def __init__(self):
        self.page = Page()
        self.pieces = []
        self.in_link = False
        # Stack of open elements as (tag, node), and their stack depths by tag.
        self.open = [("body", 0)]
        self.depths = {}

    def text(self, raw_text: str) -> None:
        self.pieces.append(unescape(raw_text))
        if self.in_link:
            self.page.link_chars[self.open[-1][1]] += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.page.blocks.append((self.open[-1][1], text))
                self.in_link = False
            self.pieces = []

    def start(self, tag: str, attributes: str) -> None:
        self.end("p")
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags)) for tags in IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self.end(self.open[close_depth][0])
        names = (
            NAME_PATTERN.findall(
                " ".join(NAMING_ATTRIBUTE_PATTERN.findall(attributes)).lower()
            )
            if attributes
            else []
        )
        label = " ".join([tag, *sorted(set(names))])
        self.page.shape.append((label, self.open[-1][1]))
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, len(self.page.shape) - 1))

    def end(self, tag: str) -> None:
        self.end_block()
        if depth := self._depth(tag):
            while len(self.open) > depth:
                self.depths[self.open.pop()[0]].pop()

    def _depth(self, tag: str) -> int:
        return depths[-1] if (depths := self.depths.get(tag)) else 0
