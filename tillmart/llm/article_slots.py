"""Identify the slots of a page template that contain the article.

Comparing pages separates template from content, but comments, teasers and rotating ads also vary between pages.
They are distinguished from the article by the concentration of varying text, link density and markup hints.
"""

import re
from collections import Counter
from collections.abc import Iterable, Mapping

from tillmart.llm.dom import PROSE_TAGS, Page, Shape, get_tag

# Tags, roles and parts of class names and ids that indicate boilerplate.
BOILERPLATE_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(nav|navbar|navigation|menu|breadcrumb|pagination|header|masthead|banner|footer|contentinfo"
    r"|aside|sidebar|complementary|related|share|social|notice|cookie|consent|newsletter|subscribe|dialog|modal|popup"
    r"|ad|advert|advertisement|sponsor|sponsored|promo|form|search|comment|reply|replies)s?(?![a-z])"
)
MAX_LINK_DENSITY = 0.7
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Shorter blocks may be counters or dates, which should not change a page's content signature.
SENTENCE_CHARS = 25


def count_content_chars(page: Page) -> dict[int, int]:
    """Count the characters in each node, excluding link lists and nodes marked up as boilerplate."""
    shape, char_counts = page.shape, Counter()
    for node, text in page.blocks:
        char_counts[node] += len(text)
    tags = [get_tag(label) for label, _ in shape]
    subtree_chars = _compute_subtree_sums(shape, char_counts)
    title_counts = _compute_subtree_sums(
        shape, {node: tag == "h1" for node, tag in enumerate(tags)}
    )
    main_counts = _compute_subtree_sums(
        shape, {node: tag in ("article", "main") for node, tag in enumerate(tags)}
    )

    boilerplate_nodes = set()
    article_nodes = _find_nodes_in_articles(shape)
    for node, (label, parent) in enumerate(shape):
        # An element that wraps the whole article or its title is not boilerplate, regardless of its label.
        is_main = (
            main_counts[node]
            or node in article_nodes
            or (2 * subtree_chars[node] > subtree_chars[0] and "header" not in label)
        )
        if parent in boilerplate_nodes or (
            BOILERPLATE_PATTERN.search(label) and not (title_counts[node] and is_main)
        ):
            boilerplate_nodes.add(node)
    return {
        node: size
        for node, size in char_counts.items()
        if node not in boilerplate_nodes
        and (
            page.link_chars[node] <= MAX_LINK_DENSITY * size
            or tags[node] in ("h1", "p")
        )
    }


def compute_slot_weights(
    page: Page, content_chars: Mapping[int, int]
) -> dict[int, float]:
    """Normalize text length by container instance count, so that many short records do not outweigh one article."""
    containers = _find_nearest_containers(page.shape)
    return {
        node: size / page.instances[containers[node]]
        for node, size in content_chars.items()
    }


def get_signature_blocks(
    page: Page, weights: Mapping[int, float]
) -> list[tuple[int, str]]:
    """Return the blocks that identify near-duplicate pages, starting with the candidate article's longest block.

    That block is sufficient if the markup identifies it as article text. Otherwise it may be a site-wide notice, so
    the signature also includes the page's other sentence-length blocks and any blocks with a higher markup rank.
    """
    ranks = _rank_nodes_by_markup(page.shape)
    article_nodes = _find_nodes_in_articles(page.shape)
    body_nodes = filter_body_nodes(page.shape, weights)
    blocks = [block for block in page.blocks if block[0] in body_nodes]
    if not blocks:
        return page.blocks
    candidate_nodes = find_article_nodes(page.shape, weights)
    primary_node, _ = primary_block = max(
        blocks, key=lambda block: (block[0] in candidate_nodes, len(block[1]))
    )
    return [primary_block] + [
        (node, text)
        for node, text in blocks
        if ranks[primary_node] < 2
        and (node in article_nodes or primary_node not in article_nodes)
        and (ranks[node] > ranks[primary_node] or len(text) >= SENTENCE_CHARS)
    ]


def find_candidate_containers(
    shape: Shape, signature: list[tuple[int, str]]
) -> list[int]:
    """Return candidate article containers: those of the first signature block and of any with a higher markup rank."""
    containers = _find_nearest_containers(shape)
    ranks = _rank_nodes_by_markup(shape)
    primary_node = signature[0][0] if signature else 0
    return sorted(
        {
            containers[primary_node],
            *(
                containers[node]
                for node, _ in signature
                if ranks[node] > ranks[primary_node]
            ),
        }
    )


def filter_body_nodes(shape: Shape, nodes: Iterable[int]) -> set[int]:
    return {node for node in nodes if get_tag(shape[node][0]) not in HEADING_TAGS}


def find_top_container_nodes(shape: Shape, weights: Mapping[int, float]) -> list[int]:
    """Return the nodes of the highest-weighted container in descending weight order, ignoring headings."""
    containers = _find_nearest_containers(shape)
    body_nodes = sorted(filter_body_nodes(shape, weights))
    container_weights = Counter()
    for node in body_nodes:
        container_weights[containers[node]] += weights[node]
    top_container = max(container_weights, key=container_weights.get, default=None)
    return sorted(
        (node for node in body_nodes if containers[node] == top_container),
        key=weights.get,
        reverse=True,
    )


def find_article_prose_nodes(shape: Shape) -> set[int]:
    """Return plain prose nodes inside ``article`` elements. These never count as template, even if many pages share them."""
    return {
        node for node in _find_nodes_in_articles(shape) if shape[node][0] in PROSE_TAGS
    }


def find_article_nodes(
    shape: Shape,
    weights: Mapping[int, float],
    static_nodes: frozenset[int] = frozenset(),
) -> set[int]:
    """Return the article's subtree and title, located using the highest-weighted text outside ``static_nodes``."""
    dynamic_weights = {
        node: weight
        for node, weight in weights.items()
        if weight and node not in static_nodes
    }
    if not dynamic_weights:
        return set()
    containers = _find_nearest_containers(shape)
    article_nodes = _find_nodes_in_articles(shape)
    container_weights = Counter()
    titles = sorted(node for node in dynamic_weights if get_tag(shape[node][0]) == "h1")
    titles = [title for title in titles if title in article_nodes] or titles
    for node, weight in dynamic_weights.items():
        container_weights[containers[node]] += weight
    top_container = max(sorted(container_weights), key=container_weights.get)

    path = _get_ancestors(
        shape, titles[0] if titles and titles[0] in article_nodes else top_container
    )
    title_ancestors = set(_get_ancestors(shape, titles[0])) - {0} if titles else set()
    candidates = [node for node in path if get_tag(shape[node][0]) == "article"]
    candidates += [node for node in path[:2] if node in title_ancestors]
    is_fragment = get_tag(shape[top_container][0]) == "section" or (
        shape[top_container][0] == "div" and top_container in dynamic_weights
    )
    root = (
        candidates[0]
        if candidates
        else shape[top_container][1] if is_fragment else top_container
    )

    selected_nodes = {root, *titles[:1]}
    for node, (_, parent) in enumerate(shape):
        if parent in selected_nodes:
            selected_nodes.add(node)
    return selected_nodes


def _rank_nodes_by_markup(shape: Shape) -> list[int]:
    """Rank each node: 2 for plain prose in an ``article`` or a title's container, 1 for other plain prose, else 0."""
    containers = _find_nearest_containers(shape)
    article_containers = {
        containers[node]
        for node, (label, _) in enumerate(shape)
        if get_tag(label) in ("article", "h1")
    } - {0}
    return [
        1 + (containers[node] in article_containers) if label in PROSE_TAGS else 0
        for node, (label, _) in enumerate(shape)
    ]


def _get_ancestors(shape: Shape, node: int) -> list[int]:
    path = [node]
    while path[-1]:
        path.append(shape[path[-1]][1])
    return path


def _find_nearest_containers(shape: Shape) -> list[int]:
    """Return each node's nearest enclosing layout element, which may be the node itself."""
    containers = []
    for node, (label, parent) in enumerate(shape):
        containers.append(containers[parent] if get_tag(label) in PROSE_TAGS else node)
    return containers


def _find_nodes_in_articles(shape: Shape) -> set[int]:
    article_nodes = set()
    for node, (label, parent) in enumerate(shape):
        if parent in article_nodes or get_tag(label) == "article":
            article_nodes.add(node)
    return article_nodes


def _compute_subtree_sums(shape: Shape, values: Mapping[int, int]) -> list[int]:
    sums = [values.get(node, 0) for node in range(len(shape))]
    for node in range(len(shape) - 1, 0, -1):
        sums[shape[node][1]] += sums[node]
    return sums
