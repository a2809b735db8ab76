"""Simple tree matching (Yang, 1991): the maximum-weight mapping of two trees preserving parents and sibling order."""

import re

from tillmart.llm.dom import Shape, get_tag

UNMATCHED = -1
# Match weights. Nodes need equal tags to match, and score much higher if their names are also equal.
SAME_TAG, SAME_LABEL = 1, 4
MIN_SIMILARITY = 0.5


def align(shape: Shape, seed: Shape) -> list[int]:
    """Return the index of the matching ``seed`` node, or UNMATCHED, for each node of ``shape``.

    If the match weight is less than half the maximum possible for the smaller tree, the trees are assumed to come
    from different templates and every node is UNMATCHED.
    """
    if shape == seed:
        return list(range(len(shape)))
    children = _build_child_lists(shape)
    seed_children = _build_child_lists(seed)
    tags, seed_tags = ([get_tag(label) for label, _ in tree] for tree in (shape, seed))
    candidate_pairs = [(0, 0)]
    for node, seed_node in candidate_pairs:
        candidate_pairs += [
            (a, b)
            for a in children[node]
            for b in seed_children[seed_node]
            if tags[a] == seed_tags[b]
        ]

    weights, matched_children = {}, {}
    for node, seed_node in reversed(candidate_pairs):
        children_weight, matched_children[node, seed_node] = _match_siblings(
            children[node], seed_children[seed_node], weights
        )
        weights[node, seed_node] = children_weight + (
            SAME_LABEL if shape[node][0] == seed[seed_node][0] else SAME_TAG
        )

    partners = [UNMATCHED] * len(shape)
    matched_pairs = (
        [(0, 0)]
        if weights[0, 0] >= MIN_SIMILARITY * SAME_LABEL * min(len(shape), len(seed))
        else []
    )
    for node, seed_node in matched_pairs:
        partners[node] = seed_node
        matched_pairs += matched_children[node, seed_node]
    return partners


def has_counterpart(shape: Shape, seed: Shape, partners: list[int], node: int) -> bool:
    """Return whether a node and all its ancestors match seed nodes with the same label or a shared name token."""
    while node >= 0:
        if partners[node] == UNMATCHED:
            return False
        label = shape[node][0]
        seed_label = seed[partners[node]][0]
        if label != seed_label and _extract_name_tokens(label).isdisjoint(
            _extract_name_tokens(seed_label)
        ):
            return False
        node = shape[node][1]
    return True


def _extract_name_tokens(label: str) -> set[str]:
    return set(re.findall("[a-z]+", label.partition(" ")[2]))


def _build_child_lists(shape: Shape) -> list[list[int]]:
    children = [[] for _ in shape]
    for node, (_, parent) in enumerate(shape[1:], 1):
        children[parent].append(node)
    return children


def _match_siblings(
    left: list[int], right: list[int], weights: dict
) -> tuple[int, list[tuple[int, int]]]:
    """Return the weight and node pairs of the maximum-weight common subsequence of two sibling lists."""
    scores = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            scores[i + 1][j + 1] = max(
                scores[i][j + 1],
                scores[i + 1][j],
                scores[i][j] + weights.get((a, b), 0),
            )
    pairs, i, j = [], len(left), len(right)
    while scores[i][j]:
        if scores[i][j] == scores[i - 1][j - 1] + weights.get(
            (left[i - 1], right[j - 1]), UNMATCHED
        ):
            i, j = i - 1, j - 1
            pairs.append((left[i], right[j]))
        elif scores[i][j] == scores[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return scores[-1][-1], pairs
