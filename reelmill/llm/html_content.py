"""Select the article content from the non-template parts of a page.

Ads, teasers and comments also vary between pages, so the article is taken to be the region whose
variable slots hold the most prose, on this page and across the host. Boilerplate detected from
markup or link density is excluded.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Set

from reelmill.llm import html_vocabulary as vocabulary
from reelmill.llm.html_tree import Node, preorder
from reelmill.llm.html_vocabulary import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    MAIN,
    SUSPECT,
)

# Minimum fraction of characters inside links for text to be classified as a menu.
_MENU_LINK_DENSITY = 0.7
# Minimum fraction of the enclosing region's prose that a weak article candidate must hold.
_ARTICLE_SHARE = 0.25
# Text blocks next to a container are part of the article once they reach this share of the parent.
_LOOSE_TEXT_SHARE = 0.1
# Comments and teasers appear as lists of similar containers, so such lists are down-weighted.
_LISTED_BOXES, _LIST_WEIGHT = 3, 0.2
# These labels are too generic to imply that two containers are related.
_GENERIC_CONTAINER_TAGS = ("div", "table", "td", "tr")
# Tree matching is recursive, so deeper content blocks are flattened to this depth, as in browsers.
_MAX_DEPTH = 100


def mark_boilerplate(root: Node) -> None:
    """Mark boilerplate nodes in place and aggregate ``prose`` and link counts for the rest.

    The depth limit is applied after classification, so the same rules hold at any depth.
    """
    candidates = []
    contains_article = {}
    stack = [(root, False, False)]
    while stack:
        node, in_content, in_header = stack.pop()
        if node.role == SUSPECT and node not in contains_article:
            contains_article |= _flag_article_containers(node)
        if node.role == HEADER and in_content:
            in_header = True
        elif node.role == HEADER or (
            node.role == SUSPECT and not contains_article[node]
        ):
            node.role = FURNITURE
        # Inside an article's header, only headings count as content.
        if in_header and node.text and node.tag not in HEADING_TAGS:
            node.role = FURNITURE
        if node.role != FURNITURE:
            candidates.append(node)
            in_content = in_content or node.role in (ARTICLE, MAIN)
            stack += [(child, in_content, in_header) for child in node.children]

    content_nodes = set()
    for node in reversed(candidates):
        children = [child for child in node.children if child.role != FURNITURE]
        node.prose = len(node.text) - node.link_chars
        for child in children:
            node.prose += child.prose
            node.links += child.links
            node.link_chars += child.link_chars
        if _is_article_content(node) or not content_nodes.isdisjoint(children):
            content_nodes.add(node)
        elif node.links and _is_menu(node):
            node.role, node.prose = FURNITURE, 0
    _limit_depth(root)


def extract_article_blocks(
    root: Node, constant_nodes: Set[Node], expected_prose: Mapping[Node, float]
) -> list[str]:
    """Return the text of each article block in document order.

    ``constant_nodes`` are the leaves that are identical across the host. ``expected_prose`` maps
    each node to the mean length of variable prose at that position on the host's pages.
    """
    weights = _compute_content_weights(root, constant_nodes, expected_prose)
    regions = _find_content_regions(root, weights)
    leaves = [
        leaf for region in regions for leaf in _iter_content_nodes(region) if leaf.text
    ]
    constant_leaves = [leaf for leaf in leaves if leaf in constant_nodes]
    # If the headings and most of the text are constant, the pages are versions of one article.
    headings = [leaf for leaf in leaves if leaf.tag in HEADING_TAGS]
    is_versioned = headings and constant_nodes.issuperset(headings)
    if is_versioned and sum(leaf.prose for leaf in constant_leaves) > sum(
        map(weights.get, regions)
    ):
        return [leaf.text for leaf in leaves]
    return [leaf.text for leaf in leaves if leaf not in constant_nodes]


def _compute_content_weights(
    root: Node, constant_nodes: Set[Node], expected_prose: Mapping[Node, float]
) -> dict[Node, float]:
    weights = {}
    for node in reversed(preorder(root)):
        expected = expected_prose.get(node, 0)
        if not node.prose or node in constant_nodes:
            weights[node] = 0
        elif not node.children:
            weights[node] = node.prose + expected
        else:
            # Expected prose includes blocks that have no match in this page or the exemplar.
            unmatched = max(
                0,
                expected - sum(expected_prose.get(child, 0) for child in node.children),
            )
            child_sum = sum(weights[child] for child in node.children)
            weights[node] = child_sum and (child_sum + unmatched) * (
                _LIST_WEIGHT if _is_list(node) else 1
            )
    return weights


def _is_list(node: Node) -> bool:
    items = (
        child
        for child in node.children
        if child.children and child.tag in ("div", "li")
    )
    signatures = Counter(
        (item.label, *(child.label for child in item.children[:2])) for item in items
    )
    return max(signatures.values(), default=0) >= _LISTED_BOXES


def _flag_article_containers(root: Node) -> dict[Node, bool]:
    """Map each subtree node to whether it contains the main region or a headline with a body."""
    counts = {}
    for node in reversed(preorder(root)):
        flags = (
            node.role == MAIN,
            node.tag == "h1",
            node.tag == ARTICLE,
            node.tag == "p",
        )
        counts[node] = [*map(sum, zip(flags, *map(counts.get, node.children)))]
    return {
        node: bool(n_main or (n_headlines and (n_articles or n_paragraphs > 1)))
        for node, (n_main, n_headlines, n_articles, n_paragraphs) in counts.items()
    }


def _is_article_content(node: Node) -> bool:
    return node.role in (ARTICLE, MAIN) or (node.tag in ("p", "h1") and not node.links)


def _is_menu(node: Node) -> bool:
    if node.link_chars < _MENU_LINK_DENSITY * (node.link_chars + node.prose):
        return False
    if node.tag in HEADING_TAGS or node.tag == "body":
        return False
    return node.links >= (3 if node.tag == "p" else 2)


def _limit_depth(root: Node) -> None:
    level, depth = root.children, 1
    while level and depth < _MAX_DEPTH - 1:
        level, depth = [child for node in level for child in node.children], depth + 1
    for node in level:
        node.children = [
            leaf
            for child in node.children
            for leaf in _iter_content_nodes(child)
            if leaf.text
        ]


def _iter_content_nodes(root: Node, stop_role: str | None = None) -> Iterator[Node]:
    """Yield non-boilerplate nodes in document order, without descending into ``stop_role`` nodes."""
    stack = [root]
    while stack:
        node = stack.pop()
        if node.role != FURNITURE:
            yield node
            if node.role != stop_role:
                stack += node.children[::-1]


def _find_content_regions(root: Node, weights: Mapping[Node, float]) -> list[Node]:
    main_nodes = [node for node in _iter_content_nodes(root, MAIN) if node.role == MAIN]
    region = max(main_nodes, key=weights.get, default=root)
    articles = [
        node for node in _iter_content_nodes(region, ARTICLE) if node.role == ARTICLE
    ]
    with_headline = [node for node in articles if _has_headline(node, weights)]
    if best := max(with_headline or articles, key=weights.get, default=None):
        # Teasers are also marked up as articles, but have much lower weight than the real one.
        if with_headline or weights[best] >= _ARTICLE_SHARE * weights[region]:
            candidates = (
                node for node in with_headline or articles if node.label == best.label
            )
            return [node for node in candidates if 2 * weights[node] >= weights[best]]
    while child := _find_dominant_child(region, weights):
        region = child
    return [region]


def _find_dominant_child(node: Node, weights: Mapping[Node, float]) -> Node | None:
    """Return the child that contains the whole article, or None if no single child does."""
    children = [child for child in node.children if weights[child]]
    with_headline = [child for child in children if _has_headline(child, weights)]
    best = max(with_headline or children, key=weights.get, default=None)
    if not best or not best.children or best.tag in vocabulary.TEXT_BLOCK_TAGS:
        return None
    siblings = [child for child in children if child is not best]
    if best.label not in _GENERIC_CONTAINER_TAGS and any(
        sibling.label == best.label for sibling in siblings
    ):
        return None
    text_weight = sum(
        weights[sibling]
        for sibling in siblings
        if sibling.tag in vocabulary.TEXT_BLOCK_TAGS
    )
    if with_headline:
        # A container with little more than the headline is a sibling of the body, not its parent.
        n_blocks = sum(
            1 for leaf in _iter_content_nodes(best) if leaf.text and weights[leaf]
        )
        has_body = n_blocks > 3 or (
            n_blocks > 1 and weights[best] >= _ARTICLE_SHARE * weights[node]
        )
        return best if has_body and 2 * text_weight < weights[best] else None
    if (
        any(sibling.tag in HEADING_TAGS for sibling in siblings)
        or text_weight >= _LOOSE_TEXT_SHARE * weights[node]
    ):
        return None
    return best if 2 * weights[best] > weights[node] else None


def _has_headline(root: Node, weights: Mapping[Node, float]) -> bool:
    return any(node.tag == "h1" and weights[node] for node in _iter_content_nodes(root))
