"""Parse web pages into trees of block elements and align them with simple tree matching."""

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np

from reelmill.llm import html_vocabulary as vocabulary

# If both sibling lists exceed this length, they are first split along their optimal alignment.
_SIBLINGS_AT_ONCE = 128
# A text match scores higher than a label match, to disambiguate siblings with the same label.
_SAME_TEXT_SCORE = 3

# Unclosed constructs match to the end of the page, so malformed markup never causes backtracking.
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({"|".join(vocabulary.UNPARSED_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
            | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a run of text between blocks. Only leaves have text."""

    tag: str
    # The tag, id and classes, used to match corresponding nodes across pages.
    label: str
    # The role inferred from the markup (see ``html_vocabulary``), or empty if there is none.
    role: str = ""
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    digest: int = 0
    links: int = 0
    link_chars: int = 0
    # The number of characters in this subtree, excluding links and boilerplate.
    prose: int = 0


def parse_page(html: str) -> Node:
    """Parse HTML into a tree, flattening inline elements and tolerating any malformed markup."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0].removeprefix("\ufeff"))
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


def preorder(root: Node) -> list[Node]:
    """Return all nodes in document order."""
    nodes, stack = [], [root]
    while stack:
        nodes.append(stack.pop())
        stack += nodes[-1].children[::-1]
    return nodes


def label_paths(root: Node) -> dict[Node, int]:
    """Map each node to a hash of the labels on its path from the root."""
    paths = {root: 0}
    for node in preorder(root):
        for child in node.children:
            paths[child] = zlib.crc32(child.label.encode(), paths[node])
    return paths


def to_outline(root: Node) -> str:
    """Serialize the fields needed for tree matching to JSON, omitting the text."""

    def serialize(node: Node) -> list:
        return [node.label, node.digest, node.prose, *map(serialize, node.children)]

    return json.dumps(serialize(root), separators=(",", ":"))


def from_outline(outline: str) -> Node:
    """Deserialize a tree from the output of ``to_outline``."""

    def build_node(label: str, digest: int, prose: int, *children: list) -> Node:
        return Node(
            "",
            label,
            "",
            [build_node(*child) for child in children],
            digest=digest,
            prose=prose,
        )

    return build_node(*json.loads(outline))


def match_trees(left: Node, right: Node) -> list[tuple[Node, Node]]:
    """Return the node pairs of the best matching that preserves labels, parents and sibling order.

    This is the simple tree matching of Yang, "Identifying syntactic differences between two
    programs" (1991), with a higher score for equal text.
    """
    pairs = []
    stack = [_match_subtrees(left, right)[1]]
    while stack:
        left_node, right_node, child_matches = stack.pop()
        pairs.append((left_node, right_node))
        while child_matches:
            child_matches, match = child_matches
            stack.append(match)
    return pairs


def _match_subtrees(left: Node, right: Node) -> tuple[int, tuple]:
    """Return the score and a tuple of both nodes and a linked list of their child matches."""
    best = (
        _SAME_TEXT_SCORE if left.digest and left.digest == right.digest else 1,
        None,
    )
    left_children = left.children
    right_children = right.children
    if min(len(left_children), len(right_children)) > _SIBLINGS_AT_ONCE:
        for rows, columns in _HirschbergAligner(left, right).sections():
            best = _align_siblings(left_children[rows], right_children[columns], best)
    elif left_children and right_children:
        best = _align_siblings(left_children, right_children, best)
    return best[0], (left, right, best[1])


def _align_siblings(rows: list[Node], columns: list[Node], start: tuple) -> tuple:
    prev_row = [start] * (len(columns) + 1)
    for left in rows:
        curr_row = [start]
        for right, diagonal, best in zip(columns, prev_row, prev_row[1:]):
            if curr_row[-1][0] > best[0]:
                best = curr_row[-1]
            if left.label == right.label:
                score, match = _match_subtrees(left, right)
                if diagonal[0] + score > best[0]:
                    best = (diagonal[0] + score, (diagonal[1], match))
            curr_row.append(best)
        prev_row = curr_row
    return prev_row[-1]


class _HirschbergAligner:
    """Optimally align two nodes' children in linear space, following Hirschberg (1975).

    Children that differ only in text absent from the other tree score identically, so they are
    grouped into one equivalence class.
    """

    def __init__(self, left: Node, right: Node):
        shared_digests = {node.digest for node in preorder(left)}
        shared_digests &= {node.digest for node in preorder(right)}
        class_ids, label_ids, prototypes = {}, {}, []

        def get_class_id(node: Node) -> int:
            digest = node.digest if node.digest in shared_digests else 0
            label_id = label_ids.setdefault(node.label, len(label_ids))
            child_ids = [*map(get_class_id, node.children)]
            class_id = class_ids.setdefault(
                (label_id, digest, *child_ids), len(class_ids)
            )
            if class_id == len(prototypes):
                children = [prototypes[child_id] for child_id in child_ids]
                prototypes.append(
                    Node("", node.label, children=children, digest=digest)
                )
            return class_id

        self._ours = np.array([*map(get_class_id, left.children)])
        self._theirs = np.array([*map(get_class_id, right.children)])
        self._labels, self._digests = np.array([key[:2] for key in class_ids]).T
        self._is_box = np.array([bool(node.children) for node in prototypes])
        self._score = lru_cache(2**16)(
            lambda i, j: _match_subtrees(prototypes[i], prototypes[j])[0]
        )

    def sections(self) -> Iterator[tuple[slice, slice]]:
        """Yield slices of both lists in order, without splitting any optimally aligned pair."""
        stack = [(0, len(self._ours), 0, len(self._theirs))]
        while stack:
            row_start, row_end, col_start, col_end = stack.pop()
            rows = self._ours[row_start:row_end]
            columns = self._theirs[col_start:col_end]
            if len(rows) == 1 or not len(columns):
                yield slice(row_start, row_end), slice(col_start, col_end)
            else:
                row_split, col_split = self._cut(rows, columns)
                stack.append(
                    (row_start + row_split, row_end, col_start + col_split, col_end)
                )
                stack.append(
                    (row_start, row_start + row_split, col_start, col_start + col_split)
                )

    def _cut(self, rows: np.ndarray, columns: np.ndarray) -> tuple[int, int]:
        # A node's best possible match is one from the same equivalence class.
        if rows[0] == columns[0]:
            return 1, 1
        if rows[-1] == columns[-1]:
            return len(rows) - 1, len(columns) - 1
        middle = len(rows) // 2
        forward_scores = self._best_scores(rows[:middle], columns)
        backward_scores = self._best_scores(rows[middle:][::-1], columns[::-1])
        return middle, int((forward_scores + backward_scores[::-1]).argmax())

    def _best_scores(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the best alignment score of ``rows`` against each prefix of ``columns``."""
        class_ids, inverse = np.unique(columns, return_inverse=True)
        labels = self._labels[class_ids]
        digests = self._digests[class_ids]
        has_children = self._is_box[class_ids]
        dp_row = np.zeros(len(columns) + 1, int)
        for row in rows.tolist():
            same_label = labels == self._labels[row]
            same_text = digests == (self._digests[row] or -1)
            scores = same_label * np.where(same_text, _SAME_TEXT_SCORE, 1)
            if self._is_box[row]:
                mask = same_label & has_children
                scores[mask] = [
                    self._score(row, class_id) for class_id in class_ids[mask].tolist()
                ]
            dp_row[1:] = np.maximum.accumulate(
                np.maximum(dp_row[1:], dp_row[:-1] + scores[inverse])
            )
        return dp_row


class _TreeBuilder:
    def __init__(self):
        self._root = Node("body", "body")
        # One entry per open element: (tag, node receiving its text, whether to skip that text).
        self._stack = [("", self._root, False)]
        self._open_tags = Counter()
        self._link_depth = 0
        self._pieces, self._link_pieces = [], []

    def add_text(self, text: str) -> None:
        if not self._stack[-1][2]:
            self._pieces.append(_decode_entities(text) if "&" in text else text)
            if self._link_depth:
                self._link_pieces.append(self._pieces[-1])

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link_depth = len(self._stack) if "href" in attributes.lower() else 0
        is_block = tag in vocabulary.BLOCK_TAGS
        if is_block:
            while tag in vocabulary.CLOSED_BY.get(self._stack[-1][0], ()):
                self._pop()
        _, parent, skip_text = self._stack[-1]
        if is_block and not skip_text:
            self._end_run()
        if tag in vocabulary.NO_NODE_TAGS or (
            not is_block and attributes.endswith("/")
        ):
            return
        label, role = _get_label_and_role(tag, attributes)
        node = parent
        if not is_block:
            skip_text = skip_text or role in vocabulary.NON_CONTENT_ROLES
            if not skip_text:
                return
        elif not skip_text:
            node = Node(tag, label, role)
            parent.children.append(node)
        self._stack.append((tag, node, skip_text))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if (
            tag in vocabulary.HEADING_TAGS
            and self._stack[-1][0] in vocabulary.HEADING_TAGS
        ):
            self._pop()
        elif self._open_tags.get(tag):
            while self._pop() != tag:
                pass
        elif tag in vocabulary.BLOCK_TAGS:
            self._end_run()

    def finish(self) -> Node:
        while len(self._stack) > 1:
            self._pop()
        self._end_run()
        return self._root

    def _pop(self) -> str:
        tag, node, skip_text = self._stack[-1]
        if not skip_text:
            self._end_run()
        self._stack.pop()
        self._open_tags[tag] -= 1
        if len(self._stack) < self._link_depth:
            self._link_depth = 0
        if (
            node is not self._stack[-1][1]
            and len(node.children) == 1
            and not node.children[0].tag
        ):
            text_node = node.children.pop()
            node.text, node.digest = text_node.text, text_node.digest
            node.links, node.link_chars = text_node.links, text_node.link_chars
        return tag

    def _end_run(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            text_node = Node(
                "", "#text", text=text, digest=zlib.crc32(text.encode()) + 1
            )
            if self._link_pieces:
                text_node.links = len(self._link_pieces)
                text_node.link_chars = min(len(text), sum(map(len, self._link_pieces)))
            self._stack[-1][1].children.append(text_node)
        self._pieces, self._link_pieces = [], []


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, so truncate numeric references to eight
    # digits, which is already outside the Unicode range.
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


@lru_cache(maxsize=2**12)
def _get_label_and_role(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's label and role.

    Digits are stripped from ids and class names because they are often page-specific.
    """
    attrs = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)}
    attrs = {name.lower(): value for name, value in attrs.items()}
    names = re.sub(
        r"\d+", "", f"{attrs.get('id', '')} {attrs.get('class', '')}"
    ).split()
    names = sorted(
        {name for name in names if not name.startswith(vocabulary.STATE_PREFIXES)}
    )
    return ".".join([tag, *names]), vocabulary.infer_role(tag, names, attrs)
