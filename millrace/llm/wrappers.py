"""Infer union-free regular expressions over page tokens by alignment.

This follows Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). A pattern is initialised from one
page, then aligned with each further page and generalised at every mismatch: differing text becomes
a slot, an extra element that matches its neighbour forms a repeated group, and any other extra
element becomes optional. Two patterns align in the same way, so a host's wrapper can be built by
merging partial patterns.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self
from zlib import crc32

from millrace.llm.page_tokens import CHROME, CHROME_LABEL, HEADINGS, Tag, Text

TEXT_SLOT = Tag("#text")
# Placeholder for page-specific nodes pruned from a wrapper. Preserves their total character count.
UNSHARED = Tag("#unshared")

# Prose elements. Matching siblings are always merged into one repeated group.
PROSE_TAGS = HEADINGS | {
    TEXT_SLOT.tag,
    *"blockquote dd dl dt figcaption figure li ol p pre ul".split(),
}

# Minimum run of same-shaped unnamed containers to treat as a list instead of separate sections.
MIN_LIST_LENGTH = 5

# Above this many candidate pairs, fall back to greedy alignment, as optimal alignment is quadratic.
MAX_ALIGNMENT_CELLS = 40_000


class NodeStats(NamedTuple):
    """Statistics for a pattern node, aggregated over all pages that contain it.

    ``least_text`` and ``most_text`` are the minimum and maximum text hashes, and ``least_page`` and
    ``most_page`` the minimum and maximum page hashes. Equal bounds indicate one distinct value.
    """

    pages: int
    occurrences: int
    chars: int
    link_chars: int
    least_text: int
    most_text: int
    least_page: int
    most_page: int

    def plus(self, other: Self, same_pages: bool) -> Self:
        return NodeStats(
            max(self.pages, other.pages) if same_pages else self.pages + other.pages,
            self.occurrences + other.occurrences,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            min(self.least_text, other.least_text),
            max(self.most_text, other.most_text),
            min(self.least_page, other.least_page),
            max(self.most_page, other.most_page),
        )

    @property
    def is_constant(self) -> bool:
        """True if the text is identical across distinct pages. Duplicate pages do not count."""
        return self.least_text == self.most_text and self.least_page != self.most_page


class Node:
    """An element or a text slot of a pattern. Adjacent ``repeated`` siblings form one group.

    In a single-page pattern, ``blocks`` holds the indices of the slot's text blocks.
    """

    __slots__ = (
        "_index",
        "blocks",
        "children",
        "element",
        "evidence",
        "optional",
        "repeated",
    )

    def __init__(self, element: Tag, evidence: NodeStats, blocks: Sequence[int] = ()):
        self.element = element
        self.evidence = evidence
        self.blocks = list(blocks)
        self.children: list[Node] = []
        self.optional = self.repeated = False
        self._index = None

    def walk(self) -> Iterator[tuple[int, Self]]:
        """Yield ``(depth, node)`` for this node and its descendants in document order."""
        stack = [(0, self)]
        while stack:
            depth, node = stack.pop()
            yield depth, node
            stack += [(depth + 1, child) for child in reversed(node.children)]

    def outline(self) -> frozenset[tuple[str, str]]:
        """Return the distinct ``(tag, name)`` pairs of this node's children."""
        return frozenset(child.element[:2] for child in self.children)

    def places(self) -> dict[tuple, list[int]]:
        """Return child indices by match key. Repeated children are also indexed by element."""
        if not self._index or self._index[0] is not self.children:
            self._index = self.children, {}
            for idx, child in enumerate(self.children):
                for key in _match_keys(child) + [child.element] * child.repeated:
                    self._index[1].setdefault(key, []).append(idx)
        return self._index[1]


def build_page_pattern(tokens: Sequence[Tag | Text | None]) -> tuple[Node, list[str]]:
    """Return a page's pattern, with empty elements removed, and its text blocks."""
    blocks = [token.text for token in tokens if isinstance(token, Text)]
    page_hash = crc32("".join(blocks).encode())
    element_stats = NodeStats(1, 1, 0, 0, 0, 0, page_hash, page_hash)
    stack, block_idx = [Node(Tag("#page"), element_stats)], 0
    for token in tokens:
        if token is None:
            if (closed := stack.pop()).children:
                if _has_boilerplate_heading(closed, blocks):
                    closed.element = closed.element._replace(role=CHROME)
                _merge_repeated_children(closed)
                stack[-1].children.append(closed)
        elif isinstance(token, Text):
            text_hash = crc32(token.text.encode())
            stats = NodeStats(
                1,
                1,
                len(token.text),
                token.link_chars,
                text_hash,
                text_hash,
                page_hash,
                page_hash,
            )
            stack[-1].children.append(Node(TEXT_SLOT, stats, [block_idx]))
            block_idx += 1
        else:
            stack.append(Node(token, element_stats))
    _merge_repeated_children(stack[0])
    return stack[0], blocks


def generalise(pattern: Node, sample: Node, same_pages: bool = False) -> None:
    """Update ``pattern`` in place to also match ``sample``, which must not be reused afterwards."""
    pattern.evidence = pattern.evidence.plus(sample.evidence, same_pages)
    pattern.optional |= sample.optional
    pattern.repeated |= sample.repeated
    pattern.blocks += sample.blocks
    if pattern.element != sample.element:
        shared_names = set(pattern.element.name.split()) & set(
            sample.element.name.split()
        )
        pattern.element = pattern.element._replace(name=" ".join(sorted(shared_names)))
    if not (pattern.children or sample.children):
        return
    pairs = align_children(pattern, sample)
    merged = []
    has_mismatch = False
    for node in _unmatched_nodes_in_groups(pairs):
        node.repeated = True
    for ours, theirs in pairs:
        if ours and theirs:
            generalise(ours, theirs, same_pages)
        else:
            has_mismatch |= not (ours and ours.optional)
            (ours or theirs).optional = True
        merged.append(ours or theirs)
    pattern.children = merged
    if has_mismatch:
        _merge_repeated_children(pattern)
    else:
        _mark_group_members_optional(merged)


def apply_wrapper_stats(page: Node, wrapper: Node) -> None:
    """Align a page with a wrapper and copy the host-level statistics to the matching nodes.

    Unmatched nodes keep their page-level statistics.
    """
    page.evidence = wrapper.evidence
    page.repeated |= wrapper.repeated
    matches = {
        page_idx: wrapper_idx
        for wrapper_idx, page_idx in _match_children(wrapper, page)
    }
    for page_idx, child in enumerate(page.children):
        if (wrapper_idx := matches.get(page_idx)) is None:
            wrapper_idx = wrapper.places().get(child.element, [None])[-1]
        if wrapper_idx is not None:
            apply_wrapper_stats(child, wrapper.children[wrapper_idx])


def prune_unshared_nodes(wrapper: Node) -> None:
    """Prune nodes seen on only one page from a finished wrapper, as they add no information.

    A node is kept if it is in a repeated group or could be confused with a sibling. Children are
    also kept where they help alignment: when siblings differ only by position, or when all pruning
    candidates come from one page, which may be recognised by the parent's outline.
    """
    recurring = (
        n for n in wrapper.children if n.repeated or n.evidence.occurrences > 1
    )
    shared_keys = {key for node in recurring for key in _match_keys(node)}
    unshared = {
        node for node in wrapper.children if shared_keys.isdisjoint(_match_keys(node))
    }
    shared = [node for node in wrapper.children if node not in unshared]
    for node in shared:
        prune_unshared_nodes(node)
    keys = [key for node in shared for key in _match_keys(node)]
    keys += {key for node in unshared for key in _match_keys(node)}
    if (
        len(keys) == len(set(keys))
        and len({node.evidence.least_page for node in unshared}) > 1
    ):
        chars = sum(
            subnode.evidence.chars for node in unshared for _, subnode in node.walk()
        )
        wrapper.children = [
            *shared,
            Node(UNSHARED, wrapper.evidence._replace(chars=chars)),
        ]


def align_children(
    pattern: Node, sample: Node
) -> list[tuple[Node | None, Node | None]]:
    """Align the children of two nodes, preserving order and maximising total similarity."""
    ours, theirs = pattern.children, sample.children
    pairs, i, j = [], 0, 0
    for match_i, match_j in _match_children(pattern, sample):
        pairs += [(node, None) for node in ours[i:match_i]] + [
            (None, node) for node in theirs[j:match_j]
        ]
        pairs.append((ours[match_i], theirs[match_j]))
        i, j = match_i + 1, match_j + 1
    return (
        pairs
        + [(node, None) for node in ours[i:]]
        + [(None, node) for node in theirs[j:]]
    )


def to_rows(pattern: Node) -> list[tuple]:
    """Serialise a pattern to ``(depth, tag, name, role, optional, repeated, *stats)`` rows."""
    return [
        (depth, *node.element, node.optional, node.repeated, *node.evidence)
        for depth, node in pattern.walk()
    ]


def from_rows(rows: Iterable[Sequence]) -> Node:
    """Deserialise a pattern from the output of ``to_rows``."""
    stack: list[Node] = []
    for depth, tag, name, role, optional, repeated, *stats in rows:
        node = Node(Tag(tag, name, role), NodeStats(*stats))
        node.optional, node.repeated = optional, repeated
        stack[depth:] = [node]
        if depth:
            stack[depth - 1].children.append(node)
    return stack[0]


def as_regex(pattern: Node) -> str:
    """Render the pattern as a regular expression over tags, with ``#`` for a text block."""
    parts, group = [], []
    for node in [*pattern.children, None]:
        if group and not (node and node.repeated):
            parts.append(f"({''.join(group)})+")
            group = []
        if node:
            tag = node.element.tag
            regex = (
                "#" if node.element == TEXT_SLOT else f"<{tag}>{as_regex(node)}</{tag}>"
            )
            (group if node.repeated else parts).append(
                f"({regex})?" if node.optional else regex
            )
    return "".join(parts)


def _has_boilerplate_heading(node: Node, blocks: Sequence[str]) -> bool:
    """Check whether a container's only heading comes first and is a label like "3 comments"."""
    heading = node.children[0]
    if (
        node.element.role
        or heading.element.tag not in HEADINGS
        or heading.element.tag == "h1"
    ):
        return False
    is_label = any(
        CHROME_LABEL.fullmatch(blocks[idx]) for idx in heading.children[0].blocks
    )
    return is_label and not any(
        child.element.tag in HEADINGS for child in node.children[1:]
    )


def _match_keys(node: Node) -> list[tuple]:
    """Return a node's match keys. Two nodes can match only if they share a key."""
    tag, name, role = node.element
    return [((tag, role), word) for word in name.split() or [""]]


def _match_children(pattern: Node, sample: Node) -> list[tuple[int, int]]:
    """Return index pairs of matching children, comparing only those with a shared match key."""
    ours, theirs = pattern.children, sample.children
    if len(ours) == len(theirs) and all(
        a.element == b.element for a, b in zip(ours, theirs)
    ):
        return [(idx, idx) for idx in range(len(ours))]
    indices_by_key = pattern.places()
    shared_keys = {
        key for node in theirs for key in _match_keys(node) if key in indices_by_key
    }
    left = sorted({idx for key in shared_keys for idx in indices_by_key[key]})
    right = [
        idx
        for idx, node in enumerate(theirs)
        if not shared_keys.isdisjoint(_match_keys(node))
    ]
    match_fn = (
        _match_greedily
        if len(left) * len(right) > MAX_ALIGNMENT_CELLS
        else _match_optimally
    )
    matches = match_fn([ours[idx] for idx in left], [theirs[idx] for idx in right])
    return [(left[i], right[j]) for i, j in matches]


def _match_optimally(
    ours: Sequence[Node], theirs: Sequence[Node]
) -> Iterator[tuple[int, int]]:
    # scores[i][j] is the maximum total similarity of ours[i:] and theirs[j:].
    scores = [[0.0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
    for i in reversed(range(len(ours))):
        row, next_row = scores[i], scores[i + 1]
        for j in reversed(range(len(theirs))):
            row[j] = max(
                next_row[j],
                row[j + 1],
                next_row[j + 1] + _node_similarity(ours[i], theirs[j]),
            )
    i = j = 0
    while i < len(ours) and j < len(theirs):
        if scores[i][j] == scores[i + 1][j]:
            i += 1
        elif scores[i][j] == scores[i][j + 1]:
            j += 1
        else:
            yield i, j
            i, j = i + 1, j + 1


def _node_similarity(ours: Node, theirs: Node) -> float:
    """Return the similarity score of two nodes, or 0 if they cannot match."""
    (tag, name, role), other = ours.element, theirs.element
    if tag != other.tag or role != other.role:
        return 0
    if name != other.name and set(name.split()).isdisjoint(other.name.split()):
        return 0
    if name or tag in PROSE_TAGS:
        return 3 + 2 * (name == other.name)
    # Unnamed containers can only be distinguished by their contents.
    sizes = sorted(_chars_per_page(node) for node in (ours, theirs))
    return 1 + 2 * (ours.outline() == theirs.outline()) + sizes[0] / sizes[1]


def _chars_per_page(node: Node) -> float:
    return (
        sum(subnode.evidence.chars for _, subnode in node.walk()) / node.evidence.pages
    )


def _match_greedily(
    ours: Sequence[Node], theirs: Sequence[Node]
) -> Iterator[tuple[int, int]]:
    indices_by_element: dict[Tag, list[int]] = {}
    for i, node in enumerate(ours):
        indices_by_element.setdefault(node.element, []).append(i)
    next_idx = 0
    for j, node in enumerate(theirs):
        candidates = indices_by_element.get(node.element, [])
        if (first := bisect_left(candidates, next_idx)) < len(candidates):
            yield candidates[first], j
            next_idx = candidates[first] + 1


def _merge_repeated_children(parent: Node) -> None:
    """Merge each repeated child into an earlier match, adding the siblings between to its group."""
    if len(parent.children) < 2:
        return
    counts = Counter(node.element for node in parent.children)
    if len(counts) == len(parent.children):
        _mark_group_members_optional(parent.children)
        return
    duplicate_tags = {
        tag for tag, count in counts.items() if count > 1 and tag.tag not in PROSE_TAGS
    }
    shapes = [
        (
            (node.element, node.outline())
            if node.element in duplicate_tags
            else node.element
        )
        for node in parent.children
    ]
    merged: list[Node] = []
    index_by_shape: dict[tuple, int] = {}
    # Ascending indices of nodes not yet in a group, so that each is marked only once.
    ungrouped: list[int] = []
    for idx, (node, shape) in enumerate(zip(parent.children, shapes)):
        match_idx = index_by_shape.get(shape)
        if match_idx is not None and not (
            node.element.name or node.element.tag in PROSE_TAGS
        ):
            earlier = merged[match_idx]
            has_quantifier = (
                node.optional or node.repeated or earlier.optional or earlier.repeated
            )
            run = shapes[idx - 1 : idx - 1 + MIN_LIST_LENGTH]
            is_long_list = run.count(shape) == MIN_LIST_LENGTH
            if match_idx != len(merged) - 1 or not (
                is_long_list or has_quantifier and _can_be_list_items(earlier, node)
            ):
                match_idx = None
        if match_idx is None:
            index_by_shape[shape] = len(merged)
            ungrouped.append(len(merged))
            merged.append(node)
            continue
        optional = merged[match_idx].optional and node.optional
        generalise(merged[match_idx], node, same_pages=True)
        merged[match_idx].optional = optional
        while ungrouped and ungrouped[-1] >= match_idx:
            merged[ungrouped.pop()].repeated = True
    _mark_group_members_optional(merged)
    parent.children = merged


def _mark_group_members_optional(siblings: Sequence[Node]) -> None:
    """Mark members of multi-node groups as optional, since a repetition may omit any of them."""
    for left, right in pairwise(siblings):
        if left.repeated and right.repeated:
            left.optional = right.optional = True


def _unmatched_nodes_in_groups(
    pairs: Sequence[tuple[Node | None, Node | None]],
) -> list[Node]:
    """Return unmatched nodes that fall inside a repeated group on the alignment's other side."""
    unmatched = []
    for side in (0, 1) if len(pairs) > 2 else ():
        indices = [idx for idx, pair in enumerate(pairs) if pair[side]]
        for left, right in pairwise(indices):
            if pairs[left][side].repeated and pairs[right][side].repeated:
                unmatched += [pair[1 - side] for pair in pairs[left + 1 : right]]
    return unmatched


def _can_be_list_items(earlier: Node, later: Node) -> bool:
    """Check whether adjacent unnamed nodes could be list items, unlike a notice and an article."""
    if earlier.repeated or later.repeated:
        return True
    min_chars, max_chars = sorted(_chars_per_page(node) for node in (earlier, later))
    return 4 * min_chars >= max_chars
