"""Extract a page's main content by selecting the pattern slots that contain its article.

The wrapper records which slots are boilerplate, which are links, and their typical text length.
The article is the container with the most direct text (the core), plus related content. Semantic
roles in the markup narrow the selection but are not required.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from millrace.llm.page_tokens import ARTICLE, CHROME, HEADINGS, LEAD, MAIN, Tag
from millrace.llm.wrappers import PROSE_TAGS, TEXT_SLOT, Node

# Containers whose direct text counts as content when they appear inside an article.
TEXT_CONTAINERS = PROSE_TAGS | set(
    "caption center details section summary table td th tr".split()
)

# Score multipliers based on the role or tag of a container or its ancestors.
ROLE_WEIGHTS = {ARTICLE: 25.0, MAIN: 5.0}
PENALIZED_TAG_WEIGHTS = {"form": 0.05, "header": 0.05}

# Minimum text length for a candidate in a form or header, unless a role or title supports it.
MIN_PENALIZED_CHARS = 200

# Extra multiplier for each container on the path that also contains the page's main heading.
TITLE_WEIGHT = 2.0

# A slot with a link density above this threshold is treated as a menu.
MAX_LINK_SHARE = 0.8

# Minimum number of pages on which text inside an article must repeat to count as boilerplate.
MIN_TEMPLATE_PAGES = 3

Path = tuple[Node, ...]


def article_blocks(page: Node) -> list[int]:
    """Return the indices of the text blocks that make up a page's article, in document order."""
    score, core_path = max(
        _score_candidates((page,)), key=lambda candidate: candidate[0]
    )
    if not score:
        return []
    region = _find_article_region(core_path)
    slots = [
        slot
        for node in region
        for slot in _iter_content_slots(node, core_path, TEXT_CONTAINERS)
    ]
    blocks = [index for slot in slots for index in slot.blocks]
    if blocks and not any(map(_contains_h1, region)):
        blocks += [index for index in _title_blocks(page) if index < min(blocks)][-1:]
    return sorted(blocks)


def _is_menu(slot: Node) -> bool:
    return slot.evidence.link_chars > MAX_LINK_SHARE * slot.evidence.chars


def _is_template(slot: Node, core_path: Path) -> bool:
    """Return True for text that repeats across a host's articles and is not the article itself."""
    stats, article = slot.evidence, core_path[-1]
    is_common = stats.pages >= max(MIN_TEMPLATE_PAGES, article.evidence.pages / 4)
    return (
        stats.is_constant
        and is_common
        and 2 * _weighted_text_length(slot) < _weighted_text_length(article)
    )


def _weighted_text_length(node: Node) -> float:
    """Count the non-link characters in a container's prose.

    Constant text is down-weighted by page count, not dropped: a small host may repeat an article.
    """
    if node.element == TEXT_SLOT:
        stats = node.evidence
        return (stats.chars - stats.link_chars) / (
            stats.pages**3 if stats.is_constant else 1
        )
    return sum(
        _weighted_text_length(child)
        for child in node.children
        if child.element.tag in PROSE_TAGS and child.element.role != CHROME
    )


def _score_candidates(
    path: Path, role_weight: float = 1.0, penalty: float = 1.0, title_boost: float = 1.0
) -> Iterator[tuple[float, Path]]:
    """Yield (score, path) for each container outside page chrome, based on average text length.

    Repeated text-only containers are treated as paragraphs and scored together. Other repeated
    containers are treated as records, such as comments, and scored per occurrence.
    """
    node = path[-1]
    role_weight = max(role_weight, ROLE_WEIGHTS.get(node.element.role, 1.0))
    has_content_role = node.element.role in ROLE_WEIGHTS
    penalty = (
        1.0
        if has_content_role
        else min(penalty, PENALIZED_TAG_WEIGHTS.get(node.element.tag, 1.0))
    )
    if node.element.tag not in PROSE_TAGS:
        title_boost *= TITLE_WEIGHT if _contains_h1(node) else 1
        are_paragraphs = node.repeated and node.outline() == {TEXT_SLOT[:2]}
        occurrences = path[-2 if are_paragraphs else -1].evidence.occurrences
        avg_chars = _weighted_text_length(node) / occurrences
        is_noise = (
            penalty < 1 == role_weight
            and avg_chars < MIN_PENALIZED_CHARS
            and not _has_article_title(path)
        )
        yield 0 if is_noise else role_weight * penalty * title_boost * avg_chars, path
    for child in node.children:
        if child.children and (
            child.element.role != CHROME or _is_article_wrapper(child)
        ):
            yield from _score_candidates(
                (*path, child), role_weight, penalty, title_boost
            )


def _is_article_wrapper(chrome_node: Node) -> bool:
    """Return True if a chrome node, such as "sidebar-left", actually wraps the main content."""
    if "sidebar" in chrome_node.element.name and _contains_h1(chrome_node):
        return True
    return any(
        node.element.role == MAIN or node.element.role == ARTICLE and _contains_h1(node)
        for _, node in chrome_node.walk()
    )


def _contains_h1(node: Node) -> bool:
    return any(descendant.element.tag == "h1" for _, descendant in node.walk())


def _has_article_title(path: Path) -> bool:
    """Return True if the container has an h1 and is not in a header, where h1 names the site."""
    return _contains_h1(path[-1]) and all(node.element.tag != "header" for node in path)


def _is_teaser(node: Node) -> bool:
    """Return True if the container starts with a heading that links to another page."""
    heading = node.children[0]
    return heading.element.tag in HEADINGS and any(map(_is_menu, heading.children))


def _contains_paragraphs(node: Node) -> bool:
    tags = {child.element.tag for child in node.children}
    return "p" in tags and tags <= PROSE_TAGS and not _is_teaser(node)


def _find_article_region(core_path: Path) -> Sequence[Node]:
    """Return the enclosing article-role node, or else the core, along with matching siblings."""
    ancestry = list(pairwise(core_path))[::-1]
    for parent, node in ancestry:
        if node.element.role == ARTICLE:
            siblings = [
                other for other in parent.children if other.element == node.element
            ]
            return [
                other for other in siblings if other is node or not _is_teaser(other)
            ]
    for parent, node in ancestry[:2]:
        has_title = parent.element.role == MAIN and any(
            n.element.tag == "h1" for n in parent.children
        )
        is_named = node.element.name or node.element.tag == "section"
        siblings = [
            other
            for other in parent.children
            if other is node
            or (other.element == node.element and (is_named or other.repeated))
            or (has_title and _contains_paragraphs(other))
        ]
        if node.repeated or len(siblings) > 1 or node.element.tag == "section":
            return [
                n
                for n in parent.children
                if n in siblings or n.element.tag in PROSE_TAGS
            ]
        # A parent with other containers is a grid row, not just a wrapper around the core.
        if any(
            n is not node and n.element.tag not in PROSE_TAGS for n in parent.children
        ):
            break
    return [core_path[-1]]


def _iter_content_slots(
    node: Node, core_path: Path, allowed_tags: frozenset[str], parent_tag: str = "p"
) -> Iterator[Node]:
    """Yield the article slots in a subtree whose parent is in ``allowed_tags`` or is the core."""
    tag = node.element.tag
    if node.element == TEXT_SLOT:
        if (
            parent_tag == "h1"
            or parent_tag in allowed_tags
            and not (_is_menu(node) or _is_template(node, core_path))
        ):
            yield node
        return
    if node.element.role == CHROME:
        return
    if tag in HEADINGS and node in core_path[-1].children:
        # Keep headings within the article body even if they are links.
        yield from (
            slot
            for slot in node.children
            if tag != "h1" and _is_linked_text(slot, core_path)
        )
    if any(node.element == ancestor.element for ancestor in core_path):
        tag = (
            "p"
            if node.element == core_path[-1].element or node.element.role == ARTICLE
            else tag
        )
    elif node.element.role == LEAD and tag in ("p", "div"):
        tag, allowed_tags = "p", TEXT_CONTAINERS
    elif node.element == Tag("div") and _is_bare_paragraph(node, core_path[-1]):
        tag = "p"
    elif tag == "header":
        allowed_tags = HEADINGS
    elif tag == "form" or tag not in TEXT_CONTAINERS and _is_record_list(node):
        return
    for child in node.children:
        yield from _iter_content_slots(child, core_path, allowed_tags, tag)


def _is_linked_text(slot: Node, core_path: Path) -> bool:
    return _is_menu(slot) and not _is_template(slot, core_path)


def _is_bare_paragraph(node: Node, article: Node) -> bool:
    """Return True for a text-only container that is a direct child of an article-role node."""
    is_text_only = all(child.element == TEXT_SLOT for child in node.children)
    return is_text_only and article.element.role == ARTICLE and node in article.children


def _is_record_list(node: Node) -> bool:
    """Return True for comments and teasers: nested articles or repeated multi-field containers."""
    has_fields = node.repeated and len(node.children) > 1 and not _is_section(node)
    return node.element.tag == ARTICLE or has_fields


def _is_section(node: Node) -> bool:
    """Return True for a prose-only container that starts with an unlinked h2."""
    has_plain_heading = node.children[0].element.tag == "h2" and not _is_teaser(node)
    return has_plain_heading and all(
        child.element.tag in PROSE_TAGS for child in node.children
    )


def _title_blocks(node: Node, in_header: bool = False) -> Iterator[int]:
    """Yield block indices of candidate h1 titles. In a header, the text must be known to vary."""
    for child in node.children:
        if child.element.role == CHROME:
            continue
        if node.element.tag != "h1":
            yield from _title_blocks(child, in_header or child.element.tag == "header")
        elif child.element == TEXT_SLOT and not _is_menu(child):
            stats = child.evidence
            if stats.least_text != stats.most_text or not (
                in_header or stats.is_constant
            ):
                yield from child.blocks
