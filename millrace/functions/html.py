"""Find elements in stored HTML by tag and class.

Parsing runs in a Python UDF because no built-in Spark expression can match start and end tags.
The UDF only extracts matching elements, in Arrow batches. Filtering, counting and casting are left
to Spark.
"""

import re
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Set
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from itertools import accumulate, islice
from typing import Literal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from millrace.functions.text import WHITE_SPACE

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Elements implicitly closed by the next start tag of the same name, unless a container was opened
# in between.
SIBLING_TAGS = frozenset("a p li dt dd option tr td th".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that implicitly close an open paragraph and are not closed by an inline end tag.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body dd details div dl dt fieldset figcaption figure footer
    form head header hr html li main menu nav ol p pre section table tbody td tfoot th thead tr
    ul""".split()
)

# Maps each start tag to the open elements it implicitly closes. "h1" stands for any heading.
_IMPLIED_END_TAGS = (
    {tag: ["p"] for tag in BLOCK_TAGS}
    | {tag: ["p", tag] if tag in BLOCK_TAGS else [tag] for tag in SIBLING_TAGS}
    | {tag: ["p", "h1"] for tag in ("p", *HEADING_TAGS)}
)

# Matches all non-text tokens. Each may also run to the end of input, to handle truncated pages.
_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))                                    # a comment
      | (script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)    # code, with its content
      | (/?[a-z][^\s/>]*+)                                          # a tag's name,
        ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>              # and its attributes
      | /?[a-z].*                                                   # a tag that never ends
      | [!?/][^>]*+>?                                               # a declaration, or junk
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(?:#[0-9]{1,100}|#[xX][0-9a-fA-F]+|(\w+))[;=]?", re.ASCII)

# Scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
_URL = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:|)(//[^/?#]*|)([^?#]*)([^#]*)(.*)", re.DOTALL
)


@dataclass(frozen=True)
class Selector:
    """A CSS-style selector such as ``h1.title.large``: a tag followed by required classes.

    ``inside`` limits the search to the first matching container, or to all of them with
    ``every_container``. A page with no such container yields null rather than an empty array.
    ``first`` returns only the first match.

    ``text`` sets the text extraction mode. "pieces" strips and concatenates the text nodes, which
    suits prices. "prose" separates words with single spaces and excludes nested matches, so no text
    is returned twice. None skips text extraction.
    """

    element: str
    inside: str | None = None
    first: bool = False
    every_container: bool = False
    text: Literal["pieces", "prose"] | None = "pieces"


def _decode_in_text(entity: re.Match) -> str:
    return unescape(entity[0])


def _decode_in_attribute(entity: re.Match) -> str:
    """Decode an entity, preserving URL parameters such as ``&region=`` that only resemble one."""
    return (
        entity[0] if entity[1] and entity[0][1:] not in html5 else unescape(entity[0])
    )


def _normalize_tag(tag: str) -> str:
    """Map all headings to ``h1`` so that any heading end tag closes the open heading."""
    return "h1" if tag in HEADING_TAGS else tag


class _ParsedPage:
    """An HTML page parsed into indexed tags, each with its trailing text and closing tag index.

    Open block and inline elements use separate stacks, so misnested tags cannot close a block.
    """

    def __init__(self, markup: str):
        # After the leading text, each match contributes three capture groups and its trailing text.
        parts = _MARKUP.split(markup)
        self.tags = [(raw_tag or "/").lower() for raw_tag in parts[2::4]]
        self.attributes = parts[3::4]
        self.texts = parts[4::4]
        self.starts: dict[str, list[int]] = defaultdict(list)
        self.ends = [len(self.texts)] * len(self.texts)
        self._blocks = []
        self._inlines = []
        self._containers = []
        self._open: dict[str, list[int]] = defaultdict(list)
        for idx, tag in enumerate(self.tags):
            if tag[0] != "/":
                self._start(tag, idx)
            elif open_indices := self._open[_normalize_tag(tag[1:])]:
                self._close(open_indices[-1], idx)
            else:
                self.tags[idx] = "/"

    def _start(self, tag: str, idx: int) -> None:
        is_block = tag in BLOCK_TAGS
        for end_tag in _IMPLIED_END_TAGS.get(tag, ()):
            if (open_indices := self._open[end_tag]) and open_indices[
                -1:
            ] >= self._containers[-1:]:
                self._close(open_indices[-1], idx)
        self.starts[tag].append(idx)
        if tag in VOID_TAGS or self.attributes[idx][-2:] in ("/", " /", '"/', "'/"):
            self.ends[idx] = idx
            return
        (self._blocks if is_block else self._inlines).append(idx)
        self._open[_normalize_tag(tag)].append(idx)
        if is_block and tag not in SIBLING_TAGS:
            self._containers.append(idx)

    def _close(self, start_idx: int, end_idx: int) -> None:
        """Close an element and its open inline descendants. A block also closes nested blocks."""
        is_block = self.tags[start_idx] in BLOCK_TAGS
        for stack in (self._inlines, self._blocks) if is_block else (self._inlines,):
            while stack and stack[-1] >= start_idx:
                idx = stack.pop()
                self.ends[idx] = end_idx
                self._open[_normalize_tag(self.tags[idx])].pop()
        if is_block:
            del self._containers[bisect_left(self._containers, start_idx) :]

    def attribute(self, idx: int, attr_name: str) -> str | None:
        for name, *value_groups in _ATTRIBUTE.findall(self.attributes[idx]):
            if name.lower() == attr_name:
                return _ENTITY.sub(_decode_in_attribute, "".join(value_groups))
        return None

    def prose(self, idx: int, matches: Set[int]) -> str:
        parts, cursor = [], idx
        while cursor < self.ends[idx]:
            if cursor != idx and cursor in matches and self.ends[cursor] > cursor:
                parts.append(" ")
                cursor = self.ends[cursor]
                continue
            tag = self.tags[cursor].lstrip("/")
            parts.append(" " * (tag in BLOCK_TAGS or tag == "br"))
            parts.append(_ENTITY.sub(_decode_in_text, self.texts[cursor]))
            cursor += 1
        return " ".join("".join(parts).split())

    def pieces(self, idx: int) -> str:
        parts = filter(None, self.texts[idx : self.ends[idx]])
        return "".join(
            _ENTITY.sub(_decode_in_text, part).strip(WHITE_SPACE) for part in parts
        )

    def matching(self, pattern: str) -> Iterator[int]:
        tag, *classes = pattern.split(".")
        for idx in self.starts[tag.lower()]:
            if not classes or set(classes).issubset(
                (self.attribute(idx, "class") or "").split()
            ):
                yield idx

    def find(self, selector: Selector) -> list[int] | None:
        matches = self.matching(selector.element)
        if selector.inside:
            container_limit = None if selector.every_container else 1
            containers = list(islice(self.matching(selector.inside), container_limit))
            if not containers:
                return None
            max_ends = [0, *accumulate((self.ends[idx] for idx in containers), max)]
            matches = (
                idx for idx in matches if idx < max_ends[bisect_left(containers, idx)]
            )
        return list(islice(matches, 1 if selector.first else None))


def resolve_link(page_url: str, href: str) -> str:
    """Resolve a link to an absolute URL (RFC 3986). ``urljoin`` drops empty parts and may raise."""
    base_scheme, base_host, base_path, base_query, _ = _URL.match(page_url).groups()
    scheme, host, path, query, fragment = _URL.match(href).groups()
    if not scheme and not host:
        host = base_host
        if not path:
            return base_scheme + host + base_path + (query or base_query) + fragment
        if not path.startswith("/"):
            path = (
                base_path[: base_path.rfind("/") + 1] or ("/" if host else "")
            ) + path
    segments: list[str] = []
    for segment in path.split("/"):
        if segment == ".." and segments not in ([], [""]):
            segments.pop()
        elif segment not in (".", ".."):
            segments.append(segment)
    if segment in (".", ".."):
        segments.append("")
    return (scheme or base_scheme) + host + "/".join(segments) + query + fragment


def select_elements(
    markup: Column, page_url: Column, selectors: Mapping[str, Selector]
) -> Column:
    """Return a struct with one ``array<struct<text, href, url>>`` per selector, in document order.

    ``text`` is decoded and extracted using the selector's text mode; ``url`` is ``href`` resolved
    against the page URL. An unclosed element ends with its parent.
    """
    selectors = dict(selectors)
    match_type = pa.struct([(name, pa.string()) for name in ("text", "href", "url")])
    arrow_type = pa.struct([(name, pa.list_(match_type)) for name in selectors])
    matches_ddl = "array<struct<text: string, href: string, url: string>>"

    def extract_fields(
        page: _ParsedPage, indices: list[int], mode: str | None, url: str | None
    ) -> Iterator:
        matches = set(indices)
        for idx in indices:
            text = (
                page.prose(idx, matches)
                if mode == "prose"
                else mode and page.pieces(idx)
            )
            href = page.attribute(idx, "href")
            yield text, href, (
                resolve_link(url, href) if url and href is not None else href
            )

    def apply_selectors(body: str | None, url: str | None) -> dict:
        page = _ParsedPage(body or "")
        return {
            name: list(extract_fields(page, indices, selector.text, url))
            for name, selector in selectors.items()
            if (indices := page.find(selector)) is not None
        }

    @arrow_udf(", ".join(f"`{name}` {matches_ddl}" for name in selectors))
    def find_elements(bodies: pa.Array, urls: pa.Array) -> pa.Array:
        return pa.array(
            [apply_selectors(b.as_py(), u.as_py()) for b, u in zip(bodies, urls)],
            arrow_type,
        )

    return find_elements(markup, page_url)
