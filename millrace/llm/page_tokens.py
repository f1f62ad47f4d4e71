"""Tokenize possibly malformed HTML into a well-nested stream of block tags and text blocks."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Roles inferred from an element's tag or attributes. "Chrome" is page boilerplate, such as menus.
CHROME = "chrome"
ARTICLE = "article"
MAIN = "main"
LEAD = "lead"

BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LINE_BREAKS = frozenset(["br", "hr"])
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
SELF_CLOSING = ("/", " /", '"/', "'/")
# Controls and media players, which split a paragraph's text without closing the paragraph.
WIDGET_TAGS = frozenset("audio button canvas datalist object video".split())
# Inline elements whose text is skipped: always, if classified as chrome, or if hidden, respectively.
IGNORED_TEXT_TAGS = frozenset(["label", "svg"])
INLINE_CONTAINERS = frozenset("a ins small span".split())
INLINE_STYLES = frozenset("abbr b cite em font i mark s strong sub sup time u".split())

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

CHROME_TAGS = WIDGET_TAGS | frozenset("aside dialog footer menu nav".split())
# Keywords in a class, id or role that identify menus, notices, ads, sidebars and user comments.
CHROME_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply responses search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# These keywords also match as prefixes, as in "commentlist".
CHROME_STEM = re.compile("advert|comment(?!ar)|cookie|footer|navbar|newsletter|sidebar")
# Modifier classes that describe context or state, such as "has-sidebar" and "comments-open".
MODIFIER = re.compile(
    "^(?:category|has|no|tag|with)-|-(?:closed|disabled|enabled|open)$"
)
# Headings and ARIA labels that identify a section as boilerplate when matched in full.
CHROME_LABEL = re.compile(
    r"([0-9]+ |reader )?comments( \([0-9]+\))?|1 comment|leave a (comment|reply)|advertisement"
    r"|related (articles|posts|stories)|share this( article| post)?|sponsored( content| links)?",
    re.IGNORECASE,
)
MAIN_NAMES = frozenset([MAIN, "articleBody"])
ARTICLE_NAMES = frozenset("article entry hentry post story".split())
# Names for the lead paragraph, which is often separate from the article body.
LEAD_NAME = re.compile(
    "(?:^|[-_])(?:abstract|dek|intro|lead|lede|standfirst|subtitle)$"
)

# Comments, declarations and elements without readable text match as a unit, even if unterminated.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
         |[!?][^>]*+>?
         |(script|style|title|textarea|select|noscript|template|iframe)(?=[\s/>])
             [^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
         |(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
FRAGMENT_LINK = re.compile(r"""href\s*=\s*["']?#""", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, and no code point needs more than seven.
OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")

# Number of levels at each end of a branch (outermost and innermost) that are never flattened.
MAX_DEPTH = 60


class Tag(NamedTuple):
    """A start tag. ``name`` holds its classes, falling back to its id with digits removed."""

    tag: str
    name: str = ""
    role: str = ""


class Text(NamedTuple):
    """A text block and the number of its characters that are inside links."""

    text: str
    link_chars: int


def page_tokens(html: str) -> list[Tag | Text | None]:
    """Tokenize a page into ``Tag``, ``Text`` and None, which closes the innermost open element.

    Inline markup is stripped and its text merged into the enclosing block. Character references
    are decoded and whitespace is collapsed.
    """
    state, pos = _TokenizerState(), 0
    for match in MARKUP.finditer(html):
        if match.start() > pos:
            state.add_text(html[pos : match.start()])
        pos = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            state.end(tag.lower())
        elif tag:
            state.start(tag.lower(), attributes)
    state.add_text(html[pos:])
    state.close_to(0)
    return (
        _flatten_deep_branches(state.tokens)
        if state.deepest > 2 * MAX_DEPTH
        else state.tokens
    )


def classify_element(tag: str, attributes: str) -> Tag:
    """Infer an element's name and role from its standard or custom tag and raw attributes."""
    role = CHROME if tag in CHROME_TAGS else tag if tag in (ARTICLE, MAIN) else ""
    custom = tag if "-" in tag else ""
    if not (attributes or custom):
        return Tag(tag, "", role)
    attrs = _parse_attributes(attributes)
    classes = attrs.get("class", "").split()
    elem_id = attrs.get("id", "")
    names = [
        *classes,
        *filter(None, [elem_id, attrs.get("role"), attrs.get("itemprop"), custom]),
    ]
    # Ignore generated names like "x3ad7" and heading anchors, since neither indicates a role.
    keywords = (
        word.lower()
        for name in (classes if tag in HEADINGS else names)
        if not MODIFIER.search(name)
        for part in re.split("[-_]", name)
        if len(letters := part.rstrip("0123456789")) >= len(part) - 1
        and letters.isalpha()
        for word in NAME_WORD.findall(letters)
    )
    name_match = any(
        word in CHROME_WORDS or CHROME_STEM.match(word) for word in keywords
    )
    label_match = "data-ad-slot" in attrs or CHROME_LABEL.fullmatch(
        attrs.get("aria-label", "")
    )
    if name_match or label_match or _is_hidden(attrs):
        role = CHROME
    elif not role:
        role = _content_role(names)
    return Tag(tag, " ".join(sorted(classes)) or re.sub("[0-9]", "", elem_id), role)


def _flatten_deep_branches(tokens: list[Tag | Text | None]) -> list[Tag | Text | None]:
    """Flatten the middle of very deep branches to one element per role or tag, keeping all text.

    Unclosed tags accumulate in these levels. Content after them keeps its structure at any depth.
    """
    # An element's height is the number of levels down to its deepest text, or 0 if it has no text.
    heights, open_indices = [0] * len(tokens), []
    for i, token in enumerate(tokens):
        if isinstance(token, Tag):
            open_indices.append(i)
            continue
        child_height = 0 if token else heights[open_indices.pop()]
        if open_indices and (token or child_height):
            heights[open_indices[-1]] = max(heights[open_indices[-1]], child_height + 1)
    flattened, stack = [], [(True, frozenset())]
    for token, height in zip(tokens, heights):
        keep = True
        if token is None:
            keep, _ = stack.pop()
        elif isinstance(token, Tag):
            seen_kinds = stack[-1][1]
            kind = token.role or token.tag
            if min(len(stack), height) > MAX_DEPTH:
                keep = kind not in seen_kinds
                seen_kinds = seen_kinds | {kind}
            stack.append((keep, seen_kinds))
        if keep:
            flattened.append(token)
    return flattened


def _content_role(names: list[str]) -> str:
    if not ARTICLE_NAMES.isdisjoint(names):
        return ARTICLE
    if not MAIN_NAMES.isdisjoint(names):
        return MAIN
    return LEAD if any(map(LEAD_NAME.search, names)) else ""


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        key.lower(): "".join(value) for key, *value in ATTRIBUTE.findall(attributes)
    }


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or HIDDEN_STYLE.search(attrs.get("style", "")) is not None


class _TokenizerState:
    """Tracks emitted tokens, the stack of open elements and the buffered text block."""

    def __init__(self):
        self.tokens: list[Tag | Text | None] = []
        self.deepest = 0
        self._open: list[str] = []
        self._open_at: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._in_code = False
        # The tag of the inline element being skipped, and the nesting depth of that tag.
        self._muted, self._muted_depth = "", 0

    def add_text(self, raw: str) -> None:
        if self._muted_depth:
            return
        text = unescape(OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
            self._open_element(classify_element(tag, attributes))
        elif tag in LINE_BREAKS:
            self._end_block()
        elif tag in VOID_TAGS or attributes[-2:] in SELF_CLOSING:
            return
        elif self._muted_depth:
            self._muted_depth += tag == self._muted
        elif tag in WIDGET_TAGS or "-" in tag:
            if (element := classify_element(tag, attributes)).role == CHROME:
                self._open_element(element)
        elif self._mutes(tag, attributes):
            self._muted, self._muted_depth = tag, 1
        else:
            self._in_code |= tag == "code"
            self._in_link |= tag == "a" and self._leads_away(attributes)

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        self._in_code &= tag != "code"
        if self._muted_depth and tag == self._muted:
            self._muted_depth -= 1
        elif self._open_at[tag]:
            self.close_to(self._open_at[tag][-1])
        elif tag in HEADINGS and self._open and self._open[-1] in HEADINGS:
            self.close_to(len(self._open) - 1)
        elif tag == "p":
            self._end_block()

    def close_to(self, depth: int) -> None:
        """Flush the current text block and close elements until only ``depth`` remain open."""
        self._end_block()
        self._in_link, self._in_code, self._muted_depth = False, False, 0
        while len(self._open) > depth:
            self._open_at[self._open.pop()].pop()
            self.tokens.append(None)

    def _mutes(self, tag: str, attributes: str) -> bool:
        """Return whether to skip an inline element's text.

        Inside code, a class like "comment" is syntax highlighting and does not indicate chrome.
        """
        in_code = self._in_code or self._open_at["pre"]
        if tag == "a" and "class" not in attributes:
            return False
        if tag in INLINE_CONTAINERS and not in_code:
            return classify_element(tag, attributes).role == CHROME
        if tag in INLINE_CONTAINERS or tag in INLINE_STYLES:
            return bool(attributes) and _is_hidden(_parse_attributes(attributes))
        return tag in IGNORED_TEXT_TAGS

    def _leads_away(self, attributes: str) -> bool:
        """Return whether an ``a`` element is a link, excluding fragment links in headings."""
        in_heading = self._open and self._open[-1] in HEADINGS
        is_anchor = in_heading and FRAGMENT_LINK.search(attributes)
        return "href" in attributes.lower() and not is_anchor

    def _innermost(self, tags: set[str]) -> int | None:
        return max(
            (self._open_at[tag][-1] for tag in tags if self._open_at[tag]), default=None
        )

    def _end_implied(self, tag: str) -> None:
        if self._open and tag != "button":
            innermost = self._open[-1]
            if (
                innermost == "p"
                or innermost in HEADINGS
                and (tag == "p" or tag in HEADINGS)
            ):
                self.close_to(len(self._open) - 1)
        if tag in IMPLIED_END_TAGS:
            siblings, boundaries = IMPLIED_END_TAGS[tag]
            depth = self._innermost(siblings | boundaries)
            if depth is not None and self._open[depth] in siblings:
                self.close_to(depth)

    def _open_element(self, element: Tag) -> None:
        self._end_block()
        self._open_at[element.tag].append(len(self._open))
        self._open.append(element.tag)
        self.deepest = max(self.deepest, len(self._open))
        self.tokens.append(element)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.tokens.append(Text(text, min(self._link_chars, len(text))))
            self._pieces, self._link_chars = [], 0
