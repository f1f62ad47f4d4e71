"""Detect and redact credentials in text.

Matches of the three base patterns are always reported. Any other long base64 or hex string is only
a candidate: it is decoded, then reported if the bytes parse as a private key, a signed token or
Basic auth credentials, or are text containing a credential. This avoids false positives on
checksums, images and certificates. Scanning requires no shuffle.
"""

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from millrace.llm.frames import with_fields
from millrace.llm.key_formats import (
    announced_key_format,
    decode_base64,
    private_key_format,
    token_format,
)

# Spans with the same start offset are sorted in this order.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "signed_token", "basic_login", "encoded")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile("[0-9a-f]{24,}")

# The shortest credential is "token=" plus its value: 12 bytes, or 16 base64 characters.
MIN_ENCODED_LENGTH = math.ceil((len("token=") + MIN_ASSIGNED_LENGTH) * 4 / 3)
# Prefilter that covers every hex string, encoded key and dotted token but rarely matches prose.
LONG_RUN = re.compile(
    rf"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{{{MIN_ENCODED_LENGTH},}}={{0,2}}"
)
ENCODED = re.compile(f"[A-Za-z0-9+/_-]{{{MIN_ENCODED_LENGTH},}}={{0,2}}")
HEX_BYTES = re.compile("(?:0x)?((?:[0-9A-Fa-f]{2})++)")
DOTTED_TOKEN = re.compile(r"(?<![\w-])e[wy][\w-]{10,}+(?:\.[\w-]*+){2,4}", re.ASCII)
# A base64 continuation line, preceded by whitespace or JSON-escaped newlines.
NEXT_LINE = re.compile(
    r"(?:\s|\\[rn])++([A-Za-z0-9+/]++(?!-\w)={0,2}|={1,2}+(?![A-Za-z0-9+/]))"
)
# A shorter match followed by a word on the same line is first decoded without that word.
MIN_SPACED_LINE = 40
NEXT_WORD = re.compile(r"[ \t]++[A-Za-z0-9+/=]")
ARMOUR_START = re.compile(
    r"-----BEGIN [A-Z0-9 ]{1,40}-----(?:\s|\\[rn]|[A-Za-z-]++: [^\r\n\\]*+)*+\Z"
)
ARMOUR_END = re.compile(
    r"(?:\s|\\[rn]|=[A-Za-z0-9+/]{4})*+-----END [A-Z0-9 ]{1,40}-----"
)
MAX_ARMOUR_LENGTH = 300
BASIC_AUTH = re.compile("Basic ([A-Za-z0-9+/]{8,}={0,2})")
USER_AND_PASSWORD = re.compile(rb"[\w.@-]+:[!-~]+")

# Maximum number of nested encoding layers to decode.
MAX_DECODE_DEPTH = 3

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "structure": pa.string(),
    }
)
SCAN_RESULT_TYPE = pa.struct({"secrets": pa.list_(SPAN_TYPE)})


class Span(NamedTuple):
    """A secret's kind, code point offsets (end exclusive) and validated format, if any."""

    kind: str
    start: int
    end: int
    structure: str | None = None


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``secrets`` column with a ``Span`` for each secret, sorted by start offset and kind.

    Spans of the same kind never overlap; spans of different kinds may. Null or empty text has no
    spans. Each row's full text is scanned independently, so duplicate rows get the same result and
    empty input gives empty output. An existing ``secrets`` column is overwritten.
    """

    @arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [(find_secrets(_decode_text(body)),) for body in texts], SCAN_RESULT_TYPE
        )

    return with_fields(docs, scan_batch(col(text).cast("binary")))


def redact_secrets(
    docs: DataFrame, kinds: Sequence[str] = KINDS, text: str = "text"
) -> DataFrame:
    """Replace each secret of the given ``kinds`` with ``[kind]``, preserving nulls.

    Overlapping spans are merged and labelled with the kind of the first span.
    """

    def redact(body: str) -> str:
        parts, pos = [], 0
        for span in find_secrets(body):
            if span.kind in kinds:
                if span.start >= pos:
                    parts += [body[pos : span.start], f"[{span.kind}]"]
                pos = max(pos, span.end)
        return "".join([*parts, body[pos:]])

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [
            redact(_decode_text(body)) if body.is_valid else None for body in texts
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(text, redact_batch(col(text).cast("binary")))


def find_secrets(text: str, max_depth: int = MAX_DECODE_DEPTH) -> list[Span]:
    """Find the secrets in ``text``, decoding up to ``max_depth`` nested encoding layers."""
    regions = [match.span() for match in LONG_RUN.finditer(text)]
    assignments = (
        match
        for match in ASSIGNMENT.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_LENGTH
    )
    spans = [
        *(Span("assign", *m.span()) for m in assignments),
        *(Span("access", *m.span()) for m in ACCESS_KEY.finditer(text)),
        *(
            Span("hex", *m.span())
            for region in regions
            for m in HEX_RUN.finditer(text, *region)
        ),
        *_find_encoded_secrets(text, regions, max_depth),
    ]
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _decode_text(body: pa.BinaryScalar) -> str:
    return (body.as_py() or b"").decode(errors="replace")


def _find_encoded_secrets(
    text: str, regions: Sequence[tuple[int, int]], max_depth: int
) -> Iterator[Span]:
    for match in BASIC_AUTH.finditer(text):
        if USER_AND_PASSWORD.fullmatch(decode_base64(match[1])):
            yield Span("basic_login", *match.span(1), "user_and_password")
    for match in (
        match for region in regions for match in DOTTED_TOKEN.finditer(text, *region)
    ):
        # A dot or file extension may follow the token, so also try just its first three segments.
        for token in dict.fromkeys([match[0], ".".join(match[0].split(".")[:3])]):
            if structure := token_format(token):
                yield Span(
                    "signed_token", match.start(), match.start() + len(token), structure
                )
                break
    reported_end = wrapped_end = 0
    for match in (
        match for region in regions for match in ENCODED.finditer(text, *region)
    ):
        start, end = match.span()
        if start < reported_end:
            continue
        start += text[start - 1 : start + 1] in ("\\n", "\\r")
        candidates = [(text[start:end], end)]
        if start >= wrapped_end and (wrapped := _join_wrapped_lines(text, start, end)):
            is_word = len(match[0]) < MIN_SPACED_LINE and NEXT_WORD.match(text, end)
            candidates = candidates + wrapped if is_word else wrapped + candidates
            wrapped_end = wrapped[0][1]
        prefix = text[max(start - MAX_ARMOUR_LENGTH, 0) : start]
        for encoded, end in candidates:
            if finding := _classify_encoded_secret(encoded, prefix, max_depth):
                yield Span(
                    finding[0], *_extend_span_to_armour(text, start, end), finding[1]
                )
                reported_end = end
                break
            # Headers apply only to the longest candidate. Its full-width lines alone always align
            # to the cipher block size, so reusing the headers could cause a false positive.
            prefix = ""


def _join_wrapped_lines(text: str, start: int, end: int) -> list[tuple[str, int]]:
    """Join wrapped lines into ``(text, end)`` candidates, with and without a shorter last line."""
    lines, width = [text[start:end]], end - start
    while (
        (line := NEXT_LINE.match(text, end))
        and len(line[1]) == width
        and lines[-1][-1] != "="
    ):
        lines.append(line[1])
        end = line.end()
    joined = "".join(lines)
    with_last_line = (
        [(joined + line[1], line.end())] if line and len(line[1]) < width else []
    )
    return with_last_line + [(joined, end)] * (len(lines) > 1)


def _classify_encoded_secret(
    encoded: str, prefix: str, max_depth: int
) -> tuple[str, str] | None:
    """Decode a hex or base64 string and return ``(kind, structure)``, or None if not a secret."""
    hex_match = HEX_BYTES.fullmatch(encoded)
    data = bytes.fromhex(hex_match[1]) if hex_match else decode_base64(encoded)
    if structure := private_key_format(data) or announced_key_format(prefix, data):
        return "private_key", structure
    if max_depth > 1 and data.isascii():
        # Ignore bare hex matches, since checksums are often double-encoded.
        for span in find_secrets(data.decode(), max_depth - 1):
            if span.kind != "hex":
                return "encoded", span.structure or span.kind
    return None


def _extend_span_to_armour(text: str, start: int, end: int) -> tuple[int, int]:
    """Extend a span to include the surrounding BEGIN line, headers and END line, if present."""
    header = ARMOUR_START.search(text, max(start - MAX_ARMOUR_LENGTH, 0), start)
    footer = ARMOUR_END.match(text, end)
    return header.start() if header else start, footer.end() if footer else end
