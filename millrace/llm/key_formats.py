"""Detect private keys and signed tokens by validating their structure.

False positives on random bytes are very rare: nested lengths must sum exactly to their container's.
"""

import base64
import json
import math
import re

# Universal DER tags (X.690).
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30

# Encoded object identifiers: PKCS #5 and PKCS #12 password schemes, and PKCS #7 data.
PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
PKCS7_DATA = bytes.fromhex("2a864886f70d010701")

OPENSSH_MAGIC = b"openssh-key-v1\0"

# Headers that directly precede possibly encrypted key material: traditional PEM encryption
# headers, which end in a one-block initialization vector (RFC 1421), and PuTTY's line count.
CIPHER_HEADERS = re.compile(
    r"PRIVATE KEY-----(?:\s|\\[rn])++Proc-Type: 4,ENCRYPTED(?:\s|\\[rn])++"
    r"DEK-Info: [A-Z0-9-]+,((?:[0-9A-Fa-f]{16}){1,2})(?:\s|\\[rn])++\Z"
)
PUTTY_HEADER = re.compile(r"Private-Lines: ([0-9]{1,3})(?:\s|\\[rn])++\Z")
PUTTY_LINE_BYTES = 48

# OpenPGP packet tags for secret keys and subkeys, and their valid versions (RFC 9580).
SECRET_KEY_PACKETS = (5, 7)
KEY_VERSIONS = (3, 4, 5, 6)
USER_ID_PACKET, SIGNATURE_PACKET = 13, 2

# Valid signature lengths in bytes for each JWS algorithm (RFC 7518 and RFC 8037).
SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 1025, 64)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes for invalid input."""
    normalized = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(
            normalized + "=" * (-len(normalized) % 4), validate=True
        )
    except ValueError:
        return b""


def private_key_format(data: bytes) -> str | None:
    """Return the private key format of ``data``, or None if it is not recognised."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return _openssh_format(data[len(OPENSSH_MAGIC) :])
        return _openpgp_format(data) if data[0] & 0x80 else _der_format(data)
    except (ValueError, IndexError):
        return None


def announced_key_format(prefix: str, data: bytes) -> str | None:
    """Return the format declared by headers ending ``prefix``, if the length of ``data`` fits."""
    if (headers := CIPHER_HEADERS.search(prefix)) and data:
        return None if len(data) % len(bytes.fromhex(headers[1])) else "encrypted_pem"
    if (header := PUTTY_HEADER.search(prefix)) and data:
        return (
            "putty"
            if math.ceil(len(data) / PUTTY_LINE_BYTES) == int(header[1])
            else None
        )
    return None


def token_format(token: str) -> str | None:
    """Return ``jws`` or ``jwe`` if the token's dot-separated segments match its header."""
    header_bytes, *segments = map(decode_base64, token.split("."))
    try:
        header = json.loads(header_bytes)
    except (ValueError, RecursionError):
        return None
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return None
    if len(segments) == 4 and "enc" in header and all(segments[1:]):
        return "jwe"
    is_signed = len(segments) == 2 and len(segments[1]) in SIGNATURE_BYTES.get(
        header["alg"], ()
    )
    return "jws" if is_signed else None


def _parse_der_values(data: bytes) -> list[tuple[int, bytes]]:
    """Parse consecutive DER values into (tag, content) pairs, consuming all of ``data``."""
    values, offset = [], 0
    while offset < len(data):
        tag, length = data[offset], data[offset + 1]
        offset += 2
        if length >= 0x80:
            length_size = length - 0x80
            if not 1 <= length_size <= 4:
                raise ValueError("not a definite length")
            length = int.from_bytes(data[offset : offset + length_size])
            offset = offset + length_size
        if offset + length > len(data):
            raise ValueError("a value is longer than its container")
        values.append((tag, data[offset : offset + length]))
        offset += length
    return values


def _der_format(data: bytes) -> str | None:
    if data[0] != SEQUENCE:
        return None
    [(_, body)] = _parse_der_values(data)
    tags, contents = zip(*_parse_der_values(body))
    version = contents[0] if tags[0] == INTEGER else None

    def read_oid(index: int) -> bytes:
        tag, content = _parse_der_values(contents[index])[0]
        return content if tag == OBJECT_ID else b""

    if version in (b"\0", b"\1") and tags[:9] == (INTEGER,) * 9:
        return "pkcs1"
    if version == b"\0" and tags == (INTEGER,) * 6:
        return "dsa"
    if (
        version in (b"\0", b"\1")
        and tags[1:3] == (SEQUENCE, OCTET_STRING)
        and read_oid(1)
    ):
        return "pkcs8"
    if version == b"\1" and tags[1] == OCTET_STRING and 20 <= len(contents[1]) <= 66:
        return "sec1"
    if version == b"\3" and tags[1] == SEQUENCE and read_oid(1) == PKCS7_DATA:
        return "pkcs12"
    if tags == (SEQUENCE, OCTET_STRING) and read_oid(0).startswith(PASSWORD_SCHEMES):
        return "encrypted_pkcs8"
    return None


def _openssh_format(data: bytes) -> str | None:
    """Match the OpenSSH layout: three strings, a key count, public keys and the private section."""

    def skip_string(offset: int) -> int:
        end = offset + 4 + int.from_bytes(data[offset : offset + 4])
        if end > len(data):
            raise ValueError("a string is longer than its container")
        return end

    offset = skip_string(skip_string(skip_string(0)))
    n_keys, offset = int.from_bytes(data[offset : offset + 4]), offset + 4
    for _ in range(n_keys + 1):
        offset = skip_string(offset)
    # Authenticated ciphers append a 16-byte tag after the private section.
    return "openssh" if n_keys and len(data) - offset in (0, 16) else None


def _openpgp_format(data: bytes) -> str | None:
    """Match all of ``data`` as OpenPGP packets: a secret key, and later a user ID or signature."""
    packets, offset = [], 0
    while offset < len(data):
        header = data[offset]
        length_byte = data[offset + 1]
        if header < 0x80:
            return None
        if header < 0xC0:
            tag = header >> 2 & 15
            length_size = 1 << (header & 3)
            length = int.from_bytes(data[offset + 1 : offset + 1 + length_size])
        elif length_byte < 192:
            tag = header & 63
            length_size = 1
            length = length_byte
        elif length_byte < 224:
            tag = header & 63
            length_size = 2
            length = (length_byte - 192 << 8) + data[offset + 2] + 192
        else:
            tag = header & 63
            length_size = 5
            length = int.from_bytes(data[offset + 2 : offset + 6])
        packets.append((tag, data[offset + 1 + length_size]))
        offset += 1 + length_size + length
    (tag, version), *remaining = packets
    has_binding = any(
        other_tag in (USER_ID_PACKET, SIGNATURE_PACKET) for other_tag, _ in remaining
    )
    is_secret_key = tag in SECRET_KEY_PACKETS and version in KEY_VERSIONS
    return "openpgp" if offset == len(data) and is_secret_key and has_binding else None
