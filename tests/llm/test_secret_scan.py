"""Test regex detection against reference patterns, and structural validation on synthetic secrets.

Every key, token and password here is fake test data; key material comes from seeded random bytes.
"""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from millrace.llm import queries
from millrace.llm.key_formats import private_key_format
from millrace.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.brute_force import read_table
from tests.compare import assert_rows, get_explain_output, collect_rows

REGEX_SECRET_KINDS = ("assign", "access", "hex")

random_bytes = random.Random(3).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes, line_end: str = "\n") -> str:
    lines = textwrap.wrap(encode_base64(data), 64)
    return line_end.join(
        ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
    )


def encode_jose_token(header: object, *parts: bytes) -> str:
    encoded = map(base64.urlsafe_b64encode, [json.dumps(header).encode(), *parts])
    return ".".join(part.decode().rstrip("=") for part in encoded)


def encode_algorithm_identifier(oid_hex: str) -> bytes:
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


KEYS = {
    "pkcs1": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *[encode_der(2, random_bytes(130)) for _ in range(8)],
    ),
    "dsa": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, random_bytes(64)) for _ in range(5)]
    ),
    "pkcs8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_algorithm_identifier("2b6570"),
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "sec1": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA1, random_bytes(68)),
    ),
    "pkcs12": encode_der(
        0x30,
        encode_der(2, b"\3"),
        encode_algorithm_identifier("2a864886f70d010701"),
        encode_der(0x30, random_bytes(90)),
    ),
    "encrypted_pkcs8": encode_der(
        0x30,
        encode_algorithm_identifier("2a864886f70d01050d"),
        encode_der(4, random_bytes(80)),
    ),
    "openssh": b"".join(
        [
            b"openssh-key-v1\0",
            encode_ssh_strings(b"none", b"none", b""),
            b"\0\0\0\1",
            encode_ssh_strings(b"public", random_bytes(99)),
        ]
    ),
    "openpgp": b"".join(
        [
            b"\xc5\xc0\x09\4",
            random_bytes(200),
            b"\xb4\6nobody",
            b"\xc2\x40",
            random_bytes(64),
        ]
    ),
}
SIGNED_JWT = encode_jose_token({"alg": "HS256"}, b'{"sub": "nobody"}', random_bytes(32))


def find_confirmed_secrets(text: str) -> list[tuple[str, str, str]]:
    spans = [span for span in find_secrets(text) if span.structure]
    return [(span.kind, span.structure, text[span.start : span.end]) for span in spans]


def find_regex_spans(text: str) -> list[tuple[int, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    keywords = "".join(
        f"[{char}{char.upper()}]" if char.isalpha() else char for char in keywords
    )
    patterns = [
        (rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )


def test_findings_match_reference_regexes(spark, corpus):
    expected = []
    for doc in read_table(corpus, "documents"):
        spans = find_regex_spans(doc["text"] or "")
        serialised_spans = ",".join(
            f"{REGEX_SECRET_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        )
        counts = [sum(span[1] == kind for span in spans) for kind in range(3)]
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialised_spans))
    findings_df = queries.secret_findings(spark, corpus)
    assert_rows(findings_df, expected)
    assert "Exchange" not in get_explain_output(findings_df)


def test_findings_match_reference_regexes_on_fuzzed_input():
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "=",
        ": ",
        '"',
        "AKIA",
        "ABCD1234",
        "0123abcdef01",
        " ",
        "é",
        ".",
    ]
    for _ in range(3_000):
        text = "".join(rng.choices(fragments, k=25))
        actual = [
            (start, REGEX_SECRET_KINDS.index(kind), end)
            for kind, start, end, _ in find_secrets(text)
        ]
        assert actual == find_regex_spans(text)


@pytest.mark.parametrize("structure", KEYS)
def test_confirms_keys_in_every_encoding_and_rejects_invalid_lengths(structure):
    key = KEYS[structure]
    non_pem_encodings = [
        encode_base64(key),
        "\n".join(textwrap.wrap(encode_base64(key), 64)),
        key.hex(),
        key.hex().upper(),
    ]
    for encoded in [
        *non_pem_encodings,
        encode_pem(key),
        encode_pem(key, "\\n"),
        encode_pem(key, "\r\n  "),
    ]:
        assert find_confirmed_secrets(f"é see {encoded} and more") == [
            ("private_key", structure, encoded)
        ]
    base64_pem = encode_base64(encode_pem(key).encode())
    assert find_confirmed_secrets(f"data: {base64_pem}") == [
        ("encoded", structure, base64_pem)
    ]
    assert (
        private_key_format(key[:-1]) is None and private_key_format(key + b"\0") is None
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n"])
def test_encrypted_pem_keys_must_be_block_aligned(line_end):
    def build_encrypted_pem(size: int) -> str:
        headers = [
            "Proc-Type: 4,ENCRYPTED",
            f"DEK-Info: AES-128-CBC,{random_bytes(16).hex().upper()}",
            "",
        ]
        begin_line, *remaining_lines = encode_pem(random_bytes(size)).split("\n")
        return line_end.join([begin_line, *headers, *remaining_lines])

    key = build_encrypted_pem(608)
    assert find_confirmed_secrets(f"key: {key} and more") == [
        ("private_key", "encrypted_pem", key)
    ]
    assert find_confirmed_secrets(build_encrypted_pem(600)) == []


@pytest.mark.parametrize("size", [36, 96, 656])
def test_putty_keys_must_match_declared_line_count(size):
    lines = textwrap.wrap(encode_base64(random_bytes(size)), 64)
    private_key = "\n".join(lines)
    ppk_template = f"Public-Lines: 1\n{encode_base64(random_bytes(48))}\nPrivate-Lines: %d\n{private_key}\nPrivate-MAC: 00"
    assert find_confirmed_secrets(ppk_template % len(lines)) == [
        ("private_key", "putty", private_key)
    ]
    assert find_confirmed_secrets(ppk_template % (len(lines) + 1)) == []


def test_confirms_jose_tokens_and_basic_auth_credentials():
    jwe_token = encode_jose_token(
        {"alg": "dir", "enc": "A256GCM"},
        b"",
        random_bytes(12),
        random_bytes(40),
        random_bytes(16),
    )
    credentials = encode_base64(b"nobody:invented")
    assert find_confirmed_secrets(
        f"Bearer {SIGNED_JWT}. Or ?t={jwe_token}&x, or Basic {credentials}"
    ) == [
        ("signed_token", "jws", SIGNED_JWT),
        ("signed_token", "jwe", jwe_token),
        ("basic_login", "user_and_password", credentials),
    ]


@pytest.mark.parametrize("spell", [encode_base64, bytes.hex])
def test_detects_credentials_in_encoded_config(spell):
    settings = {
        "assign": "user: nobody\npassword: invented",
        "access": f"key_id = AKIA{'Z9' * 8}",
    }
    for kind, text in settings.items():
        encoded = spell(f"[default]\n{text}".encode())
        assert find_confirmed_secrets(f"config: {encoded}.") == [
            ("encoded", kind, encoded)
        ]


@pytest.mark.parametrize(
    "spell", [encode_base64, lambda data: encode_base64(data).rstrip("="), bytes.hex]
)
def test_detects_encoded_minimum_length_credentials(spell):
    # These credentials are fake test data.
    cases = {
        "token=madeup": "assign",
        "password=invented": "assign",
        f"AKIA{'Z9' * 8}": "access",
    }
    for text, kind in cases.items():
        encoded = spell(text.encode())
        for template in ["{}", "see {} and more", "value={}.", '"a\\n{}"']:
            assert find_confirmed_secrets(template.format(encoded)) == [
                ("encoded", kind, encoded)
            ]
    shortest = spell(b"token=madeup")
    assert (
        find_confirmed_secrets(f"{shortest} {shortest}")
        == [("encoded", "assign", shortest)] * 2
    )


def test_detects_line_wrapped_credential_as_single_span():
    # This credential is fake test data.
    encoded = "\n".join(
        textwrap.wrap(encode_base64(b"token=invented-for-this-test"), 16)
    )
    assert find_confirmed_secrets(f"data: {encoded}") == [
        ("encoded", "assign", encoded)
    ]


def test_short_encoded_strings_without_credentials_are_not_confirmed():
    rng = random.Random(4)
    encoded_strings = [
        encode(rng.randbytes(12 + n % 18))
        for n in range(5_000)
        for encode in (encode_base64, bytes.hex)
    ]
    assert (
        find_confirmed_secrets(
            " ".join(
                [
                    "internationalisation",
                    encode_base64(b"a token=short"),
                    *encoded_strings,
                ]
            )
        )
        == []
    )


def test_strings_resembling_secrets_are_not_confirmed():
    public_key = encode_der(
        0x30, encode_algorithm_identifier("2b6570"), encode_der(3, random_bytes(33))
    )
    non_secrets = [
        encode_pem(public_key),
        encode_pem(random_bytes(300)),
        encode_jose_token({"alg": "HS256"}, b"{}", random_bytes(31)),
        encode_jose_token({"alg": "none"}, b"{}", b""),
        encode_jose_token({"type": "other data"}, b"{}", random_bytes(32)),
        "Basic understanding",
        encode_base64(random_bytes(32).hex().encode()),
        encode_base64(b"A sentence about a password, a token and a secret."),
        "\n".join(["A" * 64] * 20_000),
        *[
            encode(b"\x30" + random_bytes(size))
            for size in range(30, 2_000)
            for encode in (encode_base64, bytes.hex)
        ],
    ]
    assert find_confirmed_secrets(" , ".join(non_secrets)) == []


def test_redaction_removes_secrets_and_preserves_other_data(frame):
    text = f"a token={'ab' * 20} b\n{encode_pem(KEYS['sec1'])}\nc {SIGNED_JWT}"
    docs_df = frame("text string, secrets int", (text, 1), (None, 2), ("", 3))
    redacted_df = redact_secrets(docs_df)
    expected_text = "a [assign] b\n[private_key]\nc [signed_token]"
    assert_rows(redacted_df, [(expected_text, 1), (None, 2), ("", 3)])
    assert collect_rows(scan_secrets(redacted_df).select("secrets")) == [((),)] * 3
