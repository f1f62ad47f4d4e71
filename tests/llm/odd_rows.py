"""Synthetic documents, benchmark items and pages with nulls, duplicates, ties and extreme lengths."""

import random

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

STOP_WORDS = "the of and to in is that for with was".split()


def prose(seed: int, num_words: int = 80) -> str:
    """Generate clean text that is unlikely to share a word trigram with text from another seed."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        random_word = "".join(
            rng.choices("abcdefghiklmnoprstuvwy", k=rng.randint(4, 8))
        )
        return rng.choice(STOP_WORDS) if position % 4 == 3 else random_word

    return " ".join(map(generate_word, range(num_words)))


def replace_words(text: str, *positions: int, tag: str = "new") -> str:
    """Replace the word at each given position with ``tag`` followed by that position."""
    return " ".join(
        f"{tag}{i}" if i in positions else w for i, w in enumerate(text.split())
    )


BENCHMARK_ITEMS = [
    (2, prose(900, 30)),
    (2, prose(900, 30)),
    (10, prose(900, 14) + " " + prose(901, 9)),
    (10, "What is 2+2, Éa?"),
    (None, prose(902, 12)),
    (11, None),
    (12, "?! ..."),
]

TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "one",
    "two  WORDS",
    "Two\nwords",
    "no\xa0break or\x85other space 😀 counts",
    prose(1),
    prose(1),
    prose(1).title().replace(" ", "\n", 20),
    replace_words(prose(1), 40),
    prose(2, 200),
    replace_words(prose(2, 200), 20, 60, 100),
    replace_words(prose(2, 200), 20, 60, 100, 130, 150, 170),
    prose(3, 6_000),
    "x" * 100_000,
    "again and " * 3_000,
    "a line\n\n \na line\na line\r\n \nanother #$ <line> | & more % words *",
    f"{prose(4)} {prose(900, 30).upper()}. {prose(5)}",
    f"{prose(6)}; WHAT is (2*2)... Éa! {prose(902, 11)}",
    f"what is 2 2 éa {prose(900, 9)} {prose(7)}",
    prose(900, 25),
    # Fake credentials for testing.
    f'😀 Token = "{"ab12" * 8}", passwd:short api_KEY\'=AKIA{"Z9" * 8} ſecret=longenough',
]

DOCUMENTS = [
    *[(n, text, "en", f"src{n % 3}", len(text or "")) for n, text in enumerate(TEXTS)],
    *[(100, prose(8), "en", "src0", len(prose(8)))] * 3,
    (100, prose(9), None, None, None),
    (None, prose(10), "xx", "", -1),
    (None, prose(1), "en", "src1", 0),
    (-5, replace_words(prose(8), 0), "en", "src2", 0),
]

ARTICLE_TEMPLATE = "<nav><a href=/>Home</a></nav><article><h1>{}</h1><p>{}</p></article><footer>Us</footer>"

PAGES = [
    (1, "https://WWW.Example.com/en/1?x=1", ARTICLE_TEMPLATE.format("One", prose(11))),
    (2, "http://blog.example.com/en/", ARTICLE_TEMPLATE.format("Two", prose(12))),
    (3, "http://example.com", ARTICLE_TEMPLATE.format("One", prose(11))),
    (3, "http://example.com", ARTICLE_TEMPLATE.format("One", prose(11))),
    (4, "http://notexample.com/en/x", None),
    (5, "ftp://a.net/es/#://b.com/", ""),
    (
        6,
        "http://É.net/fr\n/x y\r\nWARC-Type: forged",
        "<p>Ünï 😀\r\n\r\nWARC/1.1\r\n\r\n",
    ),
    (7, "example.com/en/", "<p>" + "long " * 100_000),
    (8, None, "<div>" * 2_000 + "deep"),
    (9, "://com/?" + "a=1&" * 5_000, "\0"),
    (None, "", "\0"),
]

TABLES = {"documents": DOCUMENTS, "benchmark": BENCHMARK_ITEMS, "pages": PAGES}
