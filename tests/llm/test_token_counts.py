"""Test token counts against brute-force segmentation and the SentencePiece encoder."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from millrace.llm import queries
from millrace.llm.token_counts import (
    count_tokens,
    piece_scores,
    read_model,
    token_totals,
)
from millrace.llm.unigram import PreTokenTrie, UnigramVocabulary
from tests.brute_force import read_table
from tests.compare import assert_rows, get_explain_output, collect_rows

# Piece types in a SentencePiece model file.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialise a unigram model with the given piece scores, byte fallback and no normalisation."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *[encode_piece(f"<0x{n:02X}>", 0, BYTE) for n in range(256)],
    ]
    pieces += [encode_piece(text, score, NORMAL) for text, score in scores.items()]
    unigram_byte_fallback_spec = b"\x18\x01\x98\x02\x01"
    keep_whitespace_spec = b"\x20\x00"
    return b"".join(
        [
            *pieces,
            encode_field(2, unigram_byte_fallback_spec),
            encode_field(3, keep_whitespace_spec),
        ]
    )


def enumerate_segmentations(
    word: str, scores: dict[str, float]
) -> list[tuple[float, int]]:
    if not word:
        return [(0.0, 0)]
    end_offsets = [end for end in range(1, len(word) + 1) if word[:end] in scores]
    return [
        (scores[word[:end]] + score, count + 1)
        for end in end_offsets
        for score, count in enumerate_segmentations(word[end:], scores)
    ]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return SentencePieceProcessor(model_proto=read_model(spark))


def test_trie_finds_highest_scoring_segmentation():
    rng = random.Random(2)
    words = ["".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(500)]
    scores = {
        piece: -rng.uniform(1, 9)
        for piece in [*"abc", *(word[:4] for word in words[:30])]
    }
    vocabulary = UnigramVocabulary(scores, False)
    expected_counts = [max(enumerate_segmentations(word, scores))[1] for word in words]
    assert list(PreTokenTrie(words, vocabulary).terminal_counts) == expected_counts
    assert list(map(vocabulary.count, words)) == expected_counts


def test_trie_matches_direct_counts_with_ties_and_unknown_characters():
    rng = random.Random(3)
    vocabulary = UnigramVocabulary(
        {"a": -1, "b": -1, "ab": -2, "bab": -3, "aé": -20, "😀b": -2}, True
    )
    words = ["".join(rng.choices("aabbé😀€", k=rng.randint(0, 80))) for _ in range(500)]
    assert list(PreTokenTrie(words, vocabulary).terminal_counts) == [
        *map(vocabulary.count, words)
    ]


def test_shared_prefixes_are_scored_once():
    vocabulary = UnigramVocabulary({"a": -1.5, "b": -1.5, "ab": -2.5}, True)
    trie = PreTokenTrie(["abab", "aba", "abb", "abé"], vocabulary)
    assert list(trie.terminal_counts) == [2, 2, 2, 3]
    assert trie.nodes == len({"", "a", "ab", "aba", "abab", "abb", "abé"})


def test_counts_match_sentencepiece_unigram_encoder(spark, corpus, vocabulary):
    encoder = SentencePieceProcessor(
        model_proto=build_unigram_model(piece_scores(vocabulary))
    )
    docs = read_table(corpus, "documents")
    counts_df = queries.document_tokens(spark, corpus).select("doc_id", "n_tokens")
    assert_rows(
        counts_df,
        [(doc["doc_id"], len(encoder.encode(doc["text"] or ""))) for doc in docs],
    )
    assert "Exchange" not in get_explain_output(counts_df)


def test_counts_from_merge_ranks_approximate_bpe_encoder(spark, small_dir, vocabulary):
    expected_token_count = sum(
        len(vocabulary.encode(doc["text"]))
        for doc in read_table(small_dir, "documents")
    )
    ((doc_count, token_count, _),) = collect_rows(
        token_totals(queries.document_tokens(spark, small_dir), [])
    )
    assert doc_count == 200 and token_count == pytest.approx(
        expected_token_count, rel=0.05
    )


def test_preserves_unigram_scores_and_overwrites_conflicting_columns(frame):
    model = build_unigram_model({"▁": -1.5, "a": -1.5, "aa": -3.25, "▁a": -2.5})
    docs_df = frame("body string, n_tokens string", ("aaa  a", "old"), (None, "old"))
    counts_df = count_tokens(docs_df.coalesce(1), model, text="body", trie_words=1)
    assert_rows(counts_df, [("aaa  a", 2, 5), (None, 0, 0)])
    with pytest.raises(ValueError, match="several words"):
        count_tokens(docs_df, build_unigram_model({"a▁a": -1.5}), text="body")
