"""Test theoretical sketch properties and compare near-duplicate groups with all-pairs results."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from millrace.llm import near_duplicates, queries, queries_sql, sketches
from millrace.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.odd_rows import replace_words, prose


def brute_force_components(
    texts: list[str], shingle_size: int, threshold: Fraction
) -> list[int]:
    shingles = [
        set(zip(*[text.split()[offset:] for offset in range(shingle_size)]))
        for text in texts
    ]
    roots = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if len(shingles[i] & shingles[j]) >= threshold * len(shingles[i] | shingles[j]):
            min_root, max_root = sorted([roots[i], roots[j]])
            roots = [min_root if root == max_root else root for root in roots]
    return roots


def generate_random_hashes(seed: int, size: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


@pytest.mark.parametrize("size", [1, 2, 30, 5_000])
def test_sketch_has_no_empty_bins_and_union_is_elementwise_minimum(size):
    left = generate_random_hashes(1, size)
    right = generate_random_hashes(2, 3)
    signatures = [sketches.similarity_sketch(hashes, 160) for hashes in (left, right)]
    assert sketches.EMPTY_BIN not in signatures[0]
    assert (
        sketches.similarity_sketch(np.append(left, right), 160)
        == np.minimum(*signatures)
    ).all()


@pytest.mark.parametrize("size", [10, 100, 2_000])
def test_jaccard_estimate_is_unbiased_and_within_minhash_variance(size):
    def estimate_jaccard(seed: int) -> float:
        union = generate_random_hashes(seed, size)
        subsets = union[size // 10 :], union[: -size // 10]
        return np.equal(
            *[sketches.similarity_sketch(subset, 160) for subset in subsets]
        ).mean()

    estimates = [estimate_jaccard(seed) for seed in range(200)]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.var(estimates) <= 1.25 * 0.8 * 0.2 / 160


def test_pair_at_threshold_is_linked_across_matrix_slices(monkeypatch):
    monkeypatch.setattr(sketches, "MATRIX_CELLS", 12)
    hashes_a = generate_random_hashes(1, 20)
    hashes_b = generate_random_hashes(2, 20)
    groups = sketches.similarity_components(
        [hashes_a, hashes_b, hashes_a[:17], hashes_b[:16]], Fraction(85, 100)
    )
    assert list(groups) == [0, 1, 0, 3]


def test_components_match_sql(spark, corpus):
    components_df = queries.near_duplicate_components(spark, corpus)
    assert_matches_sql(components_df, queries_sql.NEAR_DUPLICATE_COMPONENTS, corpus)


def test_groups_match_brute_force_with_skewed_buckets(frame, no_broadcast):
    rng = random.Random(5)
    base_text = prose(1, 200)
    passage = prose(2, 150)
    borderline = [
        replace_words(base_text, *rng.sample(range(200), 4), tag=f"a{n}x")
        for n in range(60)
    ]
    variants = [
        replace_words(text, rng.randrange(200), tag="b") for text in borderline[:20]
    ]
    chain = [
        replace_words(prose(3, 200), *range(0, 10 * steps, 10)) for steps in range(20)
    ]
    shared_passage_texts = [f"{passage} {prose(100 + n, 10 + n)}" for n in range(60)]
    texts = [*borderline, *variants, *chain, *shared_passage_texts, *[prose(4)] * 80]
    rng.shuffle(texts)
    docs_df = frame("doc_id long, text string", *enumerate(texts))
    groups_df = near_duplicate_groups(docs_df, SimilarityConfig(block_texts=8))
    expected = brute_force_components(texts, 5, Fraction(4, 5))
    assert_rows(groups_df.select("doc_id", "component_id"), enumerate(expected))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of texts passed to each verification round."""
    original_verify = near_duplicates._links_within_tiles
    counts = []

    def count_and_verify(tiled_df, config):
        counts.append(tiled_df.count())
        return original_verify(tiled_df, config)

    monkeypatch.setattr(near_duplicates, "_links_within_tiles", count_and_verify)
    return counts


def test_finds_near_duplicates_split_across_initial_blocks(frame, compared):
    # A single one-row LSH band puts nearly all texts with this passage into the same bucket.
    originals = [f"{prose(1, 170)} {prose(100 + n, 30)}" for n in range(30)]
    texts = [*originals, *(replace_words(text, 199) for text in originals)]
    config = SimilarityConfig(bands=1, miss_rate=0.21, block_texts=4)
    groups_df = near_duplicate_groups(
        frame("doc_id long, text string", *enumerate(texts)), config
    )
    assert_rows(
        groups_df.select("doc_id", "component_id"), [(n, n % 30) for n in range(60)]
    )
    assert compared[1] > 0


def test_skips_comparisons_between_groups_that_only_share_a_passage(frame, compared):
    originals = [f"{prose(1, 140)} {prose(100 + n, 60)}" for n in range(100)]
    texts = [*originals, *(replace_words(text, 170) for text in originals)]
    docs_df = frame("doc_id long, text string", *enumerate(texts))
    groups_df = near_duplicate_groups(docs_df, SimilarityConfig(block_texts=8))
    assert_rows(
        groups_df.select("doc_id", "component_id"), [(n, n % 100) for n in range(200)]
    )
    assert compared[1] <= 2


def test_deduplication_keeps_one_row_per_group_with_all_columns(frame):
    expected = [
        (1, prose(1), "a"),
        (5, prose(2), "b"),
        (5, prose(3), "c"),
        (None, prose(4), "d"),
        (7, None, "e"),
        (7, None, "e"),
        (8, "", "f"),
    ]
    duplicates = [
        (1, prose(1), "a"),
        (2, replace_words(prose(1), 0), "x"),
        (None, prose(2), "y"),
        expected[3],
    ]
    docs_df = frame("doc_id long, text string, text_key string", *duplicates, *expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == ["doc_id", "text", "text_key"]
    assert_rows(deduplicated_df, expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_bands_satisfy_configured_miss_rate(threshold):
    config = SimilarityConfig(threshold)
    assert (1 - threshold**config.band_rows) ** config.bands <= config.miss_rate
