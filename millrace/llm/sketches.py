"""Numeric routines for near-duplicate detection on a single text or a bounded block of texts."""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# A sketch value packs the round number into the high bits and a hash into this many low bits.
VALUE_BITS = 48
EMPTY_BIN = np.iinfo(np.uint64).max

# Maximum number of cells per slice of a block's incidence matrix.
MATRIX_CELLS = 2**22


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * MIX_FACTORS[1]
    return values ^ (values >> 31)


def shingle_set(text: bytes | None, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a UTF-8 text's word shingles.

    The text is lower-cased (A-Z only) and split on ASCII whitespace. A non-blank text with fewer
    than ``shingle_size`` words produces a single shingle.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    shingle_size = min(shingle_size, len(words))
    num_shingles = len(words) - shingle_size + 1
    shingles = hashes[:num_shingles]
    for offset in range(1, shingle_size):
        shingles = shingles * GOLDEN_GAMMA + hashes[offset : offset + num_shingles]
    shingles = np.sort(shingles)
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def similarity_sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Compute the fast similarity sketch of a non-empty set (Dahlgaard, Knudsen and Thorup, 2017).

    Each of the first ``bins`` rounds hashes every element to a bin and a value, and each bin keeps
    the minimum value from the earliest round that hit it. Round ``bins + j`` assigns all elements
    to bin ``j``, so no bin stays empty. Two sketches match in a bin with probability equal to the
    Jaccard similarity, with Chernoff bounds on the number of matches. Runs in O(n + bins log bins).
    """

    def hash_rounds(rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rounds = rounds.astype(np.uint64)[:, None]
        hashes = mix64(shingles ^ ((rounds + 1) * GOLDEN_GAMMA))
        return hashes, (rounds << VALUE_BITS) | (hashes >> (64 - VALUE_BITS))

    sketch = np.full(bins, EMPTY_BIN)
    # Later rounds never overwrite a value, so extra rounds in a batch do not affect the result.
    rounds_per_batch = math.ceil(bins * (math.log(bins) + 2) / len(shingles))
    for start in range(0, bins, rounds_per_batch):
        hashes, values = hash_rounds(
            np.arange(start, min(start + rounds_per_batch, bins))
        )
        bin_indices = ((hashes & 0xFFFFFFFF) * bins) >> 32
        np.minimum.at(sketch, bin_indices.ravel().view(np.int64), values.ravel())
        if sketch.max() != EMPTY_BIN:
            return sketch
    empty_bins = np.flatnonzero(sketch == EMPTY_BIN)
    sketch[empty_bins] = hash_rounds(bins + empty_bins)[1].min(axis=1)
    return sketch


def band_keys(shingles: np.ndarray, bands: int, rows_per_band: int) -> np.ndarray:
    """Return one signed 64-bit key per LSH band of the sketch, or no keys for an empty set."""
    if not len(shingles):
        return np.empty(0, np.int64)
    sketch = similarity_sketch(shingles, bands * rows_per_band)
    return mix64(sketch).reshape(bands, rows_per_band).sum(axis=1).view(np.int64)


def similarity_components(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Label each non-empty set with the smallest set index in its connected component.

    Two sets are adjacent if their exact Jaccard similarity is at least ``threshold``.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_sizes(sets, sizes)
    unions = sizes[:, None] + sizes - intersections
    adjacency = intersections * threshold.denominator >= unions * threshold.numerator
    labels = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets via incidence matrix products."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    equals_previous = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = equals_previous | np.append(equals_previous[1:], False)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    slice_width = max(MATRIX_CELLS // len(sets), 1)
    num_columns = int(columns.max(initial=-1)) + 1
    for start in range(0, num_columns, slice_width):
        entries = slice(*np.searchsorted(columns, [start, start + slice_width]))
        incidence = np.zeros(
            (len(sets), min(slice_width, num_columns - start)), np.float32
        )
        incidence[set_ids[entries], columns[entries] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
