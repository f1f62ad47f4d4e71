"""Batched Viterbi segmentation for unigram models (Kudo, 2018), scoring each shared prefix once.

The best score of a prefix is independent of what follows, so it can be cached in a trie node. The
trie is built level by level, so scoring can be vectorised over all nodes at the same depth.
"""

import math
from collections import deque
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

# A trie edge packs the parent ID into the high bits and the code point into this many low bits.
CHARACTER_BITS = 21

# Longer words gain little from prefix sharing and are segmented individually, with the same result.
MAX_DEPTH = 64


class UnigramVocabulary:
    """Scored pieces stored in a reversed trie, for looking up the pieces that end at a position.

    An out-of-vocabulary character counts as one token, or one per UTF-8 byte with
    ``byte_fallback``. Ties between segmentations are broken in favour of the longer final piece.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._edges: dict[int, int] = {}
        terminal_scores = {}
        for piece, score in scores.items():
            state = 0
            for character in reversed(piece):
                edge = state << CHARACTER_BITS | ord(character)
                state = self._edges.setdefault(edge, len(self._edges) + 1)
            terminal_scores[state] = score
        self._edge_index = pd.Index(list(self._edges), np.int64)
        self.gains = np.array(
            [
                terminal_scores.get(state, -math.inf)
                for state in range(len(self._edges) + 1)
            ]
        )
        self.unknown_gain = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._longest = max(map(len, scores), default=1)
        self._byte_limits = [0x80, 0x800, 0x10000] if byte_fallback else []

    def step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Advance each state one character to the left, or to 0 if no piece has that suffix."""
        return self._edge_index.get_indexer(states << CHARACTER_BITS | characters) + 1

    def unknown_tokens(self, characters: np.ndarray | int) -> np.ndarray:
        """Return the number of tokens needed to encode each out-of-vocabulary character."""
        return 1 + np.searchsorted(self._byte_limits, characters, side="right")

    def count(self, word: str) -> int:
        """Count the tokens in a word of any length, using constant memory."""
        lookback = deque([(0.0, 0)], self._longest)
        for end in range(len(word)):
            state, best_score, best_count = 0, -math.inf, 0
            for offset, (score, count) in enumerate(lookback):
                state = self._edges.get(
                    state << CHARACTER_BITS | ord(word[end - offset]), 0
                )
                piece_score = self.gains.item(state)
                if not offset and piece_score == -math.inf:
                    best_score = score + self.unknown_gain
                    best_count = count + int(self.unknown_tokens(ord(word[end])))
                elif score + piece_score >= best_score:
                    best_score = score + piece_score
                    best_count = count + 1
                if not state:
                    break
            lookback.appendleft((best_score, best_count))
        return lookback[0][1]


class _TrieLevel(NamedTuple):
    """Trie nodes at one depth, with the score and token count of each one's best segmentation."""

    parents: np.ndarray
    characters: np.ndarray
    scores: np.ndarray
    counts: np.ndarray


class PreTokenTrie:
    """A trie of distinct words. ``terminal_counts`` holds their token counts in input order."""

    def __init__(self, words: Sequence[str], vocabulary: UnigramVocabulary):
        self._vocabulary = vocabulary
        zero = np.zeros(1, np.int64)
        self._levels = [_TrieLevel(zero, zero, np.zeros(1), zero)]
        self.terminal_counts = np.zeros(len(words), np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = np.cumsum(lengths) - lengths
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        for word_id in np.flatnonzero(lengths > MAX_DEPTH):
            self.terminal_counts[word_id] = vocabulary.count(words[word_id])

        active_ids = np.flatnonzero((lengths > 0) & (lengths <= MAX_DEPTH))
        nodes = np.zeros(len(active_ids), np.int64)
        while len(active_ids):
            depth = len(self._levels)
            characters = code_points[offsets[active_ids] + depth - 1]
            nodes, edges = pd.factorize(nodes << CHARACTER_BITS | characters)
            self._levels.append(self._forward(*np.divmod(edges, 1 << CHARACTER_BITS)))
            at_end = lengths[active_ids] == depth
            self.terminal_counts[active_ids[at_end]] = self._levels[-1].counts[
                nodes[at_end]
            ]
            active_ids = active_ids[~at_end]
            nodes = nodes[~at_end]

    @property
    def nodes(self) -> int:
        """The number of scored prefixes, including the empty prefix at the root."""
        return sum(len(level.scores) for level in self._levels)

    def _forward(self, parents: np.ndarray, characters: np.ndarray) -> _TrieLevel:
        """Score new nodes by maximising an ancestor's score plus the connecting piece's score."""
        vocabulary = self._vocabulary
        parent_level = self._levels[-1]
        states = vocabulary.step(np.zeros_like(parents), characters)
        unk_scores = np.where(
            np.isinf(vocabulary.gains[states]), vocabulary.unknown_gain, -np.inf
        )
        scores = parent_level.scores[parents] + unk_scores
        counts = parent_level.counts[parents] + vocabulary.unknown_tokens(characters)
        nodes, ancestors = np.arange(len(parents)), parents
        for level in reversed(self._levels):
            nodes, ancestors, states = (
                array[states > 0] for array in (nodes, ancestors, states)
            )
            if not len(nodes):
                break
            candidate_scores = level.scores[ancestors] + vocabulary.gains[states]
            update_mask = candidate_scores >= scores[nodes]
            scores[nodes[update_mask]] = candidate_scores[update_mask]
            counts[nodes[update_mask]] = level.counts[ancestors[update_mask]] + 1
            states = vocabulary.step(states, level.characters[ancestors])
            ancestors = level.parents[ancestors]
        return _TrieLevel(parents, characters, scores, counts)
