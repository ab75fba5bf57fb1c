"""Segmentation lattices of words over a fixed subword vocabulary, with forward-backward sums over them."""

from __future__ import annotations

import base64
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from sigsieve.llm.arrays import to_flat_bytes, lengths_to_offsets, spans, split_words

# A pass takes one step per byte of the longest chunk, so longer words are split at positions that no piece spans,
# which leaves the sums unchanged.
LONG_WORD_BYTES = 128

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def split_letter_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on non-letter ASCII characters and lowercase A-Z. Return the words and each text's offset in them."""
    return split_words(texts, _NORMALISATION_TABLE)


class Vocabulary:
    """A trie of byte-level pieces. Every single byte is a piece, so every word has a segmentation."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        nodes, edges = {b"": 0}, []
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    edges.append(nodes[piece[: end - 1]] << 8 | piece[end - 1])
                    nodes[piece[:end]] = len(edges)
        self._edges = pd.Index(edges)
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load the pieces of a tiktoken rank file that can occur in a normalised word with its leading space."""
        pieces = (
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
        )
        return cls(
            [
                piece
                for piece in pieces
                if piece
                and piece == piece.translate(_NORMALISATION_TABLE)
                and b" " not in piece[1:]
            ]
        )

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding byte, or 0 where the trie has no such edge."""
        return self._edges.get_indexer(nodes << 8 | next_bytes) + 1

    def reach(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each of `starts`, return an upper bound on the end offset of any piece that begins there."""
        max_ends = starts + 1
        active = np.arange(len(starts))
        node = np.zeros(len(starts), np.int64)
        length = 0
        while len(active):
            node = self.follow(node, data.take(starts[active] + length, mode="clip"))
            length = length + 1
            active, node = active[node > 0], node[node > 0]
            matched = active[self.piece_at[node] >= 0]
            max_ends[matched] = starts[matched] + length
        return max_ends


class Lattice:
    """All occurrences of vocabulary pieces in a batch of words, each word prefixed with a space.

    Positions lie between bytes. Every segmentation passes through any position that no piece spans, so a word's sum
    factorises into a product over the chunks between such positions. Step `k` holds the pieces that end after the
    `k`-th byte of their chunk, so a pass is vectorised across all chunks.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = to_flat_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        lengths = np.diff(offsets) + 1
        offsets = lengths_to_offsets(lengths)
        is_long = lengths > LONG_WORD_BYTES
        long_word_pos = spans(offsets[:-1][is_long], lengths[is_long])
        boundaries = np.union1d(
            offsets,
            long_word_pos[
                np.maximum.accumulate(vocabulary.reach(data, long_word_pos))
                == long_word_pos + 1
            ]
            + 1,
        )
        sizes = np.diff(boundaries)
        longest_first = np.argsort(-sizes, kind="stable")
        self._word = (np.searchsorted(offsets, boundaries, "right") - 1)[longest_first]
        self._n_words = len(words)
        self._n_pieces = len(vocabulary.pieces)
        starts = boundaries[longest_first]
        sizes = sizes[longest_first]

        # Position k of chunk c has flat index `self._rows[k] + c`, as the chunks with at least k bytes sort first.
        self._reaching = np.searchsorted(
            -sizes, -np.arange(sizes.max(initial=0) + 1), "right"
        )
        self._rows = lengths_to_offsets(self._reaching)
        self._ends = self._rows[sizes] + np.arange(len(sizes))
        self._steps = []
        chunk = origin = node = np.empty(0, np.int64)
        for pos, n_active_chunks in enumerate(self._reaching[1:]):
            active_chunks = np.arange(n_active_chunks)
            continuing = np.flatnonzero((node > 0) & (chunk < n_active_chunks))
            chunk = np.concatenate([chunk[continuing], active_chunks])
            origin = np.concatenate(
                [origin[continuing], self._rows[pos] + active_chunks]
            )
            node = vocabulary.follow(
                np.concatenate([node[continuing], 0 * active_chunks]),
                data[starts[chunk] + pos],
            )
            piece = vocabulary.piece_at[node]
            matched = np.flatnonzero(piece >= 0)
            self._steps.append((chunk[matched], origin[matched], piece[matched]))

    def _row(self, values: np.ndarray, pos: int) -> np.ndarray:
        return values[self._rows[pos] : self._rows[pos + 1]]

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each position's forward log probability, summed over all segmentations of the preceding bytes."""
        alpha = np.zeros(self._rows[-1])
        for pos, (chunk, origin, piece) in enumerate(self._steps):
            scale = self._row(alpha, pos)[: self._reaching[pos + 1]]
            total = np.bincount(
                chunk, np.exp(alpha[origin] + log_probs[piece] - scale[chunk])
            )
            self._row(alpha, pos + 1)[:] = scale + np.log(total)
        return alpha

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalised over all its segmentations."""
        return np.bincount(
            self._word, self._forward(log_probs)[self._ends], self._n_words
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighting the words by `word_counts`."""
        alpha = self._forward(log_probs)
        counts = np.zeros(self._n_pieces)
        position_counts = np.zeros(len(alpha))
        position_counts[self._ends] = word_counts[self._word]
        for pos, (chunk, origin, piece) in reversed(list(enumerate(self._steps, 1))):
            edge_probs = np.exp(
                alpha[origin] + log_probs[piece] - self._row(alpha, pos)[chunk]
            )
            edge_counts = self._row(position_counts, pos)[chunk] * edge_probs
            position_counts[origin] += edge_counts
            counts += np.bincount(piece, edge_counts, self._n_pieces)
        return counts
