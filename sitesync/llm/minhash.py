"""Word shingling, circulant MinHash signatures and LSH banding.

See Li and Li, "C-MinHash: improving minwise hashing with circulant permutation" (2022).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sitesync.llm.arrays import (
    mix,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    window_hashes,
    window_ids,
)
from sitesync.llm.words import Words

_SHINGLE_CHUNK_SIZE = 512


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash with ``bands * rows`` coordinates from two permutations of size ``2**domain_bits``.

    The initial permutation maps a text's shingles to positions. Coordinate ``k`` is the minimum of
    the second permutation over those positions after a circular shift by ``k``. With the defaults,
    two sets with Jaccard similarity 0.75 share no band with probability ``(1 - 0.75**4)**48``,
    about one in a hundred million.
    """

    shingle_words: int = 5
    bands: int = 48
    rows: int = 4
    domain_bits: int = 22
    seed: int = 0

    def shingle_sets(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle ids, and the per-text offsets.

        The ids are collision-free, but only comparable within the batch.
        """
        padded, starts, offsets = self._shingle_starts(words, words.ids + 1)
        keys = np.sort(
            segment_ids(offsets) << 32 | window_ids(padded, self.shingle_words)[starts]
        )
        keys = keys[run_offsets(keys)[:-1]]
        return keys & 0xFFFFFFFF, np.searchsorted(keys >> 32, np.arange(len(offsets)))

    def shingle_hashes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every shingle of every text, and the per-text offsets."""
        padded, starts, offsets = self._shingle_starts(words, words.hashes())
        return mix(window_hashes(padded, self.shingle_words)[starts]), offsets

    def sign(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and MinHash signature."""
        shingles, offsets = self.shingle_hashes(words)
        initial_perm, rotations = _build_permutations(
            self.domain_bits, self.bands * self.rows, self.seed
        )
        positions = initial_perm[shingles >> (64 - self.domain_bits)]
        signatures = np.full(
            (len(words.counts), rotations.shape[1]), len(initial_perm), np.uint32
        )
        sizes = np.diff(offsets)
        for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
            sorted_shingles = np.sort(shingles[start:end])
            sizes[text_idx] -= np.count_nonzero(
                sorted_shingles[1:] == sorted_shingles[:-1]
            )
            for chunk_start in range(start, end, _SHINGLE_CHUNK_SIZE):
                values = rotations[
                    positions[chunk_start : min(chunk_start + _SHINGLE_CHUNK_SIZE, end)]
                ]
                np.minimum(
                    signatures[text_idx], values.min(axis=0), out=signatures[text_idx]
                )
        return sizes, signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature, together with its band number, to an LSH bucket."""
        hashes = np.arange(1, self.bands + 1)
        for coordinates in signatures.reshape(-1, self.bands, self.rows).transpose(
            2, 0, 1
        ):
            hashes = mix(hashes) + coordinates
        return hashes.view(np.int64)

    def _shingle_starts(
        self, words: Words, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-pad short texts and return the padded values, shingle starts and per-text offsets."""
        counts = words.counts
        n_shingles = np.maximum(counts - self.shingle_words + 1, counts > 0)
        padded_offsets = sizes_to_offsets(np.maximum(counts, self.shingle_words))
        padded = np.zeros(padded_offsets[-1], values.dtype)
        padded[concat_ranges(padded_offsets[:-1], counts)] = values
        return (
            padded,
            concat_ranges(padded_offsets[:-1], n_shingles),
            sizes_to_offsets(n_shingles),
        )


@lru_cache(maxsize=1)
def _build_permutations(
    bits: int, coordinates: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation, and the circulant one's values by (position, shift)."""
    rng = np.random.default_rng(seed)
    initial_perm, circulant_perm = (
        rng.permutation(np.arange(1 << bits, dtype=np.uint32)) for _ in range(2)
    )
    return initial_perm, sliding_window_view(
        np.resize(circulant_perm, len(circulant_perm) + coordinates), coordinates
    )
