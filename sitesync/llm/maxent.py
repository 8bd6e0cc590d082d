"""A maximum-entropy model of the next symbol, with hashed features and a class-factored softmax.

See Goodman, "Classes for fast maximum entropy training" (2001), and, for feature hashing, Mikolov
et al., "Strategies for training large scale neural network language models" (2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from sitesync.llm.arrays import mix, concat_ranges

# Small enough for a chunk's logits to fit in the CPU cache.
_SYMBOL_CHUNK_SIZE = 1 << 13
# Large enough to amortize loading a row of counts into the cache, small enough to fit beside it.
_COUNT_CHUNK_SIZE = 1 << 16
# 2**32 divided by the golden ratio, which spreads consecutive classes evenly over the table.
_CLASS_STRIDE = 0x9E3779B9


@dataclass(frozen=True)
class ModelShape:
    """Feature templates and class hierarchy of a model. Model size is independent of the corpus.

    Each of the ``templates`` lists the distances of the context words that form a feature: by
    default a bigram, a trigram and two skip-grams. A symbol is predicted by a hierarchical softmax
    with ``depth`` levels of ``branching`` branches: its class, its subclass and so on. Each
    template hashes its features, together with the parent class, into ``2**table_bits`` slots of
    ``branching`` weights.
    """

    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    branching: int = 8
    depth: int = 4
    table_bits: int = 16

    @property
    def symbols(self) -> int:
        return self.branching**self.depth

    @property
    def table(self) -> tuple[int, int, int, int]:
        """Shape of a count table: (template, branch pair, slot, branch within the pair)."""
        return len(self.templates), (self.branching + 1) // 2, 1 << self.table_bits, 2


@dataclass(frozen=True)
class MaxEnt:
    """Model parameters: per-level log ``priors`` and ``weights`` by (template, slot, branch)."""

    shape: ModelShape
    priors: tuple[np.ndarray, ...]
    weights: np.ndarray

    @classmethod
    def untrained(cls, shape: ModelShape, masses: np.ndarray) -> MaxEnt:
        """Create a unigram model that predicts each symbol in proportion to its mass."""
        class_masses = (
            masses.reshape(shape.branching**level, shape.branching, -1).sum(axis=2)
            for level in range(shape.depth)
        )
        # Branches are stored in pairs, so pad an odd branching factor with a zero-mass branch.
        padded = [
            np.pad(mass, ((0, 0), (0, shape.branching % 2))) for mass in class_masses
        ]
        with np.errstate(divide="ignore"):
            priors = tuple(np.log(mass).astype(np.float32) for mass in padded)
        n_templates, n_pairs, n_slots, _ = shape.table
        return cls(
            shape, priors, np.zeros((n_templates, n_slots, 2 * n_pairs), np.float32)
        )

    def moved(self, step: np.ndarray) -> MaxEnt:
        """Return a new model with ``step``, given in count-table layout, added to the weights."""
        weights = (
            step.swapaxes(1, 2)
            .astype(np.float32, order="C")
            .reshape(self.weights.shape)
        )
        weights += self.weights
        return MaxEnt(self.shape, self.priors, weights)

    def contexts(self, word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Hash each word's preceding context per template, without crossing text boundaries."""

        def lag(values: np.ndarray, distance: int) -> np.ndarray:
            shifted = np.roll(values, distance)
            shifted[concat_ranges(offsets[:-1], np.diff(offsets).clip(0, distance))] = 0
            return shifted

        word_hashes = word_hashes.astype(np.uint64) + 1
        unigrams = mix(word_hashes)
        hashes = np.zeros((len(self.shape.templates), len(word_hashes)), np.uint64)
        for context, distances in zip(hashes, self.shape.templates, strict=True):
            if distances:
                context[:] = lag(unigrams, distances[0])
            for distance in distances[1:]:
                context[:] = mix(context + lag(word_hashes, distance))
            context >>= 32
        return hashes.view(np.int64)

    def log10_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        log_probs = np.zeros(len(symbols))
        for level in range(self.shape.depth):
            for chunk, _, branches, probs in self._choices(level, contexts, symbols):
                flat_indices = branches * len(branches) + np.arange(len(branches))
                log_probs[chunk] += np.log10(probs.take(flat_indices))
        return log_probs

    def add_counts(
        self, counts: np.ndarray, contexts: np.ndarray, symbols: np.ndarray
    ) -> None:
        """Accumulate each weight's observed and expected counts, whose difference is the gradient."""
        for start in range(0, len(symbols), _COUNT_CHUNK_SIZE):
            chunk = slice(start, start + _COUNT_CHUNK_SIZE)
            self._count(counts, contexts[:, chunk], symbols[chunk])

    def _count(
        self, counts: np.ndarray, contexts: np.ndarray, symbols: np.ndarray
    ) -> None:
        """Accumulate the counts for one chunk.

        Each pair of probabilities is added as one complex number, which halves the scatter writes.
        """
        slots = np.empty(contexts.shape, np.int64)
        branch_offsets = np.empty(len(symbols), np.int64)
        prob_pairs = np.empty((counts.shape[2], len(symbols)), complex)
        for level in range(self.shape.depth):
            for chunk, chunk_slots, branches, probs in self._choices(
                level, contexts, symbols
            ):
                slots[:, chunk] = chunk_slots
                prob_pairs.real[:, chunk], prob_pairs.imag[:, chunk] = (
                    probs[::2],
                    probs[1::2],
                )
                branch_offsets[chunk] = (
                    branches & ~1
                ) << self.shape.table_bits | branches & 1
            for observed, expected, slot in zip(*counts, slots, strict=True):
                np.add.at(observed.reshape(-1), 2 * slot + branch_offsets, 1.0)
                for row, pair in zip(expected, prob_pairs, strict=True):
                    np.add.at(row.reshape(-1).view(complex), slot, pair)

    def _choices(
        self, level: int, contexts: np.ndarray, symbols: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each chunk's slice, slots, observed branches and softmax output at ``level``."""
        branching = self.shape.branching
        prior = self.priors[level]
        paths = np.arange(self.shape.symbols) // branching ** (
            self.shape.depth - level - 1
        )
        symbol_to_class, symbol_to_branch = np.divmod(paths, branching)
        for start in range(0, len(symbols), _SYMBOL_CHUNK_SIZE):
            chunk = slice(start, start + _SYMBOL_CHUNK_SIZE)
            classes = symbol_to_class.take(symbols[chunk])
            slots = contexts[:, chunk] + (classes + len(prior)) * _CLASS_STRIDE
            slots &= (1 << self.shape.table_bits) - 1
            logits = prior.take(classes, axis=0)
            for weights, slot in zip(self.weights, slots, strict=True):
                logits += weights.take(slot, axis=0)
            probs = np.ascontiguousarray(logits.T)
            probs -= probs.max(axis=0)
            np.exp(probs, out=probs)
            probs /= probs.sum(axis=0)
            yield chunk, slots, symbol_to_branch.take(symbols[chunk]), probs
