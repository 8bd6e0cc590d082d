"""A hierarchical maximum-entropy model over any number of tokens that share a symbol.

Tokens occupy consecutive integer spans, each of width count plus one. A symbol's interval is
bisected recursively into a binary tree, and hashed context features weight the branches at each
node. A token's probability is the sum over the nodes that tile its span. A symbol's token
probabilities therefore sum to 1 in every context, and scoring a token needs only its own span
rather than the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from sitesync.llm.arrays import mix, segment_ids, run_offsets
from sitesync.llm.maxent import ModelShape

# Enough tokens to amortize loading a template's weights into the CPU cache, yet fit beside them.
_TOKEN_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class WordChoiceModel:
    """Holds ``weights`` by template and hash slot, which add to the upper branch's log odds.

    The ``spans`` arguments have four rows: symbol start, symbol end, token start and token end.
    """

    weights: np.ndarray

    @classmethod
    def untrained(cls, shape: ModelShape) -> WordChoiceModel:
        """Return a model that ignores context and predicts tokens in proportion to their width."""
        return cls(np.zeros((len(shape.templates), 4 << shape.table_bits), np.float32))

    def moved(self, step: np.ndarray) -> WordChoiceModel:
        return WordChoiceModel((self.weights + step).astype(np.float32, copy=False))

    def log10_probabilities(
        self, contexts: np.ndarray, spans: np.ndarray
    ) -> np.ndarray:
        """Return each token's log10 probability given its symbol and context.

        Tree paths do not depend on the context, so a token's occurrences share them.
        """
        log_probs = np.zeros(spans.shape[1])
        shared_idx = _shared_symbol_positions(spans)
        for chunk in _iter_chunks(shared_idx[np.argsort(spans[2, shared_idx])]):
            runs = run_offsets(spans[2, chunk])
            low, high, start, end = spans.take(chunk[runs[:-1]], axis=1)
            context, tokens = contexts.take(chunk, axis=1).astype(
                np.uint32
            ), segment_ids(runs)
            common_paths = _TreePaths.to_points(
                low, high - low, start, end - start, _within_one_half
            )
            # Only nodes that contain one of the token's two endpoints need further splitting.
            start_paths = _TreePaths.to_points(
                common_paths.low, common_paths.size, start, end - start, _extends_below
            )
            end_paths = _TreePaths.to_points(
                common_paths.low,
                common_paths.size,
                end - 1,
                end - start,
                _extends_above,
            )
            common_prob, lower_prob, upper_prob = (
                self._chances(context, tokens, paths, side)
                for paths, side in (
                    (common_paths, 0),
                    (start_paths, 1),
                    (end_paths, -1),
                )
            )
            log_probs[chunk] = np.log10(
                common_prob * (lower_prob + upper_prob * (end - start > 1).take(tokens))
            )
        return log_probs

    def add_counts(
        self, counts: np.ndarray, contexts: np.ndarray, spans: np.ndarray
    ) -> None:
        """Accumulate each weight's observed and expected count along one tree path per token.

        The path leads to a point chosen by hashing the context, so a token's occurrences spread
        evenly over its span. The two counts form the last axis of ``counts`` and are updated in a
        single operation by viewing them as one complex number.
        """
        for chunk in _iter_chunks(_shared_symbol_positions(spans)):
            context = contexts.take(chunk, axis=1)
            low, high, start, end = spans.take(chunk, axis=1)
            point = start + (mix(context.sum(axis=0)) >> 1).view(np.int64) % (
                end - start
            )
            context = context.astype(np.uint32)
            size = high - low
            while len(point):
                midpoint = low + (half := size >> 1)
                slots = list(self._slots(context, _hash_midpoints(midpoint)))
                upper_prob = np.exp(self._logits(slots)) * (size - half)
                upper_prob /= upper_prob + half
                is_upper = point >= midpoint
                increments = np.empty(len(point), complex)
                increments.real, increments.imag = is_upper, upper_prob
                for row, slot in zip(counts, slots, strict=True):
                    np.add.at(row.reshape(-1).view(complex), slot, increments)
                low, size = _child_interval(low, size, is_upper)
                if len(
                    active_idx := np.flatnonzero((low < start) | (end < low + size))
                ) < len(point):
                    context, point, low, size, start, end = _take_positions(
                        active_idx, context, point, low, size, start, end
                    )

    def _chances(
        self, contexts: np.ndarray, tokens: np.ndarray, paths: _TreePaths, side: int
    ) -> np.ndarray:
        """Return the probability of each path's final node plus the siblings on one ``side``.

        ``side`` selects the siblings above the path (1), below it (-1) or none (0). The sibling at
        the first level is always excluded.
        """
        lengths = paths.lengths.take(tokens)
        # Sort by path length so that the paths reaching any level form a contiguous slice.
        order = np.argsort(lengths, kind="stable")
        level_starts = np.bincount(lengths).cumsum()
        contexts, tokens = _take_positions(order, contexts, tokens)
        probs = np.ones(len(order))
        for level in reversed(range(len(paths.levels))):
            active = slice(level_starts[level], None)
            hashes, ratios = _take_positions(tokens[active], *paths.levels[level])
            upper_prob = np.abs(ratios)
            upper_prob *= np.exp(self._logits(self._slots(contexts[:, active], hashes)))
            upper_prob /= upper_prob + 1
            is_lower = ratios > 0
            branch_prob = np.abs(is_lower - upper_prob)
            probs[active] *= branch_prob
            if side and level:
                probs[active] += (
                    upper_prob * is_lower if side > 0 else (1 - upper_prob) * ~is_lower
                )
        probs[order] = probs.copy()
        return probs

    def _slots(self, contexts: np.ndarray, hashes: np.ndarray) -> Iterator[np.ndarray]:
        for context in contexts:
            slots = context + hashes
            slots &= self.weights.shape[1] - 1
            yield slots.astype(np.intp)

    def _logits(self, slots: Iterable[np.ndarray]) -> np.ndarray:
        rows = zip(self.weights, slots, strict=True)
        return sum(row.take(slot, mode="wrap") for row, slot in rows)


@dataclass(frozen=True)
class _TreePaths:
    """Paths down the bisection tree, each ending at the node given by ``low`` and ``size``.

    Each entry of ``levels`` holds, per path, the node's hash and the width ratio of its upper half
    to its lower half. The ratio is negated where the path takes the upper branch.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]
    lengths: np.ndarray
    low: np.ndarray
    size: np.ndarray

    @classmethod
    def to_points(
        cls,
        low: np.ndarray,
        size: np.ndarray,
        point: np.ndarray,
        width: np.ndarray,
        should_descend: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    ) -> _TreePaths:
        """Bisect each interval towards a ``point`` in its token while ``should_descend`` holds."""
        paths = cls([], np.zeros(len(low), np.uint8), low.copy(), size.copy())
        token_idx = np.arange(len(low))
        while True:
            is_active = should_descend(point - low, size, width)
            if not is_active.all():
                done_idx, *final_nodes = _take_positions(
                    np.flatnonzero(~is_active), token_idx, low, size
                )
                paths.lengths[done_idx], paths.low[done_idx], paths.size[done_idx] = (
                    len(paths.levels),
                    *final_nodes,
                )
                token_idx, low, size, point, width = _take_positions(
                    np.flatnonzero(is_active), token_idx, low, size, point, width
                )
            if not len(token_idx):
                return paths
            midpoint = low + (half := size >> 1)
            is_upper = point >= midpoint
            low, child_size = _child_interval(low, size, is_upper)
            hashes, ratios = (
                np.empty(len(paths.low), dtype) for dtype in (np.uint32, float)
            )
            hashes[token_idx] = _hash_midpoints(midpoint)
            ratios[token_idx] = np.copysign((size - half) / half, midpoint - point - 1)
            paths.levels.append((hashes, ratios))
            size = child_size


def _within_one_half(
    first: np.ndarray, size: np.ndarray, width: np.ndarray
) -> np.ndarray:
    """Return whether a token at offset ``first`` in a node lies entirely within one child."""
    half = size >> 1
    return ((first >= half) | (first + width <= half)) & (half > 0)


def _extends_below(
    first: np.ndarray, size: np.ndarray, width: np.ndarray
) -> np.ndarray:
    """Return whether a node starts before its token's ``first`` point or still contains the token."""
    return (first > 0) | (size >= width) & (size > 1)


def _extends_above(last: np.ndarray, size: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Return whether a node ends after its token's ``last`` point or still contains the token."""
    return (last + 1 < size) | (size >= width) & (size > 1)


def _hash_midpoints(midpoint: np.ndarray) -> np.ndarray:
    """Hash each node by its midpoint, which is unique to that node."""
    return (mix(midpoint) >> 32).astype(np.uint32)


def _child_interval(
    low: np.ndarray, size: np.ndarray, is_upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each node's upper child if ``is_upper``, else its lower child."""
    is_upper = is_upper.astype(np.int64)
    return low + (size >> 1 & -is_upper), (size + is_upper) >> 1


def _take_positions(positions: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    return [column.take(positions, axis=-1, mode="wrap") for column in columns]


def _shared_symbol_positions(spans: np.ndarray) -> np.ndarray:
    """Return the positions of the tokens that share their symbol with other tokens."""
    low, high, start, end = spans
    return np.flatnonzero(end - start < high - low)


def _iter_chunks(positions: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(positions), _TOKEN_CHUNK_SIZE):
        yield positions[start : start + _TOKEN_CHUNK_SIZE]
