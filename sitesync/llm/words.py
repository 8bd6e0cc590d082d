"""Split texts into words, using the six ASCII whitespace characters as delimiters."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitesync.llm.arrays import (
    flatten_bytes,
    to_list_array,
    mix,
    sizes_to_offsets,
    segment_positions,
    segment_sums,
)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. ``offsets`` marks where each text starts."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, lower: bool = False) -> Words:
        """Split the texts, optionally lowercasing ASCII letters. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            word_lists.flatten(),
            sizes_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's index in ``distinct``: collision-free, but only valid within this batch."""
        return self._encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return word_hashes(self.distinct)[self.ids]

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            to_list_array(self.values, self.offsets), pa.scalar(" ", self.values.type)
        )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes, or 0 for an empty string."""
    data, offsets = flatten_bytes(words)
    return mix(segment_sums(mix((segment_positions(offsets) + 1) << 8 | data), offsets))
