"""Tokenize documents and split them into chunks of token ids."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sitesync.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    segment_ids,
    segment_positions,
)
from sitesync.llm.batches import Columns, map_batches
from sitesync.llm.documents import text_or_empty
from sitesync.llm.words import Words

ID_TYPE = np.dtype("<u4")

_TEXT_BATCH_BYTES = 1 << 23
_REMEMBERED_BYTES = 1 << 26
_WORDS_PER_CALL = 256
_SPACING_PROBE = " It's 2 a.m.,\n\n\tand  all\x0bis\x0cwell\r\n"


@dataclass(frozen=True)
class Encoding:
    """Tokenizer settings: a ``tokenizers`` file readable by every executor, and the EOS token id.

    Set ``drops_spacing`` if the tokenizer encodes a word the same way regardless of its position.
    Each worker then caches the ids per word, which is several times faster and gives the same ids.
    ``id_bytes`` is the storage size of one id; two bytes cover a vocabulary of up to 65,536.
    """

    path: str
    end_id: int
    drops_spacing: bool = False
    id_bytes: int = 4


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame, encoding: Encoding, max_tokens: int
) -> DataFrame:
    """Tokenize each full text, append the EOS id, and split it if it exceeds ``max_tokens``.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset),
    ``length`` and ``ids`` (little-endian unsigned integers). A null text yields only the EOS id.
    Rows with a null or duplicate ``doc_id`` are chunked independently, other columns are ignored,
    and empty input gives empty output.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    tokenize_batch = partial(_tokenize_and_split, encoding, max_tokens)
    return map_batches(
        docs.select("doc_id", text_or_empty()),
        tokenize_batch,
        schema,
        _TEXT_BATCH_BYTES,
    )


def _tokenize_and_split(
    encoding: Encoding, max_tokens: int, batch: pa.RecordBatch
) -> Columns:
    ids, offsets = _load_encoder(encoding).encode(batch["text"])
    ids = np.insert(ids, offsets[1:], encoding.end_id)
    offsets = offsets + np.arange(len(offsets))
    if int(ids.max()) >> 8 * encoding.id_bytes:
        raise ValueError(f"id {ids.max()} does not fit in {encoding.id_bytes} bytes")
    chunk_offsets = sizes_to_offsets(-(-np.diff(offsets) // max_tokens))
    row_idx = segment_ids(chunk_offsets)
    chunk_idx = segment_positions(chunk_offsets)
    bounds = np.append(offsets[row_idx] + chunk_idx * max_tokens, len(ids))
    return {
        "doc_id": batch["doc_id"].take(row_idx),
        "piece": chunk_idx,
        "start": chunk_idx * max_tokens,
        "length": np.diff(bounds),
        "ids": to_binary_array(ids.astype(f"<u{encoding.id_bytes}"), bounds),
    }


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        encoded = [np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()]
        return np.concatenate(encoded), sizes_to_offsets([len(ids) for ids in encoded])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _CachingWordEncoder(_TextEncoder):
    """Encoder that caches token ids per word and evicts the newer half when the cache is full."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        if self._ids(_SPACING_PROBE) != [
            *chain(*map(self._ids, _SPACING_PROBE.split()))
        ]:
            raise ValueError("this tokenizer does not drop spacing")
        self._words = pa.array([], pa.string())
        self._encoded = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        data, word_offsets = flatten_bytes(
            self._look_up(words.distinct).take(words.ids)
        )
        return data.view(ID_TYPE), word_offsets[words.offsets] // ID_TYPE.itemsize

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._encoded.nbytes > _REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._encoded = self._words[:half], self._encoded[:half]
        batch_idx = (
            pc.index_in(self._words, distinct_words)
            .fill_null(len(distinct_words))
            .to_numpy()
        )
        cache_idx = np.full(len(distinct_words) + 1, -1)
        cache_idx[batch_idx] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_idx[:-1] < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses).cast(pa.string())
        word_batches = (
            new_words.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._encoded = pa.concat_arrays(
            [self._encoded, *map(self._encode_words, word_batches)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._encoded.take(cache_idx[:-1])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = words.to_pylist()
        encoded = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoded.word_ids, int), minlength=len(words))
        return to_binary_array(np.array(encoded.ids, ID_TYPE), sizes_to_offsets(sizes))


@lru_cache(maxsize=1)
def _load_encoder(encoding: Encoding) -> _TextEncoder:
    encoder_cls = _CachingWordEncoder if encoding.drops_spacing else _TextEncoder
    return encoder_cls(Tokenizer.from_file(encoding.path))
